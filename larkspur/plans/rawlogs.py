"""Loading folders of raw text logs into typed tables, new files only.

Each log has a folder of its own: ``access`` for web server logs, and
``behavior``, ``adclick``, ``login`` and ``order`` for the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import utc_day
from larkspur.session import use_utc
from larkspur.sources.lines import LAYOUTS, parse_access_log, parse_lines
from larkspur.streaming.sinks import run_until_done, start

LOGS = ["access", *LAYOUTS]


def typed_lines(text: DataFrame, log: str) -> DataFrame:
    """The fields of text lines (``value``) of one log, with the ``line`` itself
    and ``status``: ``good``, or ``bad`` if it does not fit the layout."""
    lines = text.select(F.col("value").alias("line"), F.lit(log).alias("topic"),
                        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("server"))
    parsed = parse_access_log(lines, "line") if log == "access" else parse_lines(lines, LAYOUTS[log], "line")
    status = F.when(F.col("_ok"), "good").otherwise("bad")
    return parsed.withColumn("status", status).drop("_ok", "seq", "server")


def load_raw_logs(spark: SparkSession, logs_dir: str, folder: str) -> None:
    """Load the files of every log in ``logs_dir`` that no earlier run loaded.

    ``folder`` keeps one typed table a log, with good and bad lines in folders
    of their own, and the record of loaded files.  A run that was stopped is
    completed by the next one, without loading a line twice.
    """
    use_utc(spark)
    for log in LOGS:
        rows = typed_lines(spark.readStream.text(f"{logs_dir}/{log}"), log)
        run_until_done(start(rows, f"{folder}/progress/{log}", "append", path=f"{folder}/{log}", partition_by="status"))


def loaded_lines_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Good lines per ``log`` and UTC ``day``; a log's bad lines have a null day."""
    counts = None
    for log in LOGS:
        day = F.when(F.col("status") == "good", utc_day(F.unix_seconds("ts")))
        part = (spark.read.schema("ts timestamp, status string").parquet(f"{folder}/{log}").groupBy(F.lit(log).alias("log"), day.alias("day"))
                .agg(F.count("*").alias("lines")))
        counts = part if counts is None else counts.unionByName(part)
    return counts
