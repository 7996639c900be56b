"""Audit of arrival disorder across the event tables.

For each table and UTC day of event time: how many rows arrive later than
a streaming delay allows, and the worst lateness.  This tells how large a
stream's watermark delay must be before it stops dropping rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import utc_day
from larkspur.operators.dedup import one_per_seq
from larkspur.operators.lateness import lateness
from larkspur.session import use_utc
from larkspur.sources.tables import read_table

EVENT_TABLES = ("user_behavior", "ad_clicks", "login_events", "order_events", "app_marketing")


def late_rows(rows: DataFrame, table: str, delay_s: float = 3.0) -> DataFrame:
    """Per UTC day: ``table, day, rows, late_rows, max_lateness_s``."""
    if "epoch_ms" in rows.columns:
        d = one_per_seq(rows.select("seq", "epoch_ms"))
        time, unit = "epoch_ms", 1000
    else:
        d = one_per_seq(rows.select("seq", "epoch_s"))
        time, unit = "epoch_s", 1
    # Whole numbers are subtracted and only the result divided: 1.1 s stays 1.1 s.
    d = lateness(d.withColumn("day", utc_day(time, 86_400 * unit)), F.col(time))
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lateness") > delay_s * unit, 1)).alias("late_rows"),
        (F.max("lateness") / unit).alias("max_lateness_s")) \
        .select(F.lit(table).alias("table"), "day", "rows", "late_rows", "max_lateness_s")


def late_row_audit(tables: dict[str, DataFrame], delay_s: float = 3.0) -> DataFrame:
    parts = [late_rows(df, name, delay_s) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def run_late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return late_row_audit({t: read_table(spark, tables_dir, t) for t in EVENT_TABLES})
