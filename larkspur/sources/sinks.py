"""Writing results: tables, keyed merges and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larkspur.functions.columns import floor_div
from larkspur.session import keep, run_dir
from larkspur.sources.tables import is_folder

SEQ_BLOCK = 1 << 20


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=()) -> None:
    """Write a result as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_apart(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write the rows of each value of ``column`` to their own folder
    (``path/column=value``) in one pass, and return the whole table.

    A reader of one value opens that folder only.
    """
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def merge_new_rows(new: DataFrame, path: str, key: str = "seq") -> int:
    """Upsert rows by ``key`` into the Parquet table at ``path``.

    Rows whose key is already in the table are left out, so merging the
    same input again -- or any part of it, or a re-run after a stop --
    changes nothing.  The table is partitioned by blocks of keys
    (``key_block``), of which only those between the smallest and the
    greatest new key are read.  Appends are committed atomically per job, so a
    stopped job leaves no partial rows behind.  Returns the number of rows
    added.
    """
    spark = new.sparkSession
    incoming = new.dropDuplicates([key]).withColumn("key_block", floor_div(key, SEQ_BLOCK))
    exists = is_folder(spark, path)
    if exists:
        low, high = new.agg(F.min(key), F.max(key)).first()
        table = spark.read.schema(incoming.schema).parquet(path)
        if low is not None:
            table = table.where(F.col("key_block").between(low // SEQ_BLOCK, high // SEQ_BLOCK))
        incoming = incoming.join(table.select(key, "key_block"), [key, "key_block"], "left_anti")
    incoming = keep(incoming, run_dir(spark, "merge"))
    added = incoming.count()
    if added or not exists:
        incoming.write.mode("append").partitionBy("key_block").parquet(path)
    return added


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("key_block")


def write_console(df: DataFrame, label: str | None = None, rows: int = 20) -> StreamingQuery | None:
    """Print up to ``rows`` rows of a result, optionally labelled: a preview, not a sink for large data.

    A stream prints each of its batches; the started query is returned.
    """
    if df.isStreaming:
        return (df.writeStream.option("checkpointLocation", run_dir(df.sparkSession, "console"))
                .foreachBatch(lambda batch, _: write_console(batch, label, rows)).start())
    if label is not None:
        df = df.select(F.lit(label).alias("label"), *df.columns)
    df.show(rows, truncate=False)
    return None
