"""Streaming sinks: upserts per window, appends, and the query runner."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def upsert_windows(batch: DataFrame, path: str, window_col: str = "window_end") -> None:
    """Replace the rows of every window present in ``batch`` in the table at
    ``path``.

    The table is partitioned by the window (as epoch seconds in
    ``window_key``) and written with dynamic partition overwrite, so a
    window's row is replaced, never duplicated, and replaying a micro-batch
    after a failure rewrites the same partitions with the same rows.
    """
    (batch.withColumn("window_key", F.unix_seconds(window_col))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_key").parquet(path))


def read_windows(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("window_key")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which lists and timers need."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def start(df: DataFrame, checkpoint: str, mode: str, sink=None, path: str | None = None,
          once: bool = True, name: str | None = None, partition_by: str | None = None) -> StreamingQuery:
    """Start a streaming query writing either through ``sink`` (a function of
    ``(batch, batch_id)``) or as Parquet files at ``path`` (in a folder for each value of ``partition_by``).

    ``once`` processes what is available now and stops; otherwise the query
    keeps running on new input.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
