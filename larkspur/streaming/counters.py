"""Hourly counters of the whole shop, kept current from five live streams.

A late event revises the hour of its own event time, however late it is, and a
re-delivered one adds nothing, however long ago it first came.  So no state may
expire with a watermark.  What has been counted lies in tables instead: a
bitmap over the arrival numbers of every stream, one bit an event, and the
changes that each micro-batch made to the hours.  A micro-batch reads only the
stretches of the bitmaps that its own arrival numbers lie in, and writes only
the hours that it changes.

Every table keeps a folder per micro-batch, and a micro-batch looks only at the
folders before its own.  One that is repeated after a failure therefore finds
what it found the first time and overwrites what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import exact_div, floor_div, is_exactly, is_view
from larkspur.plans.marketing import UNINSTALL
from larkspur.session import run_dir, use_utc
from larkspur.sources.tables import is_folder, read_table_stream
from larkspur.streaming.sinks import read_windows, run_until_done, start, upsert_windows

HOUR = 3600
#: Bits in one of Spark's bitmaps.
BITS = 1 << 15
COUNTERS = ["page_views", "ad_clicks", "login_fails", "orders_created", "payments", "marketing_events"]

#: The final counters of whole tables, for DuckDB.
COUNTERS_PER_HOUR = """
WITH events AS (
    SELECT DISTINCT 'page_views' AS counter, seq, epoch_s FROM user_behavior WHERE trim(behavior, ' ') = 'pv'
    UNION ALL SELECT DISTINCT 'ad_clicks', seq, epoch_s FROM ad_clicks
    UNION ALL SELECT DISTINCT 'login_fails', seq, epoch_s FROM login_events WHERE event_type = 'fail'
    UNION ALL SELECT DISTINCT event_type, seq, epoch_s FROM order_events WHERE event_type IN ('create', 'pay')
    UNION ALL SELECT DISTINCT 'marketing_events', seq, epoch_ms // 1000 FROM app_marketing WHERE behavior <> 'UNINSTALL'
)
SELECT make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end,
       count(*) FILTER (WHERE counter = 'page_views') AS page_views,
       count(*) FILTER (WHERE counter = 'ad_clicks') AS ad_clicks,
       count(*) FILTER (WHERE counter = 'login_fails') AS login_fails,
       count(*) FILTER (WHERE counter = 'create') AS orders_created,
       count(*) FILTER (WHERE counter = 'pay') AS payments,
       count(*) FILTER (WHERE counter = 'marketing_events') AS marketing_events
FROM events
GROUP BY 1
"""


def countable_events(behavior: DataFrame, clicks: DataFrame, logins: DataFrame, orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """``counter, seq, hour`` of every event of the five streams that has a counter."""
    seconds = F.col("epoch_s")

    def counted(rows: DataFrame, counter: Column, time: Column = seconds) -> DataFrame:
        return rows.select(counter.alias("counter"), "seq", (floor_div(time, HOUR) * HOUR).alias("hour")).dropna()

    return reduce(DataFrame.union, [
        counted(behavior.where(is_view()), F.lit("page_views")),
        counted(clicks, F.lit("ad_clicks")),
        counted(logins.where(is_exactly("event_type", "fail")), F.lit("login_fails")),
        counted(orders, F.when(is_exactly("event_type", "create"), "orders_created").when(is_exactly("event_type", "pay"), "payments")),
        counted(marketing.where(~is_exactly("behavior", UNINSTALL)), F.lit("marketing_events"), exact_div(F.col("epoch_ms"), F.lit(1000)))])


def _bit_is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, exact_div(bit, F.lit(8)).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0, F.lit(False))


def _before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that micro-batches before ``batch_id`` wrote to ``path``."""
    if not is_folder(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch long").parquet(path).where(F.col("batch") < batch_id).drop("batch")


def count_batch(events: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch of :func:`countable_events` to the tables in ``folder``."""
    spark = events.sparkSession
    placed = events.dropDuplicates(["counter", "seq"]).select(
        "*", floor_div("seq", BITS).alias("stretch"), F.pmod("seq", F.lit(BITS)).alias("bit"))
    low, high = placed.agg(F.min("stretch"), F.max("stretch")).first()
    if low is None:
        return
    seen = (_before(spark, f"{folder}/seen", "counter string, stretch long, bitmap binary", batch_id)
            .where(F.col("stretch").between(low, high)).groupBy("counter", "stretch").agg(F.bitmap_or_agg("bitmap").alias("bitmap")))
    new = placed.join(seen, ["counter", "stretch"], "left").where(~_bit_is_set(F.col("bitmap"), F.col("bit"))).drop("bitmap").persist()
    new.groupBy("counter", "stretch").agg(F.bitmap_construct_agg("bit").alias("bitmap")).write.mode("overwrite").parquet(f"{folder}/seen/batch={batch_id}")
    changes = new.groupBy("hour").agg(*[F.count(F.when(F.col("counter") == c, 1)).alias(c) for c in COUNTERS])
    changes.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")
    new.unpersist()
    history = _before(spark, f"{folder}/changes", f"hour long, {', '.join(f'{c} long' for c in COUNTERS)}", batch_id + 1)
    changed = history.join(spark.read.parquet(f"{folder}/changes/batch={batch_id}").select("hour"), "hour", "left_semi")
    hours = changed.groupBy("hour").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    upsert_windows(hours.select(F.timestamp_seconds(F.col("hour") + HOUR).alias("window_end"), *COUNTERS), f"{folder}/hours")


def run_live_shop_counters(spark: SparkSession, tables_dir: str, folder: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Count what has arrived in the five tables since the last run with this ``folder``; returns all hours.

    ``window_end`` and :data:`COUNTERS`, one row per UTC hour with a counted event.
    """
    use_utc(spark)
    base = folder or run_dir(spark, "live-shop-counters")
    streams = [read_table_stream(spark, tables_dir, name, files_per_batch) for name in
               ("user_behavior", "ad_clicks", "login_events", "order_events", "app_marketing")]
    run_until_done(start(countable_events(*streams), f"{base}/checkpoint", "append",
                         sink=lambda batch, batch_id: count_batch(batch, batch_id, base)))
    if is_folder(spark, f"{base}/hours"):
        return read_windows(spark, f"{base}/hours")
    return spark.createDataFrame([], f"window_end timestamp, {', '.join(f'{c} long' for c in COUNTERS)}")
