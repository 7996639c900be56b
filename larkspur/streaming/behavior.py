"""Streaming page views, visitors and trending items from behaviour events.

Rows arrive in ``seq`` order with some disorder.  Each job keeps a
watermark ``delay`` behind the greatest event time seen: a row whose window
has already closed under the watermark is dropped as late, every other row
counts.  Re-delivered rows (equal ``seq``) are removed with streaming
deduplication whose state expires with the watermark.

The ``run_*`` functions process what has arrived and stop.  Given a
``folder``, they keep their progress, state and results there, and a later
run goes on where the last one ended; each micro-batch overwrites its own
output, so one that is repeated after a failure adds nothing twice.  Without
a folder every run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import bitmap_offset, floor_div, is_view
from larkspur.operators.ranking import top_n
from larkspur.operators.windows import sliding_sums
from larkspur.session import run_dir, use_utc
from larkspur.sources.tables import read_table_stream
from larkspur.streaming.sinks import read_windows, run_until_done, start, upsert_windows
from larkspur.streaming.windows import sliding_counts_stream

HOUR = "1 hour"


def page_views_stream(events: DataFrame, delay_s: int = 1) -> DataFrame:
    """Hourly page views, updated as rows arrive (update mode).

    The watermark sits on the hour, so a row counts until its hour has closed.
    """
    views = (events.where(is_view())
             .withColumn("hour", F.window(F.timestamp_seconds("epoch_s"), HOUR).start)
             .withWatermark("hour", f"{3600 + delay_s} seconds").dropDuplicates(["seq", "hour"]))
    return (views.groupBy("hour").agg(F.count(F.lit(1)).alias("pv"))
            .select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "pv"))


def _distinct_per_hour(events: DataFrame, value, name: str, delay_s: int) -> DataFrame:
    """Distinct ``value`` per tumbling hour on a stream.

    Streaming has no distinct aggregate, so each ``(hour, value)`` pair is
    kept once by deduplication and then counted.  The watermark sits on the
    hour's start with a delay of one hour plus ``delay_s``: a pair is
    dropped only when its hour ended more than ``delay_s`` before the
    greatest event time, which is when the hour has closed.
    """
    v = (events.where(is_view() & F.col("user_id").isNotNull())
         .withColumn("hour", F.window(F.timestamp_seconds("epoch_s"), HOUR).start)
         .withColumn("value", value)
         .withWatermark("hour", f"{3600 + delay_s} seconds")
         .dropDuplicates(["value", "hour"]))
    return (v.groupBy("hour").agg(F.count(F.lit(1)).alias(name))
            .select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), name))


def unique_visitors_stream(events: DataFrame, delay_s: int = 1) -> DataFrame:
    """Exact hourly distinct viewers, updated as rows arrive."""
    return _distinct_per_hour(events, F.col("user_id"), "uv", delay_s)


def bitmap_visitors_stream(events: DataFrame, delay_s: int = 1, bits: int = 1 << 29,
                           seed: int = 61) -> DataFrame:
    """Hourly distinct bitmap offsets of viewer ids, updated as rows arrive."""
    return _distinct_per_hour(events, bitmap_offset("user_id", bits, seed), "uv", delay_s)


def hot_items_window_counts(events: DataFrame, delay: float = 0.001, size_s: int = 3600,
                            slide_s: int = 300) -> DataFrame:
    """Final view counts per item and sliding window, emitted when the
    window closes (append mode)."""
    views = events.where(is_view()).withColumn("ts", F.timestamp_seconds("epoch_s"))
    return (sliding_counts_stream(views, "ts", size_s, slide_s, ["item_id"], delay)
            .select(F.col("window.end").alias("window_end"), "item_id", "cnt"))


def rank_closed_windows(batch: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` per window of one micro-batch of closed windows.

    In append mode every key of a window is emitted in the same micro-batch
    (the one whose watermark passes the window's end), so ranking inside
    the batch ranks whole windows.
    """
    return top_n(batch, ["window_end"], key, n).select("window_end", "rank", key, "cnt")


def _replay(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return read_table_stream(spark, tables_dir, "user_behavior")


def _run_upserts(spark, df, job, folder):
    base = folder or run_dir(spark, job)
    path = f"{base}/table"
    q = start(df, f"{base}/checkpoint", "update",
              sink=lambda batch, _id: upsert_windows(batch, path))
    run_until_done(q)
    return read_windows(spark, path)


def run_page_views_stream(spark, tables_dir, folder: str | None = None):
    return _run_upserts(spark, page_views_stream(_replay(spark, tables_dir)), "page_views_stream", folder)


def run_unique_visitors_stream(spark, tables_dir, folder: str | None = None):
    return _run_upserts(spark, unique_visitors_stream(_replay(spark, tables_dir)),
                        "unique_visitors_stream", folder)


def run_upsert_uv_window_counts(spark, tables_dir, folder: str | None = None):
    return _run_upserts(spark, bitmap_visitors_stream(_replay(spark, tables_dir)),
                        "upsert_uv_window_counts", folder)


def run_running_unique_visitors_stream(spark, tables_dir, folder: str | None = None):
    """Every update of an hour's bitmap visitor count, one row per window and
    micro-batch that changed it: ``batch_id, window_end, uv``."""
    base = folder or run_dir(spark, "running_unique_visitors_stream")
    path = f"{base}/updates"

    def sink(batch, batch_id):
        batch.select("window_end", "uv").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    q = start(bitmap_visitors_stream(_replay(spark, tables_dir)), f"{base}/checkpoint",
              "update", sink=sink)
    run_until_done(q)
    return spark.read.parquet(path).select(F.col("batch_id").cast("long"), "window_end", "uv")


def distinct_views_stream(events: DataFrame, size_s: int = 3600) -> DataFrame:
    """Each page view once (``item_id, epoch_s``), as long as one of the windows of ``size_s`` that hold it is open."""
    return (events.where(is_view()).withColumn("ts", F.timestamp_seconds("epoch_s"))
            .withWatermark("ts", f"{size_s + 1} seconds").dropDuplicates(["seq", "ts"]).select("item_id", "epoch_s"))


def rank_batch(views: DataFrame, batch_id: int, base: str, n: int, size_s: int = 3600, slide_s: int = 300) -> None:
    """Add one micro-batch of views to the counts in ``base`` and rank the windows that it closes.

    A window closes when a view later than its end arrives; views that come late
    count for all windows still open.  Views lie there counted by item and
    ``slide_s``, in a folder per micro-batch, and a micro-batch looks only at
    folders up to its own, so one that is repeated overwrites what it wrote.
    """
    spark, day = views.sparkSession, floor_div("time", 86400)
    counted = views.groupBy((floor_div("epoch_s", slide_s) * slide_s).alias("time"), "item_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("epoch_s").alias("latest"))
    counted.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(f"{base}/counts/batch={batch_id}")
    schema = "time long, item_id long, cnt long, latest long, day long"
    latest = spark.read.schema(schema).parquet(f"{base}/counts/batch={batch_id}").agg(F.max("latest")).first()[0]
    if latest is None:
        return
    # One number a micro-batch.
    before = None
    if _exists(spark, f"{base}/latest"):
        before = spark.read.schema("latest long, batch long").parquet(f"{base}/latest").where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
    latest = latest if before is None else max(latest, before)
    near = spark.read.schema(f"{schema}, batch long").parquet(f"{base}/counts").where(F.col("batch") <= batch_id)
    if before is not None:
        near = near.where((F.col("day") >= (before - size_s) // 86400) & (F.col("time") >= before - size_s))
    counts = sliding_sums(near, "time", size_s, slide_s, ["item_id"], {"cnt": F.col("cnt")}, rows=near.count())
    closed = counts.where(F.col("window_end") < latest)
    if before is not None:
        closed = closed.where(F.col("window_end") >= before)
    rank_closed_windows(closed.withColumn("window_end", F.timestamp_seconds("window_end")), "item_id", n) \
        .write.mode("overwrite").parquet(f"{base}/ranking/batch_id={batch_id}")
    spark.range(1).select(F.lit(latest).cast("long").alias("latest")).write.mode("overwrite").parquet(f"{base}/latest/batch={batch_id}")


def run_hot_items_stream(spark, tables_dir, n: int = 3, folder: str | None = None):
    """Top ``n`` viewed items of each sliding hour, written when it closes."""
    base = folder or run_dir(spark, "hot_items_stream")
    path = f"{base}/ranking"
    run_until_done(start(distinct_views_stream(_replay(spark, tables_dir)), f"{base}/checkpoint", "append",
                         sink=lambda batch, batch_id: rank_batch(batch, batch_id, base, n)))
    return spark.read.schema("window_end timestamp, rank int, item_id bigint, cnt bigint") \
        .parquet(path).drop("batch_id") if _exists(spark, path) else spark.createDataFrame(
            [], "window_end timestamp, rank int, item_id bigint, cnt bigint")


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
