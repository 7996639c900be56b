"""Jobs over web server logs: hot pages, crawlers and per-URL traffic.

Every parsed line counts, also lines with equal text.  Static assets are
URLs that end in ``.css`` or ``.js`` (case matters: ``/a.JS``,
``/a.js?v=1`` and ``/a.json`` are pages).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import hour_end, utc_text
from larkspur.operators.ranking import leaderboard_report, top_n
from larkspur.operators.sequences import adjacent_pairs
from larkspur.operators.windows import sliding_sums
from larkspur.session import use_utc
from larkspur.sources.lines import ingest_access_log
from larkspur.sources.tables import read_table

TEN_MINUTES, FIVE_MINUTES = 600, 300
ASSET_SUFFIXES = (".css", ".js")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest_access_log(read_table(spark, tables_dir, "access_log"))


def drop_static_assets(requests: DataFrame, suffixes=ASSET_SUFFIXES) -> DataFrame:
    """Requests whose URL does not end in one of ``suffixes``."""
    asset = F.lit(False)
    for s in suffixes:
        asset = asset | F.col("url").endswith(s)
    return requests.where(~F.coalesce(asset, F.lit(False)))


def _top_in_windows(requests: DataFrame, key: str, n: int, size: int, slide: int) -> DataFrame:
    rows = requests.select(F.unix_seconds("ts").alias("epoch_s"), key)
    counts = sliding_sums(rows, "epoch_s", size, slide, [key], {"cnt": F.lit(1)})
    ranked = top_n(counts, ["window_end"], key, n)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"), "rank", key,
                         F.col("cnt").cast("long"))


def hot_urls(requests: DataFrame, n: int = 4, size: int = TEN_MINUTES,
             slide: int = FIVE_MINUTES) -> DataFrame:
    """The ``n`` most requested pages per sliding ten-minute window."""
    return _top_in_windows(drop_static_assets(requests), "url", n, size, slide)


def hot_urls_report(requests: DataFrame, n: int = 4, size: int = TEN_MINUTES,
                    slide: int = FIVE_MINUTES) -> DataFrame:
    """A printable leaderboard per window of the most requested pages."""
    ranked = hot_urls(requests, n, size, slide)
    line = F.format_string("No%d: url=%s hits=%d", "rank", "url", "cnt")
    title = F.concat(F.lit("time: "), utc_text("window_end", "yyyy-MM-dd HH:mm:ss.S"))
    return leaderboard_report(ranked, "window_end", line, title)


def hot_client_ips(requests: DataFrame, n: int = 5, size: int = TEN_MINUTES,
                   slide: int = FIVE_MINUTES) -> DataFrame:
    """The ``n`` busiest client addresses per sliding window, assets included."""
    return _top_in_windows(requests, "ip", n, size, slide)


def hot_urls_per_server(requests: DataFrame, n: int = 4, size: int = TEN_MINUTES,
                        slide: int = FIVE_MINUTES) -> DataFrame:
    """The ``n`` most requested pages of each server per sliding window.

    Counts are keyed by ``(server, url)``, so the pane sums are combined
    before the shuffle and each server's ranking is independent.
    """
    pages = drop_static_assets(requests).select(
        F.unix_seconds("ts").alias("epoch_s"), "server", "url")
    counts = sliding_sums(pages, "epoch_s", size, slide, ["server", "url"], {"cnt": F.lit(1)})
    ranked = top_n(counts, ["server", "window_end"], "url", n)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"), "server", "rank",
                         "url", F.col("cnt").cast("long"))


def url_views_hourly(requests: DataFrame) -> DataFrame:
    """Requests per URL and method per tumbling UTC hour."""
    return requests.groupBy(hour_end(F.unix_seconds("ts")).alias("window_end"), "url", "method") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def url_unique_visitors(requests: DataFrame) -> DataFrame:
    """Hits and distinct client addresses per page and tumbling UTC hour."""
    pages = drop_static_assets(requests)
    return pages.groupBy(hour_end(F.unix_seconds("ts")).alias("window_end"), "url").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("visitors"))


def page_flow(requests: DataFrame, within_s: int = 1800) -> DataFrame:
    """Where visitors go next: ``from_url, to_url, steps, share``.

    A step is a request for a page whose very next one by the same address asks
    for another page at most ``within_s`` seconds later.  Reloads are no steps.
    """
    pages = drop_static_assets(requests).select("seq", "ip", "url", F.unix_seconds("ts").alias("epoch_s"))
    always = F.lit(True)
    steps = (adjacent_pairs(pages, "ip", always, always, within_s + 1, ["url"], bucket=4 * within_s)
             .select(F.col("url").alias("from_url"), F.col("next.url").alias("to_url")).where("from_url != to_url")
             .groupBy("from_url", "to_url").agg(F.count("*").alias("steps")))
    leaving = steps.groupBy("from_url").agg(F.sum("steps").alias("all_steps"))
    return steps.join(leaving, "from_url").select(
        "from_url", "to_url", "steps", (F.col("steps") / F.col("all_steps")).alias("share"))


def run_hot_urls(spark, tables_dir):
    return hot_urls(_requests(spark, tables_dir))


def run_hot_urls_report(spark, tables_dir):
    return hot_urls_report(_requests(spark, tables_dir))


def run_hot_client_ips(spark, tables_dir):
    return hot_client_ips(_requests(spark, tables_dir))


def run_hot_urls_per_server(spark, tables_dir):
    return hot_urls_per_server(_requests(spark, tables_dir))


def run_url_views_hourly(spark, tables_dir):
    return url_views_hourly(_requests(spark, tables_dir))


def run_url_unique_visitors(spark, tables_dir):
    return url_unique_visitors(_requests(spark, tables_dir))


def run_page_flow(spark, tables_dir):
    return page_flow(_requests(spark, tables_dir))
