"""Jobs over shop behaviour events: trending items, page views, visitors.

Input columns: ``seq, user_id, item_id, category_id, behavior, epoch_s``.
A re-delivered row repeats its ``seq`` and counts once.  A page view is a
row whose behaviour, without surrounding spaces, is exactly ``pv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import (exact_div, SECONDS_PER_HOUR, bitmap_offset,
                                        floor_div, hour_end, is_exactly, is_view,
                                        utc_day, utc_text)
from larkspur.operators.dedup import one_per_seq
from larkspur.operators.distinct import bitmap_distinct, running_distinct
from larkspur.operators.ranking import leaderboard_report, top_n
from larkspur.operators.sequences import followed_by
from larkspur.operators.sessions import gap_sessions
from larkspur.operators.windows import sliding_sums
from larkspur.session import use_utc
from larkspur.sources.tables import read_table

HOUR = 3600
FIVE_MINUTES = 300


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "user_behavior")


def page_view_rows(events: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct page view, carrying only ``cols``."""
    needed = list(dict.fromkeys(["seq", *cols]))
    return one_per_seq(events.where(is_view()).select(*needed))


def _as_ts(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.timestamp_seconds(c))
    return df


def hot_keys(events: DataFrame, key: str = "item_id", n: int = 3,
             size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """The ``n`` keys with most page views per sliding window.

    Windows are ``size`` seconds long and start every ``slide`` seconds.
    Rows with a null key are ignored.  Ties are broken by key ascending.
    Columns: ``window_end, rank, <key>, cnt``.
    """
    views = events.where(is_view() & F.col(key).isNotNull()).select("seq", key, "epoch_s")
    counts = sliding_sums(views, "epoch_s", size, slide, [key], {"cnt": F.lit(1)}, copies="seq", rows=events.count())
    ranked = top_n(counts, ["window_end"], key, n)
    return _as_ts(ranked.select("window_end", "rank", key, F.col("cnt").cast("long")),
                  "window_end")


def hot_items(events: DataFrame, n: int = 3, size: int = HOUR,
              slide: int = FIVE_MINUTES) -> DataFrame:
    """Most viewed items per sliding hour advancing by five minutes."""
    return hot_keys(events, "item_id", n, size, slide)


def hot_users(events: DataFrame, n: int = 3, size: int = HOUR,
              slide: int = FIVE_MINUTES) -> DataFrame:
    """Most active viewers per sliding hour (ranking by user instead of item)."""
    return hot_keys(events, "user_id", n, size, slide)


def hot_categories(events: DataFrame, n: int = 3, size: int = HOUR,
                   slide: int = FIVE_MINUTES) -> DataFrame:
    """Most viewed categories per sliding hour."""
    return hot_keys(events, "category_id", n, size, slide)


def hot_items_report(events: DataFrame, n: int = 3, size: int = HOUR,
                     slide: int = FIVE_MINUTES) -> DataFrame:
    """A printable leaderboard per window of the most viewed items.

    ``time: yyyy-MM-dd HH:mm:ss.S`` (the window end, UTC), then one line
    ``No<rank>: item=<item_id> views=<cnt>`` per rank.
    """
    ranked = hot_items(events, n, size, slide)
    line = F.format_string("No%d: item=%d views=%d", "rank", "item_id", "cnt")
    title = F.concat(F.lit("time: "), utc_text("window_end", "yyyy-MM-dd HH:mm:ss.S"))
    return leaderboard_report(ranked, "window_end", line, title)


def hot_items_per_category(events: DataFrame, n: int = 3, size: int = HOUR) -> DataFrame:
    """The ``n`` most viewed items within each category per tumbling window."""
    views = page_view_rows(events, "category_id", "item_id", "epoch_s") \
        .where(F.col("category_id").isNotNull())
    counts = sliding_sums(views, "epoch_s", size, size, ["category_id", "item_id"],
                          {"cnt": F.lit(1)})
    ranked = top_n(counts, ["window_end", "category_id"], "item_id", n)
    return _as_ts(ranked.select("window_end", "category_id", "rank", "item_id",
                                F.col("cnt").cast("long")), "window_end")


def mean_event_time_per_window(events: DataFrame, size: int = HOUR,
                               slide: int = FIVE_MINUTES) -> DataFrame:
    """Mean view time per item and sliding window.

    The mean is the sum of epoch seconds divided by the number of views,
    rounded down to a whole second and given as a double, as integer
    division followed by widening does.
    """
    views = events.where(is_view()).select("seq", "item_id", "epoch_s")
    sums = sliding_sums(views, "epoch_s", size, slide, ["item_id"],
                        {"views": F.lit(1), "_sum": F.col("epoch_s")}, copies="seq", rows=events.count())
    total, cnt = F.col("_sum"), F.col("views")
    mean = exact_div(total - F.pmod(total, cnt), cnt).cast("double")
    return _as_ts(sums.select("window_end", "item_id", cnt.cast("long").alias("views"),
                              mean.alias("mean_epoch_s")), "window_end")


def page_views_hourly(events: DataFrame) -> DataFrame:
    """Page views per tumbling UTC hour: ``window_end, pv``."""
    views = page_view_rows(events, "epoch_s")
    return views.groupBy(hour_end().alias("window_end")).agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors_hourly(events: DataFrame) -> DataFrame:
    """Exact distinct viewers per tumbling UTC hour: ``window_end, uv``.

    Repeated rows cannot change a distinct count, so no deduplication by
    ``seq`` is needed; the distinct aggregate combines ``(hour, user)`` pairs
    before the shuffle, which also absorbs very active users.
    """
    views = events.where(is_view() & F.col("user_id").isNotNull())
    return views.groupBy(hour_end().alias("window_end")) \
        .agg(F.count_distinct("user_id").alias("uv"))


def unique_visitors_bitmap(events: DataFrame, bits: int = 1 << 29, seed: int = 61) -> DataFrame:
    """Bounded-memory hourly visitors: distinct bitmap offsets of viewer ids.

    Never more than the exact count; equal to it when no two viewers share
    an offset.
    """
    views = (events.where(is_view() & F.col("user_id").isNotNull())
             .select(hour_end().alias("window_end"),
                     bitmap_offset("user_id", bits, seed).alias("offset")))
    return bitmap_distinct(views, ["window_end"], "offset", "uv")


def running_unique_visitors(events: DataFrame, bits: int = 1 << 29, seed: int = 61) -> DataFrame:
    """For every page view, its hour's distinct-offset count so far.

    Views are ordered by ``(epoch_s, seq)`` within the hour; a repeat visit
    repeats the count.  Columns: ``seq, window_end, user_id, uv``.
    """
    views = (page_view_rows(events, "user_id", "epoch_s")
             .where(F.col("user_id").isNotNull())
             .select("seq", "user_id", "epoch_s",
                     floor_div("epoch_s", SECONDS_PER_HOUR).alias("_hour"),
                     bitmap_offset("user_id", bits, seed).alias("_offset")))
    out = running_distinct(views, "_hour", "epoch_s", "seq", "_offset", "uv")
    return out.select("seq", F.timestamp_seconds((F.col("_hour") + 1) * SECONDS_PER_HOUR)
                      .alias("window_end"), "user_id", "uv")


def hll_unique_visitors_hourly(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate hourly visitors from a HyperLogLog sketch per window.

    The sketch has ``2^lg_k`` registers (16 KiB at most for 14, relative
    error about 0.8%); while a window has few visitors it keeps their hash
    coupons in a list instead, so small counts come out exact.  Partial
    sketches are built per task and merged after the shuffle, so the
    estimate does not depend on how rows are split and the shuffle carries
    one sketch per window and task, not the visitor ids.
    """
    views = events.where(is_view() & F.col("user_id").isNotNull())
    return views.groupBy(hour_end().alias("window_end")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("uv_estimate"))


def daily_unique_visitors(events: DataFrame) -> DataFrame:
    """Page views and exact distinct viewers per UTC day."""
    views = page_view_rows(events, "user_id", "epoch_s")
    return views.groupBy(utc_day().alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))


def behavior_counts_hourly(events: DataFrame) -> DataFrame:
    """Events and distinct users per trimmed behaviour and tumbling hour."""
    rows = one_per_seq(events.select("seq", "user_id", "epoch_s", "behavior"))
    return rows.groupBy(hour_end().alias("window_end"), F.trim("behavior").alias("behavior")) \
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def item_behavior_funnel_daily(events: DataFrame) -> DataFrame:
    """Per item and UTC day: views, cart adds, favourites, purchases, buyers."""
    kinds = ["pv", "cart", "fav", "buy"]
    b = F.trim("behavior")
    rows = one_per_seq(events.where(b.isin(kinds))
                       .select("seq", "item_id", "user_id", "epoch_s", b.alias("b")))
    return rows.groupBy(utc_day().alias("day"), "item_id").agg(
        *[F.count(F.when(F.col("b") == k, 1)).alias(k) for k in kinds],
        F.count_distinct(F.when(F.col("b") == "buy", F.col("user_id"))).alias("buyers"))


def page_views_by_category_hourly(events: DataFrame) -> DataFrame:
    """Page views and distinct viewers per category and tumbling hour."""
    views = page_view_rows(events, "category_id", "user_id", "epoch_s") \
        .where(F.col("category_id").isNotNull())
    return views.groupBy(hour_end().alias("window_end"), "category_id").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))


SESSION_GAP = 1800
DAY = 86400


def session_page_paths_daily(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Page-view sessions per visitor and UTC day.

    A visitor's views of one day are cut into sessions wherever two
    consecutive views lie more than ``gap`` seconds (30 minutes) apart; a
    session never crosses midnight.  Each session reports its first and
    last view and its number of views.  Views with no visitor id cannot be
    attributed and are left out.

    Sessions are found per hour bucket and stitched across buckets, so a
    visitor with a huge share of the views is never sorted in one task.
    """
    views = page_view_rows(events, "user_id", "epoch_s").where(F.col("user_id").isNotNull())
    sessions = gap_sessions(views.withColumn("day", utc_day()), ["day", "user_id"],
                            "epoch_s", "seq", gap)
    return sessions.select("day", "user_id",
                           F.timestamp_seconds("first").alias("session_start"),
                           F.timestamp_seconds("last").alias("last_view"),
                           F.col("events").alias("views"))


def cart_to_purchase_conversion_daily(events: DataFrame, within: int = DAY) -> DataFrame:
    """Per UTC day and category of a cart add, the share of cart adds that
    the same visitor followed with a purchase of the same item less than
    ``within`` seconds (one day) later.

    Each cart add looks at the earliest later purchase of its
    ``(visitor, item)``, found per hour bucket by the ordered matcher, so a
    visitor with a huge number of events is never sorted in one task.
    Rows with no visitor or item id cannot be matched and are left out.
    """
    b = F.trim("behavior")
    rows = (events.where(b.isin("cart", "buy") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            .select("seq", "user_id", "item_id", "category_id", "epoch_s", b.alias("b")))
    carts = followed_by(rows, ["user_id", "item_id"], F.col("b") == "cart",
                        F.col("b") == "buy", ["category_id"])
    bought = F.col("next").isNotNull() & (F.col("next.time") - F.col("epoch_s") < within)
    return carts.groupBy(utc_day().alias("day"), "category_id").agg(
        F.count(F.lit(1)).alias("carts"), F.count(F.when(bought, 1)).alias("purchased")
    ).withColumn("conversion_rate", F.col("purchased") / F.col("carts"))


def repeat_buyers_by_category_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and category: buyers, and those of them who had already
    bought in the category on an earlier day.

    Purchases are first reduced to one row per ``(category, buyer, day)``,
    combined before the shuffle, so a buyer with many purchases adds one row
    per day; each buyer's first day then comes from a window over those
    rows, bounded by the number of days, not of purchases.  Purchases with
    no buyer or no category are left out.
    """
    buys = (events.where(is_exactly(F.trim("behavior"), "buy") & F.col("user_id").isNotNull()
                         & F.col("category_id").isNotNull())
            .select("category_id", "user_id", utc_day().alias("day")))
    days = buys.dropDuplicates()
    first = F.min("day").over(Window.partitionBy("category_id", "user_id"))
    return days.withColumn("_repeat", F.col("day") > first).groupBy("day", "category_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("_repeat"), 1)).alias("repeat_buyers"))


# ---------------------------------------------------------------- runners


def run_hot_items(spark, tables_dir):
    return hot_items(_events(spark, tables_dir))


def run_hot_users(spark, tables_dir):
    return hot_users(_events(spark, tables_dir))


def run_hot_categories(spark, tables_dir):
    return hot_categories(_events(spark, tables_dir))


def run_hot_items_report(spark, tables_dir):
    return hot_items_report(_events(spark, tables_dir))


def run_hot_items_per_category(spark, tables_dir):
    return hot_items_per_category(_events(spark, tables_dir))


def run_mean_event_time_per_window(spark, tables_dir):
    return mean_event_time_per_window(_events(spark, tables_dir))


def run_page_views_hourly(spark, tables_dir):
    return page_views_hourly(_events(spark, tables_dir))


def run_unique_visitors_hourly(spark, tables_dir):
    return unique_visitors_hourly(_events(spark, tables_dir))


def run_unique_visitors_bitmap(spark, tables_dir):
    return unique_visitors_bitmap(_events(spark, tables_dir))


def run_running_unique_visitors(spark, tables_dir):
    return running_unique_visitors(_events(spark, tables_dir))


def run_hll_unique_visitors_hourly(spark, tables_dir):
    return hll_unique_visitors_hourly(_events(spark, tables_dir))


def run_daily_unique_visitors(spark, tables_dir):
    return daily_unique_visitors(_events(spark, tables_dir))


def run_behavior_counts_hourly(spark, tables_dir):
    return behavior_counts_hourly(_events(spark, tables_dir))


def run_item_behavior_funnel_daily(spark, tables_dir):
    return item_behavior_funnel_daily(_events(spark, tables_dir))


def run_session_page_paths_daily(spark, tables_dir):
    return session_page_paths_daily(_events(spark, tables_dir))


def run_cart_to_purchase_conversion_daily(spark, tables_dir):
    return cart_to_purchase_conversion_daily(_events(spark, tables_dir))


def run_repeat_buyers_by_category_daily(spark, tables_dir):
    return repeat_buyers_by_category_daily(_events(spark, tables_dir))


def run_page_views_by_category_hourly(spark, tables_dir):
    return page_views_by_category_hourly(_events(spark, tables_dir))


def merge_behavior_events(events: DataFrame, path: str) -> int:
    """Merge behaviour events into the clean table at ``path``, keyed by
    arrival number; returns the number of rows added."""
    from larkspur.sources.sinks import merge_new_rows

    return merge_new_rows(events.select("seq", "user_id", "item_id", "category_id",
                                        "behavior", "epoch_s"), path)


def run_merge_behavior_events(spark, tables_dir, path=None):
    """Merge the whole table into the clean table at ``path`` and return that.

    Running it again on the same ``path`` adds only rows that are new.  Without
    a ``path`` the table starts empty, in a folder of this run.
    """
    from larkspur.session import run_dir
    from larkspur.sources.sinks import read_merged

    path = path or f"{run_dir(spark, 'merge_behavior_events')}/clean"
    merge_behavior_events(_events(spark, tables_dir), path)
    return read_merged(spark, path)
