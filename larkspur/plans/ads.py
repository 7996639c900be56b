"""Jobs over ad clicks: regional counts and click-fraud filtering.

Input columns: ``seq, user_id, ad_id, province, city, epoch_s``.  A
re-delivered click repeats its ``seq`` and counts once.  Province and city
are compared exactly, so ``Ferfer`` and ``ferfer`` are two regions.

Jobs under the daily cap take the clicks that :func:`ad_click_cap_tags` tagged:
to run several of them, write the tagged clicks once (``sinks.write_apart`` keeps
each status in a folder of its own) and pass that table to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import floor_div, hour_end
from larkspur.operators.cap import PASS, WARN, daily_cap
from larkspur.operators.dedup import one_per_seq
from larkspur.operators.ranking import top_n
from larkspur.operators.windows import sliding_sums
from larkspur.session import run_dir, use_utc
from larkspur.sources.sinks import write_apart
from larkspur.sources.tables import read_table

HOUR = 3600
FIVE_SECONDS = 5
THRESHOLD = 100


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "ad_clicks")


def blacklist_message(threshold: int = THRESHOLD) -> str:
    """The warning text of a capped ``(user, ad, day)``."""
    return f"click over{threshold}today"


def province_counts(clicks: DataFrame, size: int = HOUR, slide: int = FIVE_SECONDS) -> DataFrame:
    """Clicks per province and sliding window (``window_end, province, cnt``).

    ``clicks`` holds one row per click.  With one-hour windows every five
    seconds a click lies in 720 windows; the counts are built from
    five-second panes.
    """
    rows = clicks.where(F.col("province").isNotNull())
    counts = sliding_sums(rows, "epoch_s", size, slide, ["province"], {"cnt": F.lit(1)})
    return counts.select(F.timestamp_seconds("window_end").alias("window_end"), "province",
                         F.col("cnt").cast("long"))


def ad_clicks_by_province(clicks: DataFrame, size: int = HOUR,
                          slide: int = FIVE_SECONDS) -> DataFrame:
    """Clicks per province per sliding hour advancing by five seconds."""
    return province_counts(one_per_seq(clicks.select("seq", "province", "epoch_s")), size, slide)


def ad_click_cap_tags(clicks: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Every click tagged ``pass``, ``warn`` or ``drop`` under the daily cap."""
    rows = clicks.select("seq", "user_id", "ad_id", "province", "city", "epoch_s")
    return daily_cap(rows, ("user_id", "ad_id"), threshold)


def ad_clicks_filtered(tagged: DataFrame, size: int = HOUR, slide: int = FIVE_SECONDS) -> DataFrame:
    """Clicks per province and sliding hour, counting only passed clicks.

    A click with no province still takes its place in the cap.
    """
    return province_counts(tagged.where(F.col("status") == PASS), size, slide)


def ad_blacklist(tagged: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One warning per capped ``(user, ad, day)``, at its first rejected click."""
    return tagged.where(F.col("status") == WARN).select(
        "user_id", "ad_id", "day", F.col("seq").alias("warn_seq"),
        F.timestamp_seconds("epoch_s").alias("warn_ts"),
        F.lit(blacklist_message(threshold)).alias("msg"))


def top_ads_per_province_daily(tagged: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` ads with most passed clicks per province and UTC day."""
    counts = (tagged.where((F.col("status") == PASS) & F.col("province").isNotNull())
              .groupBy("day", "province", "ad_id").agg(F.count(F.lit(1)).alias("cnt")))
    return top_n(counts, ["day", "province"], "ad_id", n) \
        .select("day", "province", "rank", "ad_id", "cnt")


def ad_fraud_summary_daily(tagged: DataFrame) -> DataFrame:
    """Per ad and UTC day: clicks, passed, rejected and capped users."""
    passed = F.col("status") == PASS
    return tagged.groupBy("day", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count(F.when(passed, 1)).alias("passed"),
        F.count(F.when(~passed, 1)).alias("rejected"),
        F.count_distinct(F.when(F.col("status") == WARN, F.col("user_id"))).alias("capped_users"))


def ad_clicks_by_city_daily(tagged: DataFrame) -> DataFrame:
    """Clicks, passed clicks and distinct clickers per province, city and day."""
    rows = tagged.where(F.col("province").isNotNull() & F.col("city").isNotNull())
    return rows.groupBy("day", "province", "city").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("status") == PASS, 1)).alias("passed"),
        F.count_distinct("user_id").alias("users"))


def ad_click_cap_by_hour_of_day(tagged: DataFrame) -> DataFrame:
    """Per hour of the UTC day (0-23): clicks, clicks the cap rejects, and
    warnings, to show when in the day the cap bites.

    The result has at most 24 rows; each task combines its clicks per hour
    before the shuffle, so only partial counts move.
    """
    hour = floor_div(F.pmod(F.col("epoch_s"), F.lit(86400)), 3600)
    return tagged.groupBy(hour.cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("status") != PASS, 1)).alias("rejected"),
        F.count(F.when(F.col("status") == WARN, 1)).alias("warnings"))


def ad_unique_clickers_hourly(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct clickers per ad and tumbling UTC hour."""
    rows = one_per_seq(clicks.select("seq", "user_id", "ad_id", "epoch_s"))
    return rows.groupBy(hour_end().alias("window_end"), "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


def run_ad_click_cap_by_hour_of_day(spark, tables_dir):
    return ad_click_cap_by_hour_of_day(ad_click_cap_tags(_clicks(spark, tables_dir)))


def run_ad_clicks_by_province(spark, tables_dir):
    return ad_clicks_by_province(_clicks(spark, tables_dir))


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged clicks as a table, with passed clicks, warnings and drops written apart."""
    return write_apart(ad_click_cap_tags(_clicks(spark, tables_dir)), "status", run_dir(spark, "tagged-clicks"))


def run_ad_click_cap_tags(spark, tables_dir):
    tagged = _tagged(spark, tables_dir)
    return tagged.select("seq", "user_id", "ad_id", "province", "epoch_s", "day", "click_no", "status")


def run_ad_clicks_filtered(spark, tables_dir):
    return ad_clicks_filtered(_tagged(spark, tables_dir))


def run_ad_blacklist(spark, tables_dir):
    return ad_blacklist(_tagged(spark, tables_dir))


def run_top_ads_per_province_daily(spark, tables_dir):
    return top_ads_per_province_daily(ad_click_cap_tags(_clicks(spark, tables_dir)))


def run_ad_fraud_summary_daily(spark, tables_dir):
    return ad_fraud_summary_daily(ad_click_cap_tags(_clicks(spark, tables_dir)))


def run_ad_clicks_by_city_daily(spark, tables_dir):
    return ad_clicks_by_city_daily(ad_click_cap_tags(_clicks(spark, tables_dir)))


def run_ad_unique_clickers_hourly(spark, tables_dir):
    return ad_unique_clickers_hourly(_clicks(spark, tables_dir))
