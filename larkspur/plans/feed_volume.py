"""Hours in which an event feed delivered unusually little or much.

Input: event tables by name, each with ``seq`` and an event time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.columns import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_div
from larkspur.session import use_utc
from larkspur.sources.tables import read_table

FEEDS = ("user_behavior", "ad_clicks", "login_events", "order_events", "app_marketing")


def events_per_hour(feeds: dict[str, DataFrame]) -> DataFrame:
    """``table, hour, events`` for every feed and every hour in which any feed has an event.

    ``hour`` counts from 1970.  Events on 1970-01-01, from reset clocks, are left out.
    """
    times = []
    for name, events in feeds.items():
        seconds = floor_div("epoch_ms", 1000) if "epoch_ms" in events.columns else F.col("epoch_s")
        times.append(events.select(F.lit(name).alias("table"), "seq", seconds.alias("epoch_s")))
    counts = (reduce(DataFrame.unionByName, times).where(floor_div("epoch_s", SECONDS_PER_DAY) != 0)
              .groupBy("table", floor_div("epoch_s", SECONDS_PER_HOUR).alias("hour"))
              .agg(F.count_distinct("seq").alias("events")))
    by_hour = counts.groupBy("hour").agg(F.map_from_entries(F.collect_list(F.struct("table", "events"))).alias("n"))
    each = F.array(*[F.struct(F.lit(name).alias("table"), F.coalesce(F.col("n")[name], F.lit(0).cast("long")).alias("events"))
                     for name in feeds])
    return by_hour.select("hour", F.inline(each))


def _median_of_others(days: Column, i: Column) -> Column:
    """Median of ``events`` in the sorted array ``days`` without its element ``i``; null if it has no other."""
    others = F.size(days) - 1

    def at(place):
        return F.get(days, F.when(place < i, place).otherwise(place + 1))["events"]

    return F.when(others > 0, (at(F.floor((others - 1) / 2).cast("int")) + at(F.floor(others / 2).cast("int"))) / 2)


def feed_volume_alerts(feeds: dict[str, DataFrame]) -> DataFrame:
    """``table, window_end, events, expected, status`` for every feed and hour.

    ``expected`` is the feed's median at the same hour of all other days.  Less
    than half of it is ``low``, more than twice ``high``.
    """
    days = (events_per_hour(feeds).groupBy("table", F.pmod("hour", F.lit(24)).alias("hour_of_day"))
            .agg(F.sort_array(F.collect_list(F.struct("events", "hour"))).alias("days")))
    judged = F.transform("days", lambda day, i: F.struct(
        day["hour"].alias("hour"), day["events"].alias("events"), _median_of_others(F.col("days"), i).alias("expected")))
    status = (F.when(F.col("events") < F.col("expected") / 2, "low")
              .when(F.col("events") > F.col("expected") * 2, "high").otherwise("normal"))
    return days.select("table", F.inline(judged)).select(
        "table", F.timestamp_seconds((F.col("hour") + 1) * SECONDS_PER_HOUR).alias("window_end"),
        "events", "expected", status.alias("status"))


def run_feed_volume_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return feed_volume_alerts({name: read_table(spark, tables_dir, name) for name in FEEDS})
