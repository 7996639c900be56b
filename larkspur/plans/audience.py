"""Jobs over what visitors do across days and items: who comes back, and what
is bought together.

Input columns: ``seq, user_id, item_id, behavior, epoch_s``.  Both jobs work on
sets of days or items, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import SECONDS_PER_DAY, utc_day
from larkspur.session import use_utc
from larkspur.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "user_behavior").where(F.col("user_id").isNotNull())


def visitor_retention_daily(events: DataFrame) -> DataFrame:
    """Per day of first visit, the visitors who are active on each later day.

    Events of 1970-01-01 come from reset device clocks and are left out.  A
    visitor is first reduced to one row a day, before the shuffle.
    """
    known_time = ~F.col("epoch_s").between(0, SECONDS_PER_DAY - 1)
    days = events.where(known_time).select("user_id", utc_day().alias("day")).distinct()
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    counts = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(
        F.count("*").alias("active"))
    size = F.max(F.when(F.col("day_no") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_no", size.alias("cohort_size"), "active",
                         (F.col("active") / size).alias("retention"))


def items_bought_together(events: DataFrame) -> DataFrame:
    """Every two items that one visitor bought on one day, with the number of
    such baskets and how far it lies above chance (``lift``).

    Baskets are joined with themselves on visitor and day, which adaptive
    execution splits where one visitor buys very much.
    """
    bought = (events.where(F.trim("behavior") == "buy")
              .select("user_id", utc_day().alias("day"), "item_id").distinct())
    pairs = (bought.withColumnRenamed("item_id", "item_a")
             .join(bought.withColumnRenamed("item_id", "item_b"), ["user_id", "day"])
             .where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("baskets")))
    items = bought.groupBy("item_id").agg(F.count("*").alias("n"))
    total = bought.select("user_id", "day").distinct().agg(F.count("*")).scalar()
    return (pairs.join(items.select(F.col("item_id").alias("item_a"), F.col("n").alias("baskets_a")), "item_a")
            .join(items.select(F.col("item_id").alias("item_b"), F.col("n").alias("baskets_b")), "item_b")
            .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * total
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def run_visitor_retention_daily(spark, tables_dir):
    return visitor_retention_daily(_events(spark, tables_dir))


def run_items_bought_together(spark, tables_dir):
    return items_bought_together(_events(spark, tables_dir))
