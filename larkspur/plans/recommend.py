"""Items to recommend to each visitor, learned from what other visitors look at.

Input columns: ``seq, user_id, item_id, behavior, epoch_s``.

An item's score for a visitor is the share of all visitors who know it, plus
what the visitor's own items add: how much more often than by chance the
visitors of those items turn to it soon before or after.  All steps grow with
the number of events, not with the square of a visitor's items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import SECONDS_PER_HOUR, floor_div, utc_day
from larkspur.session import keep, run_dir, use_utc
from larkspur.sources.tables import read_table

BEHAVIORS = ("pv", "cart", "fav", "buy")


def popular_first(known: DataFrame, folder: str) -> DataFrame:
    """``item_id, visitors, place``: items of ``known(user_id, item_id)`` by falling number of visitors, from place 1.

    The sorted table is written with a row number for each task; only the
    tasks' row counts are summed in one place.
    """
    items = keep(known.groupBy("item_id").agg(F.count("*").alias("visitors"))
                 .orderBy(F.desc("visitors"), "item_id").withColumn("row", F.monotonically_increasing_id()),
                 f"{folder}/items")
    items = items.withColumn("task", F.shiftright("row", 33))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = items.groupBy("task").agg(F.count("*").alias("n")).select(
        "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_task = F.col("row").bitwiseAND((1 << 33) - 1)
    return keep(items.join(tasks, "task").select("item_id", "visitors", (F.col("before") + in_task + 1).alias("place")),
                f"{folder}/places")


def seen_together(events: DataFrame, steps: int) -> DataFrame:
    """``a, b, together``: visitors who looked at both items within ``steps`` events of one hour; ``a`` is less than ``b``.

    Each event is paired with the next few only, and hours are separate, so
    a visitor with very many events is spread over tasks.  Copies of an event
    lie in its hour and are dropped there.
    """
    order = Window.partitionBy("user_id", "hour").orderBy("epoch_s", "seq")
    following = F.array(*[F.lead("item_id", k).over(order) for k in range(1, steps + 1)])
    pairs = (events.withColumn("hour", floor_div("epoch_s", SECONDS_PER_HOUR))
             .repartition("user_id", "hour").dropDuplicates(["user_id", "hour", "seq"])
             .select("user_id", "item_id", following.alias("next"))
             .select("user_id", "item_id", F.explode("next").alias("other_id")).where("item_id != other_id")
             .select("user_id", F.least("item_id", "other_id").alias("a"), F.greatest("item_id", "other_id").alias("b")))
    return pairs.distinct().groupBy("a", "b").agg(F.count("*").alias("together"))


def both_ways(counts: DataFrame) -> DataFrame:
    """``item_id, other_id, together``: each pair of :func:`seen_together` from either item."""
    both = F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_id")),
                   F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_id")))
    return counts.select(F.inline(both), "together")


def related_items(together: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """``item_id, related``: up to ``most`` items that an item's visitors turn to more often than by chance.

    ``gain`` is the share of the item's visitors beyond chance, less two
    standard deviations, so that a few coincidences count for nothing.
    """
    totals = together.groupBy("item_id").agg(F.sum("together").cast("double").alias("total"))
    chance = F.col("total") * F.col("other_total") / totals.agg(F.sum("total")).scalar()
    beyond = F.col("together") - chance - 2 * F.sqrt("together")
    gains = (together.join(totals, "item_id")
             .join(totals.select(F.col("item_id").alias("other_id"), F.col("total").alias("other_total")), "other_id")
             .withColumn("beyond", beyond).where("beyond > 0")
             .join(items.select("item_id", "visitors"), "item_id")
             .select("item_id", "other_id", (F.col("beyond") / F.col("visitors")).alias("gain")))
    best = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("gain"), "other_id"))
    return (gains.withColumn("n", best).where(F.col("n") <= most)
            .groupBy("item_id").agg(F.collect_list(F.struct("other_id", "gain")).alias("related")))


def recommend_items(events: DataFrame, each: int = 10, steps: int = 5, most_related: int = 20) -> DataFrame:
    """``user_id, rank, item_id, score``: for each visitor the ``each`` best items that are new to them.

    The latest day of ``events`` is left out of learning, so that it can judge
    the result.  A visitor gets fewer items only if they know nearly all.
    Repeated events change nothing; events without a visitor or item, or of
    another behavior, are ignored.
    """
    folder = run_dir(events.sparkSession, "recommend-items")
    events = events.where(F.trim("behavior").isin(*BEHAVIORS) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    last_day = events.agg(F.max(utc_day())).first()[0]
    events = events.where(utc_day() < F.lit(last_day)).select("seq", "user_id", "item_id", "epoch_s")
    pairs = keep(events.select("user_id", "item_id").distinct(), f"{folder}/pairs")
    items = popular_first(pairs, folder)
    visitors = pairs.select("user_id").distinct().count()
    n_items = items.count()
    related = related_items(both_ways(keep(seen_together(events, steps), f"{folder}/together")), items, most_related)

    # With j of a visitor's items up to some place, the new ones among the first (each + j) places are enough.
    by_place = Window.partitionBy("user_id").orderBy("place")
    known = keep(pairs.join(items, "item_id").select(
        "user_id", "item_id", "place", F.row_number().over(by_place).alias("j"),
        F.lead("place", 1, n_items + 1).over(by_place).alias("next"),
        F.count("*").over(Window.partitionBy("user_id")).alias("n")), f"{folder}/known")

    none = F.array().cast("array<bigint>")

    def between(first, last):
        return F.when(first <= last, F.sequence(first, last)).otherwise(none)

    first = F.when(F.col("j") == 1, between(F.lit(1).cast("long"), F.least(F.col("place") - 1, F.lit(each).cast("long")))).otherwise(none)
    after = between(F.col("place") + 1, F.least(F.col("next") - 1, F.col("j").cast("long") + each))
    popular = (known.where((F.col("j") == 1) | (F.col("place") < F.col("j") + each))
               .select("user_id", F.explode(F.concat(first, after)).alias("place"))
               .join(items, "place").select("user_id", "item_id", F.lit(0.0).alias("gain"), F.lit(False).alias("known")))
    personal = (known.join(related, "item_id").select("user_id", "n", F.inline("related"))
                .select("user_id", F.col("other_id").alias("item_id"), (F.col("gain") / F.col("n")).alias("gain"), F.lit(False).alias("known")))
    new = (popular.unionByName(personal)
           .unionByName(known.select("user_id", "item_id", F.lit(0.0).alias("gain"), F.lit(True).alias("known")))
           .groupBy("user_id", "item_id").agg(F.sum("gain").alias("gain"), F.max("known").alias("known")).where("not known"))
    score = F.col("visitors") / F.lit(visitors) + F.col("gain")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (new.join(items.select("item_id", "visitors"), "item_id").select("user_id", "item_id", score.alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= each)
            .select("user_id", "rank", "item_id", "score"))


def run_recommend_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new items for each visitor of the shop."""
    use_utc(spark)
    return recommend_items(read_table(spark, tables_dir, "user_behavior"))
