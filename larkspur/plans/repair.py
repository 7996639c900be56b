"""Repair of stored behavior events, so that later jobs can rely on them.

Input columns: ``seq, user_id, item_id, category_id, behavior, epoch_s``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import SECONDS_PER_DAY, floor_div
from larkspur.operators.dedup import one_per_seq
from larkspur.session import keep, run_dir, use_utc
from larkspur.sources.tables import read_table

SEQ_BLOCK = 1 << 18


def _numbered(events: DataFrame) -> DataFrame:
    """``events`` with ``good``, the number of rows up to their own in ``seq``
    order whose clock was ``set``.

    Rows are counted within blocks of ``seq``; only one row a block is summed up
    in one place.
    """
    blocks = events.withColumn("block", floor_div("seq", SEQ_BLOCK))
    in_block = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ones = F.col("set").cast("long")
    before = (blocks.groupBy("block").agg(F.sum(ones).alias("n"))
              .select("block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (blocks.withColumn("in_block", F.sum(ones).over(in_block)).join(before, "block")
            .withColumn("good", F.col("before") + F.col("in_block")).drop("block", "before", "in_block"))


def repair_events(events: DataFrame, look_back: int = 20) -> DataFrame:
    """Every event once, with these repairs, and ``repaired`` if any changed it:

    * ``behavior`` without spaces at its ends and with A-Z in lower case;
    * a missing ``category_id`` from most events of the same item (ties: the smaller);
    * a time on 1970-01-01, from a reset clock, becomes the latest time among the
      ``look_back`` events that arrived last before it with a clock that was set.

    What cannot be told stays as it is.  Repairing the result changes nothing.
    """
    folder = run_dir(events.sparkSession, "repair-events")
    events = one_per_seq(events.select("seq", "user_id", "item_id", "category_id", "behavior", "epoch_s"))
    rows = keep(_numbered(events.withColumn("set", floor_div("epoch_s", SECONDS_PER_DAY) != 0)), f"{folder}/numbered")

    # Few rows need a time or a category: only they are joined, and the rest is not shuffled again.
    wanted = rows.where("not set").select(F.col("good").alias("upto")).distinct()
    recent = (wanted.select("upto", F.explode(F.sequence(F.col("upto") - (look_back - 1), "upto")).alias("good"))
              .join(rows.where("set").select("good", "epoch_s"), "good")
              .groupBy(F.col("upto").alias("good")).agg(F.max("epoch_s").alias("new_time")))
    most = (rows.where("category_id is not null").groupBy("item_id", "category_id").agg(F.count("*").alias("n"))
            .groupBy("item_id").agg(F.max_by("category_id", F.struct("n", -F.col("category_id").cast("long")))
                                    .alias("new_category")))
    faulty = F.col("category_id").isNull() | ~F.col("set")
    whole = rows.where(~faulty).withColumns({"new_time": F.lit(None).cast("long"), "new_category": F.lit(None).cast("int")})
    mended = (rows.where(faulty).join(recent, "good", "left").join(most, "item_id", "left"))

    values = {"category_id": F.coalesce("category_id", "new_category"),
              "behavior": F.translate(F.trim("behavior"), ascii_uppercase, ascii_lowercase),
              "epoch_s": F.when(F.col("set"), F.col("epoch_s")).otherwise(F.coalesce("new_time", "epoch_s"))}
    same = [F.col(name).eqNullSafe(value) for name, value in values.items()]
    return whole.unionByName(mended).select(
        "seq", "user_id", "item_id", *[value.alias(name) for name, value in values.items()],
        (~(same[0] & same[1] & same[2])).alias("repaired"))


def run_repair_behavior_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired events, written as a table."""
    use_utc(spark)
    return keep(repair_events(read_table(spark, tables_dir, "user_behavior")), run_dir(spark, "repaired-events"))
