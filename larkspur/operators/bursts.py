"""Uninterrupted bursts of failures per key.

Events of a key are walked in ``(time, seq)`` order.  With no open burst a
failure opens one whose deadline is its time plus ``within``.  An event at
or before the deadline joins the burst if it is a failure and cancels it if
it is not.  An event after the deadline closes the burst (reported when it
holds ``min_fails`` failures) and is then handled afresh.

What a burst would hold if it began at a given failure depends on the next
``within`` seconds only, so running sums over overlapping time slices tell it
for every failure, after one shuffle.  Which failures do begin a burst is plain
where a streak of failures begins.  Later ones in a streak depend on the burst
before them, of which only the deadline matters, and a slice can meet no more
than a few: each slice works out which deadline it leaves for every one that it
could enter with.  One small row per key and slice is then chained in order of
time, and the slices report their bursts side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.sequences import drop_copies, time_slices


def failure_bursts(events: DataFrame, key: str, is_failure: Column, within_s: int = 2,
                   min_fails: int = 2, bucket: int = 300) -> DataFrame:
    """One row per reported burst: ``key, first_seq, first_time, fails``.

    ``events`` has ``key``, ``seq`` and ``epoch_s``; copies of an event count
    once.
    """
    rows = events.select(key, "seq", "epoch_s", is_failure.alias("_fail"))
    in_order = Window.partitionBy(key, "_bucket").orderBy("epoch_s", "seq")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    by_deadline = Window.partitionBy(key, "_bucket").orderBy("epoch_s").rangeBetween(
        Window.unboundedPreceding, within_s)

    def from_here(kind: Column) -> Column:
        ones = kind.cast("long")
        return F.sum(ones).over(by_deadline) - F.coalesce(F.sum(ones).over(earlier), F.lit(0))

    rows = (drop_copies(time_slices(rows, "epoch_s", within_s, within_s, bucket), in_order)
            .withColumn("_prev", F.lag(F.struct("epoch_s", "_fail")).over(in_order))
            .withColumn("fails", from_here(F.col("_fail")))
            .withColumn("_others", from_here(~F.col("_fail"))))
    goes_on = F.coalesce(F.col("_prev._fail") & (F.col("epoch_s") - F.col("_prev.epoch_s") <= within_s), F.lit(False))
    # A lone failure, or one that another event cancels, ends its streak: no later burst depends on it.
    possible = rows.where(F.col("_whole") & F.col("_fail") & (F.col("_others") == 0)
                          & (F.col("fails") >= min(min_fails, 2))
                          & (~goes_on | (F.col("_prev.epoch_s") < F.col("epoch_s"))))
    slices = possible.groupBy(key, "_bucket").agg(F.array_sort(F.collect_list(F.struct(
        F.col("epoch_s").alias("first_time"), F.col("seq").alias("first_seq"), "fails",
        goes_on.alias("goes_on")))).alias("_possible")).withColumn("_start", F.col("_bucket") * bucket + within_s)

    def begins(one: Column, deadline: Column) -> Column:
        return ~one["goes_on"] | (one["first_time"] > deadline)

    # The deadline of an earlier slice has passed when this one starts (-1), or lies less than within_s ahead.
    leaving = F.transform(F.sequence(F.lit(-1), F.lit(within_s - 1)), lambda ahead: F.aggregate(
        "_possible", F.col("_start") + ahead, lambda deadline, one: F.when(
            begins(one, deadline), one["first_time"] + within_s).otherwise(deadline)))
    entering = (slices.select(key, "_bucket", "_start", leaving.alias("_leaving"))
                .repartition(key).sortWithinPartitions(key, "_bucket")
                .mapInPandas(partial(chain, key), possible.select(key, "_bucket", F.lit(0).cast("long").alias("_deadline")).schema))

    begun = F.aggregate(
        "_possible", F.struct(F.col("_deadline").alias("deadline"), F.filter("_possible", lambda one: F.lit(False)).alias("bursts")),
        lambda state, one: F.when(begins(one, state["deadline"]), F.struct(
            (one["first_time"] + within_s).alias("deadline"), F.concat(state["bursts"], F.array(one)).alias("bursts"))).otherwise(state))
    return (slices.join(entering, [key, "_bucket"]).select(key, F.inline(begun["bursts"]))
            .where(F.col("fails") >= min_fails).select(key, "first_seq", "first_time", "fails"))


def chain(key: str, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The deadline with which each slice of a key is entered; slices come by key, in order of time."""
    last_key, deadline = None, 0
    for batch in batches:
        entered = []
        for k, start, leaving in zip(batch[key], batch["_start"], batch["_leaving"]):
            ahead = max(deadline - start, -1) if k == last_key else -1
            entered.append(start + ahead)
            last_key, deadline = k, leaving[ahead + 1]
        yield batch[[key, "_bucket"]].assign(_deadline=entered)
