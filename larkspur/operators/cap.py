"""Daily cap of clicks per key, with pass / warn / drop tags.

Within each ``(keys, UTC day)`` clicks are numbered from 1 in
``(time, seq)`` order.  The count is tested before it is raised, so
``threshold + 1`` clicks pass; the next one warns and later ones drop.

Numbering a group with one window would sort a whole ``(user, ad, day)`` in
one task, and a click bot can make one group huge.  The number is instead
built in two levels:

* inside ``(keys, day, second)`` a dense rank over ``seq`` numbers the
  clicks of that second -- it also collapses re-delivered copies, which
  share their ``seq``, so no separate deduplication shuffle is needed;
* the clicks of each earlier second come from a per-second count table
  (at most 86,400 rows per group and day) with a running sum.

Both levels are partitioned by the same columns, so the click rows are
shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import utc_day

PASS, WARN, DROP = "pass", "warn", "drop"


def daily_cap(clicks: DataFrame, keys=("user_id", "ad_id"), threshold: int = 100,
              time_col: str = "epoch_s", seq_col: str = "seq") -> DataFrame:
    """Tag every click (one row per distinct ``seq``) with ``day``,
    ``click_no`` and ``status``."""
    keys = list(keys)
    d = clicks.withColumn("day", utc_day(time_col))
    part = [*keys, "day", time_col]
    w = Window.partitionBy(*part).orderBy(seq_col)
    d = (d.withColumn("_within", F.dense_rank().over(w))
         .withColumn("_prev_seq", F.lag(seq_col).over(w))
         .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col(seq_col)))
         .drop("_prev_seq"))
    per_second = d.groupBy(*part).agg(F.max("_within").alias("_n"))
    earlier = Window.partitionBy(*keys, "day").orderBy(time_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_second = per_second.withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = d.join(per_second, part).withColumn(
        "click_no", (F.col("_before") + F.col("_within")).cast("long"))
    status = (F.when(F.col("click_no") <= threshold + 1, PASS)
              .when(F.col("click_no") == threshold + 2, WARN).otherwise(DROP))
    return out.withColumn("status", status).drop("_within", "_before")
