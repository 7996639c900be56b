"""How late rows arrive relative to the event times seen before them.

A row's lateness is the greatest event time among rows that arrived before
it (smaller ``seq``) minus its own event time, or zero.  That running
maximum runs over the whole table in arrival order, which a single window
would compute in one task.  It is built in two levels instead: a running
maximum inside blocks of ``block`` consecutive arrival numbers, and a
running maximum over the per-block maxima (one row per block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import floor_div

DEFAULT_BLOCK = 1 << 20


def lateness(rows: DataFrame, time: Column, seq_col: str = "seq",
             block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``lateness`` (same unit as ``time``) to one row per arrival."""
    d = rows.withColumn("_t", time).withColumn("_block", floor_div(seq_col, block))
    inside = Window.partitionBy("_block").orderBy(seq_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_seen", F.max("_t").over(inside))
    blocks = d.groupBy("_block").agg(F.max("_t").alias("_bmax"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_earlier", F.max("_bmax").over(before)).drop("_bmax")
    d = d.join(blocks, "_block", "left")
    seen = F.greatest("_seen", "_earlier")
    late = F.greatest(F.coalesce(seen - F.col("_t"), F.lit(0)), F.lit(0))
    return d.withColumn("lateness", late).drop("_t", "_block", "_seen", "_earlier")
