"""Distinct counts: exact, bitmap-backed and running.

All three avoid gathering a whole window into one task.  The bitmap count
splits each window's bitmap into Spark's 32,768-bit chunks, so the state per
group is one 4 KiB chunk; the running count sorts only one second of one
window at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bitmap_distinct(df: DataFrame, group_cols, offset: str, name: str = "uv") -> DataFrame:
    """Number of distinct non-negative ``offset`` values per group.

    Each group's offsets are set in Spark bitmaps, one per 32,768-value
    bucket; the bits of every bucket are counted and the buckets summed.
    Partial aggregation merges bitmaps on the map side.
    """
    o = F.col(offset)
    per_bucket = (df.groupBy(*group_cols, F.bitmap_bucket_number(o).alias("_bucket"))
                  .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(o)))
                       .alias("_bits")))
    return per_bucket.groupBy(*group_cols).agg(F.sum("_bits").cast("long").alias(name))


def running_distinct(df: DataFrame, group_col: str, second_col: str, seq_col: str,
                     value_col: str, name: str = "uv") -> DataFrame:
    """For every row, the distinct ``value_col`` count of its group so far.

    Rows of a group are ordered by ``(second_col, seq_col)``; a row's count
    includes itself.  ``second_col`` must be an integer time that slices the
    group into pieces (epoch seconds within an hour give at most 3,600).

    The plan never sorts a whole group in one task:

    1. the first occurrence of each value per group is an aggregate
       (``min`` of ``(second, seq)``), which combines before the shuffle even
       when one value is very frequent;
    2. first occurrences are counted per second, and a window over a group's
       seconds (at most one row per second) gives the count before each
       second;
    3. within one second, first occurrences and rows are merged in ``seq``
       order and a running sum gives the count up to each row.
    """
    g, s, q = F.col(group_col), F.col(second_col), F.col(seq_col)
    firsts = (df.groupBy(group_col, value_col)
              .agg(F.min(F.struct(s.alias("s"), q.alias("q"))).alias("_f"))
              .select(group_col, F.col("_f.s").alias(second_col), F.col("_f.q").alias(seq_col),
                      F.lit(1).alias("_flag"), F.lit(0).alias("_row")))
    rows = df.select(group_col, second_col, seq_col,
                     F.lit(0).alias("_flag"), F.lit(1).alias("_row"),
                     *[c for c in df.columns if c not in (group_col, second_col, seq_col)])
    marks = rows.unionByName(firsts, allowMissingColumns=True)
    within = Window.partitionBy(group_col, second_col).orderBy(seq_col, "_row") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = marks.withColumn("_within", F.sum("_flag").over(within)).where(F.col("_row") == 1)
    earlier = Window.partitionBy(group_col).orderBy(second_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    per_second = (marks.groupBy(group_col, second_col).agg(F.sum("_flag").alias("_firsts"))
                  .withColumn("_before", F.coalesce(F.sum("_firsts").over(earlier), F.lit(0)))
                  .drop("_firsts"))
    out = running.join(per_second, [group_col, second_col])
    return (out.withColumn(name, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_flag", "_row", "_within", "_before"))
