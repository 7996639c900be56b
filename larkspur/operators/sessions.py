"""Gap sessions: a key's events split wherever activity pauses too long.

Sorting all events of a key in one task would put a hot key (one visitor
with a large share of the rows) on a single executor.  The events are
instead cut into time buckets, as the ordered matcher does:

1. inside a ``(key, bucket)`` slice, a sorted window marks every event that
   comes more than ``gap`` after the previous one and numbers those breaks;
   the events are then summed up per piece between breaks (a segment), on
   the same partitioning, so no second shuffle of the events is needed;
2. a key's segments -- at most one per bucket plus one per break, a number
   bounded by the time span and the gap, not by the data -- are ordered
   by a window; a segment opens a new session when it starts more than
   ``gap`` after the previous segment ends, and a running sum of those
   openings numbers the sessions;
3. a grouped aggregate on the same partitioning merges the segments of a
   session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import floor_div

DEFAULT_BUCKET_SECONDS = 3600


def gap_sessions(events: DataFrame, keys, time_col: str, seq_col: str, gap: int,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per session: ``*keys, session_no, first, last, events``.

    Events of a key are ordered by ``(time, seq)``; one that comes more than
    ``gap`` after the previous event starts a new session.  ``time_col``
    holds integer epoch seconds.  Sessions are numbered from 1 per key.
    """
    keys = list(keys)
    d = events.select(*keys, time_col, seq_col,
                      floor_div(time_col, bucket_seconds).alias("_bucket"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(time_col, seq_col)
    is_break = F.col(time_col) - F.lag(time_col).over(in_bucket) > gap
    d = d.withColumn("_brk", F.coalesce(is_break.cast("int"), F.lit(0)))
    d = d.withColumn("_inner", F.sum("_brk").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segments = d.groupBy(*keys, "_bucket", "_inner").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
        F.count(F.lit(1)).alias("_events"))
    across = Window.partitionBy(*keys).orderBy("_bucket", "_inner")
    opens = F.coalesce((F.col("_first") - F.lag("_last").over(across) > gap).cast("int"),
                       F.lit(1))
    numbered = segments.withColumn("session_no", F.sum(opens).over(
        across.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"))
    return numbered.groupBy(*keys, "session_no").agg(
        F.min("_first").alias("first"), F.max("_last").alias("last"),
        F.sum("_events").alias("events"))
