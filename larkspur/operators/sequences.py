"""Ordered matching of events per key: strict and relaxed contiguity.

Each key's events are ordered by ``(time, seq)``; copies of an event share
its ``seq`` and count once.  Sorting all events of a key in one task would put
a hot key (one user with a large share of the rows) on a single executor, so
every operator first cuts a key's events into time buckets and shuffles them
once, by ``(key, bucket)``.

* :func:`adjacent_pairs` looks a few seconds ahead only.  Its buckets overlap by
  that time (:func:`time_slices`), so no pair is cut.
* :func:`nearest_match` looks as far as it must.  What a bucket cannot answer
  comes from a small table with one row per ``(key, bucket)``: its size is
  bounded by the time span, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import floor_div

HOUR = 3600


def drop_copies(df: DataFrame, window, seq_col: str = "seq") -> DataFrame:
    """``df`` without rows that repeat the ``seq`` of the row before them in
    ``window``, which must sort copies next to each other."""
    return (df.withColumn("_before", F.lag(seq_col).over(window))
            .where(F.col("_before").isNull() | (F.col("_before") != F.col(seq_col))).drop("_before"))


def time_slices(df: DataFrame, time_col: str, back: int, ahead: int, bucket: int) -> DataFrame:
    """Rows in time buckets (``_bucket``) that overlap, to be windowed by key
    and bucket.

    The rows that open a bucket are there once more in the bucket before it.
    Exactly one copy of each row has ``_whole`` set: the one whose bucket holds
    all rows from ``back`` before it to ``ahead`` after it.  All lengths are in
    the unit of ``time_col``.
    """
    if not 0 < back + ahead <= bucket:
        raise ValueError("a bucket must be at least as long as the time looked at")
    own = floor_div(time_col, bucket)
    offset = F.pmod(F.col(time_col), F.lit(bucket))
    home = F.struct(own.alias("_bucket"), (offset >= back).alias("_whole"))
    before = F.struct((own - 1).alias("_bucket"), (offset < back).alias("_whole"))
    return df.select("*", F.inline(F.when(offset < back + ahead, F.array(home, before)).otherwise(F.array(home))))


def nearest_match(df: DataFrame, key, time_col: str, seq_col: str, candidate: Column,
                  fields, name: str = "next", direction: str = "after",
                  bucket: int = HOUR) -> DataFrame:
    """Add ``name``: a struct ``(time, seq, *fields)`` of the nearest other row
    of the same key, strictly after (or before) this row in ``(time, seq)``
    order, for which ``candidate`` holds; null when there is none.

    ``key`` is a column name or a list of them; ``time_col`` holds whole
    numbers, and ``bucket`` is in its unit.  Copies of a row are dropped.  The rows and the table of
    buckets come from the same shuffle if both need the same columns: name
    further columns of ``df`` in ``fields``, or leave them out of ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    after = direction == "after"
    payload = F.struct(F.col(time_col).alias("time"), F.col(seq_col).alias("seq"),
                       *[F.col(f).alias(f) for f in fields])
    pick = F.min if after else F.max
    slices = (df.withColumn("_bucket", floor_div(time_col, bucket))
              .repartition(*keys, "_bucket").withColumn("_cand", F.when(candidate, payload)))
    order = [F.col(time_col).desc(), F.col(seq_col).desc()] if after else \
        [F.col(time_col).asc(), F.col(seq_col).asc()]
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = drop_copies(slices, in_bucket, seq_col).withColumn(
        "_near", pick("_cand").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    across = Window.partitionBy(*keys).orderBy(
        F.col("_bucket").desc() if after else F.col("_bucket").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    buckets = (slices.groupBy(*keys, "_bucket").agg(pick("_cand").alias("_edge"))
               .withColumn("_beyond", pick("_edge").over(across)).drop("_edge"))
    return (rows.join(buckets, [*keys, "_bucket"], "left")
            .withColumn(name, F.coalesce("_near", "_beyond"))
            .drop("_bucket", "_cand", "_near", "_beyond"))


def adjacent_pairs(events: DataFrame, key: str, is_first: Column, is_then: Column,
                   within_s: int, fields=(), bucket: int = 300) -> DataFrame:
    """Strict contiguity: rows matching ``is_first`` whose very next event of
    the same key matches ``is_then`` less than ``within_s`` seconds later.

    Overlapping pairs are all reported: three quick failures give two.
    Copies of an event count once.  Returns the input columns plus ``next``
    (the partner as a struct of ``time, seq, *fields``).
    """
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("epoch_s", "seq")
    rows = drop_copies(time_slices(events, "epoch_s", 0, within_s, bucket), in_bucket)
    partner = F.struct(F.col("epoch_s").alias("time"), "seq", is_then.alias("_then"), *fields)
    pairs = rows.withColumn("_next", F.lead(partner).over(in_bucket)).where(
        F.col("_whole") & is_first & F.col("_next._then")
        & (F.col("_next.time") - F.col("epoch_s") < within_s))
    return pairs.select(*events.columns, F.col("_next").dropFields("_then").alias("next"))


def followed_by(events: DataFrame, key: str, is_first: Column, is_then: Column,
                fields=()) -> DataFrame:
    """Relaxed contiguity: every ``is_first`` row with the earliest later
    ``is_then`` row of its key (``next``, null when there is none).

    Rows of other kinds sit in between without effect, and one ``then`` row
    closes every ``first`` row before it that has no earlier ``then``.
    """
    matched = nearest_match(events, key, "epoch_s", "seq", is_then, list(fields), "next")
    return matched.where(is_first)
