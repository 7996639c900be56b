"""Event-time windows over integer epoch columns.

Sliding windows are computed from panes: the input is first aggregated per
slide-wide pane (a partial aggregate before the shuffle), and each pane is
then added to the ``size / slide`` windows that cover it.  Spark's own
``window(ts, size, slide)`` instead copies every input row once per
overlapping window, which for one-hour windows advancing by a second means
3,600 copies of every row before any aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import floor_div


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Above this many windows per row, keyed sums go through change points.
DENSE_RATIO = 4

# A task gets about so many rows of a table whose size is known.
ROWS_PER_TASK = 500_000

# Length of the blocks that a key's windows are summed in, in window lengths.
BLOCK_WINDOWS = 8


def spread(df: DataFrame, rows: int | None, *cols: str) -> DataFrame:
    """``df`` shuffled by ``cols``, so that a task's share stays the same however many ``rows`` there are."""
    tasks = (rows or 0) // ROWS_PER_TASK + 1
    if tasks == 1:
        return df.repartition(*cols)
    # Spark keeps a number that it is given.  Others it lowers by the bytes shuffled, which
    # are few for a row that takes much memory once it is grouped and sorted.
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *cols)


def sliding_sums(df: DataFrame, time_col, size: int, slide: int,
                 keys=(), values: dict[str, Column] | None = None,
                 method: str = "auto", copies: str | None = None, rows: int | None = None) -> DataFrame:
    """Sums per key and sliding window ``[start, start + size)``.

    ``time_col`` is an integer epoch column; ``size`` and ``slide`` use the
    same unit and window starts are the multiples of ``slide``.  ``values``
    maps output names to Columns to sum (``F.lit(1)`` counts rows).  The
    result has ``window_start`` and ``window_end`` as epoch numbers, the
    keys and one column per value; only windows with rows appear.

    ``method`` picks how panes become windows: ``"expand"`` adds each pane
    to its ``size / slide`` windows and aggregates again, ``"segments"``
    turns panes into change points (see :func:`_segment_windows`), and
    ``"auto"`` uses segments when there are keys and a row lies in more
    than four windows.  Segments shuffle two change points per pane instead
    of one copy per window, but sort a key's change points of a time block in
    one task, so without keys panes are expanded.

    Rows equal in the column ``copies`` are the same in all others and count
    once; they meet where their pane is summed, without a shuffle of their own.
    ``rows`` is the number of rows if known: with it, no task's share of a
    large table grows with the table.
    """
    if size <= 0 or slide <= 0 or size % slide:
        raise ValueError("size must be a positive multiple of slide")
    values = values or {"cnt": F.lit(1)}
    keys = list(keys)
    n = size // slide
    names = [*values.keys(), "_rows"]
    placed = df.withColumn("_pane", floor_div(time_col, slide))
    if copies:
        placed = spread(placed, rows, "_pane", *keys).dropDuplicates(["_pane", *keys, copies])
    panes = (placed.groupBy("_pane", *keys)
             .agg(*[F.sum(v).alias(k) for k, v in values.items()],
                  F.count(F.lit(1)).alias("_rows")))
    if method == "auto":
        method = "segments" if keys and n > DENSE_RATIO else "expand"
    if n == 1:
        windows = panes
    elif method == "expand":
        windows = (panes.withColumn("_pane", F.explode(
            F.sequence(F.col("_pane") - F.lit(n - 1), F.col("_pane"))))
            .groupBy("_pane", *keys).agg(*[F.sum(k).alias(k) for k in names]))
    elif method == "segments":
        windows = _segment_windows(panes, keys, names, n, rows)
    else:
        raise ValueError(f"unknown method {method!r}")
    start = F.col("_pane") * F.lit(slide)
    return windows.select(start.alias("window_start"),
                          (start + F.lit(size)).alias("window_end"),
                          *keys, *values.keys())


def _segment_windows(panes: DataFrame, keys, names, n: int, rows: int | None) -> DataFrame:
    """Windows from panes through change points.

    A pane ``p`` enters the window that starts at pane ``p - n + 1`` and
    leaves after the one starting at ``p``.  Each pane therefore gives two
    change points per key: ``+values`` at ``p - n + 1`` and ``-values`` at
    ``p + 1``.  A running sum over a key's sorted change points gives the
    sums of every window from that point up to the next one, so each
    constant stretch is expanded into its windows only at the very end,
    with no shuffle after the expansion.

    Window starts are cut into blocks of :data:`BLOCK_WINDOWS` window lengths,
    and each block is summed on its own: a pane whose windows start in two
    blocks enters both.  So one key's history is spread over many tasks, and a
    task sorts at most two change points per pane of a block.
    """
    block = n * BLOCK_WINDOWS
    first, last = F.col("_pane") - F.lit(n - 1), F.col("_pane")
    blocks = panes.withColumn("_block", F.explode(F.sequence(floor_div(first, block), floor_div(last, block))))
    # Both change points come out of one generator, so the panes (and
    # everything upstream of them) are computed once rather than once per
    # branch of a union.
    enter = F.struct(F.greatest(first, F.col("_block") * block).alias("_point"),
                     *[F.col(k).alias(k) for k in names])
    leave = F.struct(F.least(last + 1, (F.col("_block") + 1) * block).alias("_point"),
                     *[(-F.col(k)).alias(k) for k in names])
    points = blocks.select(*keys, "_block", F.inline(F.array(enter, leave)))
    # One shuffle by key and block serves both the merge of equal points and
    # the running sum; grouping by point first would shuffle twice.
    part = [*keys, "_block"]
    changes = (spread(points, rows, *part).groupBy(*part, "_point")
               .agg(*[F.sum(k).alias(k) for k in names]))
    w = Window.partitionBy(*part).orderBy("_point")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = changes.select(*keys, "_point", F.lead("_point").over(w).alias("_until"),
                         *[F.sum(k).over(running).alias(k) for k in names])
    seg = seg.where(F.col("_rows") > 0)
    return seg.withColumn("_pane", F.explode(F.sequence(F.col("_point"), F.col("_until") - 1))) \
        .drop("_point", "_until")
