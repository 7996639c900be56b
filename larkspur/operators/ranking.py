"""Top-k per group and printable leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols, key: str, n: int, score: str = "cnt") -> DataFrame:
    """The ``n`` rows with the highest ``score`` per group, ranked from 1.

    Ties are broken by ``key`` ascending, so ranks are unique and gapless and
    the result does not depend on the order rows arrived in.  Spark plans the
    filter on ``row_number`` as a window group limit, which also trims each
    group to ``n`` rows before the shuffle, so a group with millions of keys
    ships only ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(score).desc(), F.col(key).asc())
    return (df.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def leaderboard_report(ranked: DataFrame, group_col: str, line: F.Column,
                       title: F.Column) -> DataFrame:
    """One text per group: a title line, then one line per rank in order.

    ``ranked`` holds at most ``n`` rows per group (the output of
    :func:`top_n`), so the per-group list is bounded by ``n``.
    """
    lines = F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("text"))))
    return (ranked.groupBy(group_col)
            .agg(lines.alias("_lines"))
            .select(group_col,
                    F.concat_ws("\n", title,
                                F.array_join(F.transform("_lines", lambda x: x["text"]), "\n"))
                    .alias("report")))
