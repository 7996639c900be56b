"""Collapsing re-delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_seq(df: DataFrame, key: str = "seq") -> DataFrame:
    """Keep one row per arrival number.

    A re-delivered row repeats every column of the original, so any copy
    will do.  Apply filters and projections first: the deduplication is a
    shuffle keyed by ``seq`` and should carry only the columns the job needs.
    """
    return df.dropDuplicates([key])
