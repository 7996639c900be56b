"""Reading the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table, a Parquet file or a folder of parts."""
    return spark.read.parquet(table_path(tables_dir, name))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that
    the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def number_rows(table: DataFrame, first: int = 1) -> DataFrame:
    """``table``, written with ``row`` from ``monotonically_increasing_id``, with a small ``id`` for each row instead.

    Ids begin at ``first`` and hardly exceed the number of rows where tasks wrote about as many rows each.
    """
    task, row = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    tasks = table.agg(F.max(task)).first()[0] or 0
    return table.withColumn("id", row * F.lit(tasks + 1) + task + first).drop("row")
