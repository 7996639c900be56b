"""From raw documents to a tokenized training corpus.

Each stage takes ``(spark, docs, tables_dir)`` with the documents that the
stage before it kept, and returns a DataFrame:

1. ``language``: learn the languages from the labels and drop documents that
   are in none: without letters, or too far from every language's profile;
2. ``near copies``: keep one document, that with the smallest id, of every
   group of near copies (of documents that share an id, any one);
3. ``benchmark``: drop documents that quote the benchmark;
4. ``tokens``: encode the texts and check that they decode to themselves.

``run(spark, tables_dir)`` applies them to the ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm import bpe, decontamination, language, near_duplicates
from larkspur.llm.tables import read_corpus, tokenizer_file
from larkspur.session import keep, run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labels name."""
    judged = language.identify(docs, language.learn_profiles(docs), prediction="_language", score="_score")
    judged = keep(judged, f"{run_dir(spark, 'known-languages')}/judged")
    least = language.lowest_score(judged, "_score")
    return judged.where((F.col("_language") != language.UNKNOWN) & (F.col("_score") > 0) & (F.col("_score") >= least)).select(docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``: the id, or a new one if any id is null or repeated."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("_row", F.col("doc_id"))
    return keep(docs.withColumn("_row", F.monotonically_increasing_id()), f"{run_dir(spark, 'numbered-rows')}/docs")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies."""
    rows = _numbered(spark, docs)
    classes = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    copies = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    rows = _numbered(spark, docs)
    hits = decontamination.benchmark_hits(rows.select(F.col("_row").alias("doc_id"), "text"), read_corpus(spark, tables_dir, "benchmark"))
    return rows.join(hits.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, lang, source, token_ids, restored``: the ids, and whether they decode to the text."""
    vocabulary_file = tokenizer_file("byte_bpe_50k.json")
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary_file, restored="restored")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_quotes),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenized corpus of the ``documents`` in ``tables_dir``; each stage's result is kept as a table."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_corpus(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = keep(stage(spark, docs, tables_dir), f"{folder}/{k}")
    return docs
