"""Finding benchmark passages in training documents with spaced seeds.

A seed is a hash of some words of a short span; its mask leaves the other
words out, so a passage is still found where those were replaced.  Together
the three masks below hit every ten-word overlap with up to two replaced
words.  Items of six or seven words have a mask of their own, as one replaced
word always leaves three in a row.  The seeds of all documents are joined with
those of the benchmark, and a hit counts if the words around it agree.

Everything is a DataFrame expression.  Documents are read once and not
shuffled while the benchmark is small enough to send to every executor; a
larger one is joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import read_corpus
from larkspur.session import keep, run_dir

#: Offsets of the words that count; all start at the first word of the span.
MASKS = [(0, 1, 2, 4, 5), (0, 1, 3, 5, 6), (0, 1, 2, 5, 6)]
#: The same for items of fewer than ``LONG`` words; shorter ones than ``LEAST`` match nothing.
SHORT_MASKS = [(0, 1, 2)]
LEAST, LONG = 6, 8


def hashed_words(text: Column) -> Column:
    """A hash of each word; words are ASCII letters, digits and non-ASCII characters."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def words_before(masks: list[tuple], window: int) -> int:
    """How far before a hit a window that holds it may begin."""
    return window - 1 - min(mask[-1] for mask in masks)


def places(texts: DataFrame, masks: list[tuple], window: int) -> DataFrame:
    """A row for each word of ``texts(words, ...)``, with the words ``near`` it, null outside the text, and a
    hash of those that all ``masks`` share."""
    before = words_before(masks, window)
    near = F.array(*[F.get("words", F.col("place") + k) for k in range(-before, window)])
    shared = sorted(set.intersection(*map(set, masks)))
    return (texts.select("*", F.posexplode_outer("words").alias("place", "_word")).withColumn("near", near)
            .withColumn("shared", F.xxhash64(*[F.get("near", F.lit(before + k)) for k in shared])).drop("words", "_word"))


def seeds(placed: DataFrame, masks: list[tuple], window: int) -> DataFrame:
    """``placed`` with a row for each of the ``masks`` that fits into the text from its ``place`` on."""
    before = words_before(masks, window)
    hashes = [F.when(F.get("near", F.lit(before + mask[-1])).isNotNull(),
                     F.xxhash64(F.lit(k), *[F.get("near", F.lit(before + o)) for o in mask]))
              for k, mask in enumerate(masks)]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def agreement(window: int, before: int) -> Column:
    """The most equal words in any ``window`` of words around a hit."""
    equal = F.zip_with("near", "near_in_item", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    return F.array_max(F.transform(F.sequence(F.lit(1), F.lit(before + 1)), lambda start: F.aggregate(
        F.slice(equal, start, F.lit(window)), F.lit(0), lambda total, one: total + one)))


def matches(texts: DataFrame, items: DataFrame, masks: list[tuple], window: int, largest_broadcast: int, folder: str) -> DataFrame:
    """``doc_id, item_id, word, matched`` for each seed of ``masks`` at which enough words agree."""
    probes = keep(seeds(places(items, masks, window), masks, window).select(
        "seed", "shared", "item_id", "needed", F.col("near").alias("near_in_item")), f"{folder}/probes")
    shared = keep(probes.select("shared").distinct(), f"{folder}/shared")
    if probes.count() <= largest_broadcast:
        probes, shared = F.broadcast(probes), F.broadcast(shared)
    # The first join drops nearly every place by one hash; only the rest is tried with all masks.
    likely = places(texts, masks, window).join(shared, "shared", "left_semi")
    return (seeds(likely, masks, window).join(probes.drop("shared"), "seed")
            .select("doc_id", "item_id", F.col("place").alias("word"),
                    agreement(window, words_before(masks, window)).alias("matched"), "needed")
            .where("matched >= needed").drop("needed"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, similarity: float = 0.8,
                   largest_broadcast: int = 1_000_000) -> DataFrame:
    """``doc_id, item_id, first_word, matched_words`` for each document of
    ``docs(doc_id, text)`` and item of ``benchmark(item_id, text)`` that overlap.

    They overlap if in some ``window`` consecutive words (the whole item, if
    it is shorter) at least the share ``similarity`` is equal, case and
    punctuation aside.  ``first_word`` is the first such place, counted in
    words from 0.  Items of fewer than six words are too short to tell and
    match nothing, as do null texts.  Repeated rows count once.  A benchmark
    of up to ``largest_broadcast`` seeds, each of about 200 bytes however long
    its item is, goes to every executor.
    """
    folder = run_dir(docs.sparkSession, "decontamination")
    size = F.size("words")
    items = keep(benchmark.select("item_id", hashed_words(benchmark["text"]).alias("words")).distinct()
                 .where(size >= LEAST).withColumn("needed", F.ceil(F.least(size, F.lit(window)) * F.lit(similarity))),
                 f"{folder}/items")
    texts = docs.select("doc_id", hashed_words(docs["text"]).alias("words"))
    found = matches(texts, items.where(size >= LONG), MASKS, window, largest_broadcast, f"{folder}/long")
    short = items.where(size < LONG)
    if not short.isEmpty():
        found = found.unionByName(matches(texts, short, SHORT_MASKS, window, largest_broadcast, f"{folder}/short"))
    return found.groupBy("doc_id", "item_id").agg(F.min("word").alias("first_word"), F.max("matched").alias("matched_words"))


def run_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return benchmark_hits(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
