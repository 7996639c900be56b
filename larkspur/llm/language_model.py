"""Scoring texts with a weighted backoff automaton of smoothed n-grams.

Every word of the training texts is counted and is a state.  Pairs of
neighbours seen more than once are arcs between them, and every state has a
failure arc with the weight that its arcs leave over; it leads to the root,
which knows all words.  Scoring walks a text once from left to right, carries
the state, and adds up log-probabilities.

Words and pairs grow with the corpus, so their counts stay distributed.  Texts
stay in blocks as indexes into their distinct words.  Each block sends its
distinct pairs as packed, sorted numbers to the shards that add them up, and
gets back only their sums; so it holds just the part of the automaton that its
own words and pairs make up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import fold, number_rows, read_corpus
from larkspur.llm.words import slices
from larkspur.session import keep, run_dir

#: The token that ends every text; no word is empty.
END = b""
DISCOUNT = 0.75
#: The number of the state at the start of a text.  Words have higher ones, or 0 if they are in no repeated pair.
START = 1
TEXT_AT_ONCE = 8 << 20
PAIRS_IN_SHARD = 1 << 20


def tokens(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


class Automaton(NamedTuple):
    """What each word of a walk meets: the weight of the arc that leads to it
    from the state before, 0 without one, and of that state's failure arc."""

    arcs: np.ndarray
    failure: np.ndarray

    def walk(self, root: np.ndarray) -> np.ndarray:
        """The log10 probability of each word; ``root`` is its probability at the root."""
        return np.log10(self.arcs + self.failure * root)


def coded_blocks(docs: DataFrame) -> DataFrame:
    """``block, ids, train, sizes, codes, words, n``: texts of ``docs(doc_id, text, train)`` as indexes into ``words``.

    ``sizes`` are the tokens of each text and ``n`` counts each word in training texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = 0
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64))
            for a, b in slices(ends, TEXT_AT_ONCE):
                own = [tokens(t) for t in texts[a:b].to_pylist()]
                sizes, train = np.array([len(t) for t in own]), batch.column(3)[a:b]
                coded = pa.array([w for t in own for w in t], pa.binary()).dictionary_encode()
                codes = coded.indices.to_numpy()
                n = np.bincount(codes, np.repeat(train.to_numpy(zero_copy_only=False), sizes), len(coded.dictionary)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(batch.column(0)[0].as_py() << 32) + blocks]), one(batch.column(1)[a:b]), one(train), one(pa.array(sizes)),
                     pa.array([_pack(codes)]), one(coded.dictionary.cast(pa.string())), one(pa.array(n))],
                    names=["block", "ids", "train", "sizes", "codes", "words", "n"])
                blocks += 1

    return docs.select(F.spark_partition_id(), "doc_id", "text", "train").mapInArrow(
        code, f"block long, ids array<{kind}>, train array<boolean>, sizes array<long>, codes binary, words array<string>, n array<long>")


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, int(count) * np.dtype(kind).itemsize, "zstd"), kind)


def _shard(pairs: np.ndarray, bits: int) -> np.ndarray:
    mixed = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)


class Block:
    """The texts of a row of :func:`coded_blocks`, with the ``numbers(place, id, ...)`` of its words."""

    def __init__(self, row: dict, numbers: pa.Table, shard_bits: int) -> None:
        self.sizes, self.train = np.array(row["sizes"]), np.array(row["train"], bool)
        self.codes = _unpack(row["codes"], self.sizes.sum(), np.int32)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.n = np.array(row["n"])
        self.numbers = {name: self.by_word(numbers, name) for name in numbers.column_names if name not in ("of", "place")}
        ids = self.numbers["id"][self.codes].astype(np.uint64)
        before = np.append(np.uint64(0), ids[:-1])
        before[self.starts] = START
        # Pairs in order of shard; number 0 stands for words that no repeated pair has.
        known = np.flatnonzero((ids > 0) & (before > 0))
        pairs, which = np.unique((before[known] << np.uint64(32)) | ids[known], return_inverse=True)
        shards = _shard(pairs, shard_bits).astype(np.int64)
        order = np.argsort(shards, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.pairs, self.shards, self.known, self.which = pairs[order], shards[order], known, place[which]

    def by_word(self, numbers: pa.Table, name: str) -> np.ndarray:
        column = numbers[name].to_numpy()
        # A word that is not among the numbers occurs in this block only.
        result = self.n.copy() if name == "total" else np.zeros(len(self.n), column.dtype)
        result[numbers["place"].to_numpy()] = column
        return result


def sum_pairs(blocks: DataFrame, numbers: DataFrame, least: int, shard_bits: int) -> DataFrame:
    """``of, shard, sums``: how often all training texts have each pair of a block, 0 if less than ``least`` times.

    Further rows have no ``of`` but ``before`` and ``arcs``: words, and a part of the discounted counts of the pairs they begin.
    """

    def send(block: pa.Table, known: pa.Table) -> pa.Table:
        if not len(block):
            return sent.empty_table()
        own = Block(block.to_pylist()[0], known, shard_bits)
        n = np.bincount(own.which, np.repeat(own.train, own.sizes)[own.known], len(own.pairs)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(own.shards, prepend=-1, append=1 << shard_bits))
        rows = [(own.shards[a], block["block"][0].as_py(), b - a, _pack(np.diff(own.pairs[a:b], prepend=np.uint64(0))), _pack(n[a:b]))
                for a, b in zip(cuts, cuts[1:])]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(sent), sent)], schema=sent)

    def add_up(shard: pa.Table) -> pa.Table:
        rows = shard.to_pylist()
        pairs = np.concatenate([np.cumsum(_unpack(row["pairs"], row["count"], np.uint64), dtype=np.uint64) for row in rows])
        distinct, which = np.unique(pairs, return_inverse=True)
        sums = np.bincount(which, np.concatenate([_unpack(row["n"], row["count"], np.int32) for row in rows])).astype(np.int64)
        sums[sums < least] = 0
        before, state = np.unique((distinct >> np.uint64(32)).astype(np.int64)[sums > 0], return_inverse=True)
        own = np.split(sums[which], np.cumsum([row["count"] for row in rows])[:-1])
        return pa.table([pa.array([*(row["block"] for row in rows), None], pa.int64()), pa.array([row["shard"] for row in [*rows, rows[0]]], pa.int64()),
                         pa.array([*map(_pack, own), None], pa.binary()), pa.array([*[None] * len(rows), before], pa.list_(pa.int64())),
                         pa.array([*[None] * len(rows), np.bincount(state, sums[sums > 0] - DISCOUNT, len(before))], pa.list_(pa.float64()))],
                        names=["of", "shard", "sums", "before", "arcs"])

    sent = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("count", pa.int64()), ("pairs", pa.binary()), ("n", pa.binary())])
    return (blocks.select("block", "train", "sizes", "codes", "n").groupBy("block").cogroup(numbers.select("of", "place", "id").groupBy("of"))
            .applyInArrow(send, "shard long, block long, count long, pairs binary, n binary").groupBy("shard")
            .applyInArrow(add_up, "of long, shard long, sums binary, before array<long>, arcs array<double>"))


def score_texts(docs: DataFrame, train: str, least: int = 2) -> DataFrame:
    """Log-probabilities of all ``docs(doc_id, text)``, learned from those where the column ``train`` is true.

    Returns ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with 0.5 added
    to every count) and ``score`` (the automaton's, with an arc for every pair
    seen ``least`` times, however large the corpus is).  Null texts are empty:
    one token, the end.  A null in ``train`` counts as false.  Every row is
    scored, and learned from, on its own, also if rows repeat.  Texts of any
    length are scored whole.
    """
    folder = run_dir(docs.sparkSession, "language-model")
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = keep(coded_blocks(docs.select("doc_id", "text", F.coalesce(F.col(train), F.lit(False)).alias("train"))), f"{folder}/blocks")
    words = blocks.select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("words", "n")).alias("place", "w")).select("of", "place", "w.words", "w.n")
    counts = keep(words.groupBy("words").agg(F.sum("n").alias("total"), F.count("*").alias("blocks")).where("total > 0")
                  .withColumn("row", F.monotonically_increasing_id()), f"{folder}/words")
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("total"), F.count("*")).first())
    # A pair is no more frequent than its words.  A rare word of a single block is known there already.
    ids = F.when(F.col("total") >= least, F.col("id")).otherwise(0)
    useful = number_rows(counts, START + 1).where((F.col("total") >= least) | (F.col("blocks") > 1))
    numbers = keep(words.join(useful, "words").select("of", "place", ids.alias("id"), "total"), f"{folder}/numbers")
    shard_bits = max(1, (total // PAIRS_IN_SHARD).bit_length())
    sums = keep(sum_pairs(blocks, numbers, least, shard_bits), f"{folder}/sums")
    arcs = keep(sums.where("of is null").select(F.inline(F.arrays_zip("before", "arcs"))).groupBy(F.col("before").alias("id"))
                .agg(F.sum("arcs").alias("arcs")), f"{folder}/arcs")
    n_texts = blocks.agg(F.sum(F.size(F.filter("train", lambda t: t)))).first()[0] or 0
    start_arcs = arcs.where(F.col("id") == START).agg(F.sum("arcs")).first()[0] or 0.0
    known = (numbers.join(arcs, "id", "left").select("of", "place", "id", "total", F.coalesce("arcs", F.lit(0.0)).alias("arcs"))
             .unionByName(sums.where("of is not null").select("of", "shard", "sums"), allowMissingColumns=True))

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        if not len(block):
            return result.empty_table()
        own = Block(block.to_pylist()[0], known.filter(known["place"].is_valid()).select(["of", "place", "id", "total", "arcs"]), shard_bits)
        shards = known.filter(known["sums"].is_valid()).sort_by("shard")
        sizes = np.unique(own.shards, return_counts=True)[1]
        sums = np.concatenate([np.zeros(0, np.int64), *(_unpack(s, n, np.int64) for s, n in zip(shards["sums"].to_pylist(), sizes))])
        n = own.numbers["total"][own.codes].astype(float)
        previous = np.append(0, own.codes[:-1])
        visits, leaving = own.numbers["total"][previous].astype(float), own.numbers["arcs"][previous]
        visits[own.starts], leaving[own.starts] = n_texts, start_arcs
        # A word never seen in training is no state: the walk is at the root then.
        visits = np.maximum(visits, 1)
        arcs = np.zeros(len(n))
        arcs[own.known] = np.maximum(sums[own.which] - DISCOUNT, 0)
        # What the discount takes from seen words is spread over all and one unknown word.
        root = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * distinct / (distinct + 1)) / total if total else np.ones(len(n))
        walked = Automaton(arcs / visits, 1 - leaving / visits).walk(root)
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        add = lambda values: np.add.reduceat(values, own.starts)
        columns = [block["ids"].combine_chunks().flatten(), own.train, own.sizes, add((n > 0).astype(np.int64)),
                   np.full(len(own.sizes), total), add(base), add(walked)]
        return pa.table([pa.array(c).cast(f.type) for c, f in zip(columns, result)], schema=result)

    result = pa.schema([("doc_id", pa.string() if kind == "string" else pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    return (blocks.select("block", "ids", "train", "sizes", "codes", "n").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        score, f"doc_id {'string' if kind == 'string' else 'long'}, train boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double"))


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, learned from four fifths of them."""
    docs = read_corpus(spark, tables_dir, "documents").withColumn("train", fold(F.col("doc_id"), 5) != 1)
    return score_texts(docs, "train").select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                                             "train_tokens", "base_score", "score")
