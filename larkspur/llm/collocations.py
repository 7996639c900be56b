"""Phrases whose words belong together, from exact counts of all two- and three-word sequences.

Words that are frequent enough to be in a phrase get numbers, and a sequence is
its packed word numbers.  Nearly all sequences of a corpus are rare, so the
counters must be small but lose nothing: an invertible permutation spreads the
packed numbers evenly, their upper bits (the quotient) become a place in a
table, and only the lower bits (the remainder) are stored.  Such counting
quotient filters are sorted.  Every block of text makes one for each shard of
the quotients, and the filters of a shard are merged by adding up equal entries;
undoing the permutation gives back the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.columns import exact_div
from larkspur.llm.tables import number_rows, read_corpus
from larkspur.llm.words import slices
from larkspur.session import keep, run_dir

TEXT_AT_ONCE = 8 << 20
ENTRIES_AT_ONCE = 1 << 20

#: Lower-cases A-Z, makes a tab a space and every mark that no phrase spans a full stop.
_PIECES = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else ord(" ") if b == 9 else ord(chr(b).lower()) if b < 128 else b
                for b in range(256))
#: The table of words has this for every such mark; no word holds one.
BREAK = "."


def word_blocks(docs: DataFrame) -> DataFrame:
    """``block, lang, codes, words, n``: the texts of ``docs(lang, text)`` as indexes into their distinct ``words``.

    A block holds the texts of one language among a few megabytes of text;
    ``n`` is how often each word occurs in it.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = 0
        for batch in batches:
            texts, langs = batch.column(2).cast(pa.binary()), batch.column(1).dictionary_encode()
            sizes = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
            for first, end in slices(sizes, TEXT_AT_ONCE):
                own = langs.indices[first:end].to_numpy()
                for lang in np.unique(own):
                    joined = b".".join(texts[first:end].take(pa.array(np.flatnonzero(own == lang))).to_pylist())
                    coded = pa.array(joined.translate(_PIECES).replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
                    codes = coded.indices.to_numpy()
                    yield pa.RecordBatch.from_pylist([{
                        "block": (batch.column(0)[0].as_py() << 32) + blocks, "lang": langs.dictionary[int(lang)].as_py(),
                        "codes": codes.tobytes(), "words": [w.decode() for w in coded.dictionary.to_pylist()],
                        "n": np.bincount(codes, minlength=len(coded.dictionary))}], schema=schema)
                    blocks += 1

    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("codes", pa.binary()),
                        ("words", pa.list_(pa.string())), ("n", pa.list_(pa.int64()))])
    return docs.select(F.spark_partition_id(), "lang", "text").mapInArrow(
        code, "block long, lang string, codes binary, words array<string>, n array<long>")


class Layout(NamedTuple):
    """How sequences of up to three word numbers, of ``id_bits`` each, are laid out in filters.

    They become two halves of ``half`` bits.  The upper half begins with the
    shard and the slot in a filter; the rest of it and the lower half are stored.
    """

    id_bits: int
    shard_bits: int
    slot_bits: int

    @property
    def half(self) -> int:
        return (3 * self.id_bits + 1) // 2

    @property
    def rest_bits(self) -> int:
        return self.half - self.shard_bits - self.slot_bits


def layout(largest_id: int, words: int) -> Layout:
    """The layout for a corpus of so many ``words``: shards of about a million entries, as many slots as a block fills."""
    id_bits = max(1, int(largest_id).bit_length())
    half = (3 * id_bits + 1) // 2
    shard_bits = min(half, (2 * words // ENTRIES_AT_ONCE).bit_length())
    slots = max(0, (TEXT_AT_ONCE // 4).bit_length() - 1 - shard_bits)
    return Layout(id_bits, shard_bits, min(slots, half - shard_bits))


def _mix(x: np.ndarray, turn: int, bits: int) -> np.ndarray:
    x = (x + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x >> np.uint64(64 - bits)


def permute(words: np.ndarray, at: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of each column of three ``words``, spread evenly by a Feistel network."""
    bits, half = np.uint64(at.id_bits), np.uint64(at.half)
    first, second, third = words.astype(np.uint64)
    low = ((second << bits) | third) & ((np.uint64(1) << half) - np.uint64(1))
    high = (first << (bits + bits - half)) | (second >> (half - bits))
    for turn in range(4):
        high, low = low, high ^ _mix(low, turn, at.half)
    return high, low


def restore(high: np.ndarray, low: np.ndarray, at: Layout) -> np.ndarray:
    """The words that :func:`permute` got."""
    for turn in reversed(range(4)):
        high, low = low ^ _mix(high, turn, at.half), high
    bits, half, mask = np.uint64(at.id_bits), np.uint64(at.half), (np.uint64(1) << np.uint64(at.id_bits)) - np.uint64(1)
    return np.stack([high >> (bits + bits - half), ((high << (half - bits)) | (low >> bits)) & mask, low & mask]).astype(np.int64)


def add_up(high: np.ndarray, low: np.ndarray, n: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct entries in ascending order, each with the sum of its counts ``n``."""
    # Where both halves fit into one number, sorting that is faster.
    order = np.argsort(high << np.uint64(half) | low) if 2 * half <= 64 else np.lexsort((low, high))
    high, low = high[order], low[order]
    starts = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[:len(high)])
    return high[starts], low[starts], np.add.reduceat(n[order], starts) if len(starts) else n[:0]


def _pack(numbers: np.ndarray, bits: int) -> bytes:
    """The lower ``bits`` of each number, without gaps."""
    return np.packbits(np.unpackbits(numbers.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - bits:]).tobytes()


def _unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    wide = np.zeros((count, 64), np.uint8)
    wide[:, 64 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=bits * count).reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u8").ravel().astype(np.uint64)


def pack_slots(slots: np.ndarray, count: int) -> bytes:
    """The ascending ``slots`` of the entries, of ``count``: a set bit for each entry, and a clear one after each slot."""
    bits = np.ones(len(slots) + count, np.uint8)
    bits[np.cumsum(np.bincount(slots, minlength=count)) + np.arange(count)] = 0
    return np.packbits(bits).tobytes()


def unpack_slots(data: bytes, count: int, entries: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count + entries)
    return np.cumsum(bits == 0)[bits == 1].astype(np.uint64)


FILTERS = pa.schema([("shard", pa.int64()), ("slots", pa.binary()), ("rest", pa.binary()), ("low", pa.binary()), ("n", pa.binary())])


def make_filters(ids: np.ndarray, at: Layout) -> pa.Table:
    """A filter for each shard with the pairs and triples in ``ids``; none spans a zero."""
    pairs = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    triples = pairs[:-1][np.diff(pairs) == 1]
    words = np.concatenate([np.stack([ids[pairs], ids[pairs + 1], np.zeros(len(pairs), np.int64)]),
                            np.stack([ids[triples], ids[triples + 1], ids[triples + 2]])], axis=1)
    high, low, n = add_up(*permute(words, at), np.ones(words.shape[1], np.int32), at.half)
    shards = (high >> np.uint64(at.half - at.shard_bits)).astype(np.int64)
    slots = (high >> np.uint64(at.rest_bits)).astype(np.int64) & ((1 << at.slot_bits) - 1)
    rest = high & np.uint64((1 << at.rest_bits) - 1)
    starts = np.flatnonzero(np.append(True, np.diff(shards) != 0)[:len(shards)])
    rows = [(shards[a], pack_slots(slots[a:b], 1 << at.slot_bits),
             _pack(rest[a:b], at.rest_bits), _pack(low[a:b], at.half), n[a:b].astype(np.int32).tobytes())
            for a, b in zip(starts, np.append(starts[1:], len(shards)))]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(FILTERS), FILTERS)], schema=FILTERS)


def read_filter(row: dict, at: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of one filter and their counts."""
    n = np.frombuffer(row["n"], np.int32)
    slots = unpack_slots(row["slots"], 1 << at.slot_bits, len(n))
    upper = (np.uint64(row["shard"]) << np.uint64(at.slot_bits)) | slots
    return (upper << np.uint64(at.rest_bits)) | _unpack(row["rest"], at.rest_bits, len(n)), _unpack(row["low"], at.half, len(n)), n


def count_sequences(blocks: DataFrame, numbers: DataFrame, at: Layout, least: int) -> DataFrame:
    """``first, second, third, a``: all pairs (``third`` is 0) and triples of words that occur ``least`` times.

    ``numbers(of, place, id)`` are the numbers of the words of block ``of``;
    sequences with other words are left out.
    """

    def count(block: pa.Table, known: pa.Table) -> pa.Table:
        if not len(block):
            return FILTERS.empty_table()
        ids = np.zeros(len(block["words"][0]), np.int64)
        ids[known["place"].to_numpy()] = known["id"].to_numpy()
        return make_filters(ids[np.frombuffer(block["codes"][0].as_py(), np.int32)], at)

    def merge(shard: pa.Table) -> pa.Table:
        high, low, n = (np.concatenate(part) for part in zip(*(read_filter(row, at) for row in shard.to_pylist())))
        high, low, n = add_up(high, low, n.astype(np.int64), at.half)
        often = n >= least
        return pa.table([*restore(high[often], low[often], at), n[often]], names=["first", "second", "third", "a"])

    filters = (blocks.select("block", "codes", "words").groupBy("block").cogroup(numbers.groupBy("of"))
               .applyInArrow(count, "shard long, slots binary, rest binary, low binary, n binary"))
    return filters.groupBy("shard").applyInArrow(merge, "first long, second long, third long, a long")


def _score(a: Column, l: Column, r: Column) -> Column:
    """``a * a / (l * r)`` in whole millionths, rounded down; decimals hold the products exactly."""
    a, l, r = (x.cast("decimal(19,0)") for x in (a, l, r))
    return exact_div(a * a * F.lit(1_000_000), l * r)


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words in each language of ``docs(lang, text)``.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` is how often the
    phrase occurs, at least ``least`` times; ``l`` and ``r`` how often its two
    parts do, cut where the score is lowest; ``n`` the words of the language;
    ``score`` is a million times a²/(l·r).  Pairs inside a triple that makes up
    ``covered`` percent of them are left out.  Ties are in order of ``a`` and
    of the phrase's bytes.

    Words are separated by spaces and tabs, A-Z are lower-cased, and no phrase
    spans ``.,;:!?`` or a line break.  A null language is ``und``; null texts
    are empty.  Repeated rows count each time.
    """
    folder = run_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = keep(word_blocks(docs), f"{folder}/blocks")
    words = blocks.select(F.col("block").alias("of"), "lang", F.posexplode(F.arrays_zip("words", "n")).alias("place", "w")).where(F.col("w.words") != BREAK)
    totals = words.groupBy("lang").agg(F.sum("w.n").alias("n"))
    # A phrase is no more frequent than its words, so the others need no number.
    frequent = keep(words.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.n").alias("total"))
                    .where(F.col("total") >= least).withColumn("row", F.monotonically_increasing_id()), f"{folder}/words")
    frequent = number_rows(frequent)
    at = layout(*(x or 0 for x in frequent.agg(F.max("id"), F.sum("total")).first()))
    numbers = words.select("of", "lang", "place", F.col("w.words").alias("word")).join(frequent, ["lang", "word"]).select("of", "place", "id")
    found = keep(count_sequences(blocks, numbers, at, least), f"{folder}/found")

    pairs, triples = found.where("third = 0").drop("third"), found.where("third > 0")
    word = lambda place: frequent.select(F.col("id").alias(place), F.struct("lang", "word", "total").alias(f"{place}_word"))
    pair = lambda a, b, name: pairs.select(F.col("first").alias(a), F.col("second").alias(b), F.col("a").alias(name))
    inside = (triples.select("first", "second", "a").union(triples.select("second", "third", "a"))
              .groupBy("first", "second").agg(F.max("a").alias("longer")))
    short = (pairs.join(inside, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
             .join(word("first"), "first").join(word("second"), "second")
             .select("first_word.lang", F.concat_ws(" ", "first_word.word", "second_word.word").alias("phrase"), "a",
                     F.array(F.struct(F.col("first_word.total").alias("l"), F.col("second_word.total").alias("r"))).alias("cuts")))
    long = (triples.join(pair("first", "second", "start"), ["first", "second"]).join(pair("second", "third", "end"), ["second", "third"])
            .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
            .select("first_word.lang", F.concat_ws(" ", "first_word.word", "second_word.word", "third_word.word").alias("phrase"), "a",
                    F.array(F.struct(F.col("first_word.total").alias("l"), F.col("end").alias("r")),
                            F.struct(F.col("start").alias("l"), F.col("third_word.total").alias("r"))).alias("cuts")))
    scored = F.array_min(F.transform("cuts", lambda cut, k: F.struct(
        _score(F.col("a"), cut["l"], cut["r"]).alias("score"), k.alias("k"), cut["l"].alias("l"), cut["r"].alias("r"))))
    phrases = short.union(long).withColumn("best", scored).select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (phrases.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language of the documents."""
    return collocations(read_corpus(spark, tables_dir, "documents"))
