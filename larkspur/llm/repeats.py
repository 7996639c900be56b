"""Removing passages that an earlier document already has, byte for byte.

Every string of 50 bytes that also starts in a document with a smaller id goes.
A suffix array of the whole corpus would find them, but cannot be held in one
place, so it is built in parts that hold all that could be equal:

1. Of the 28-byte strings in a 50-byte string, the one with the smallest hash is
   its anchor.  Equal strings have equal anchors, and neighbouring ones mostly
   share theirs, so there are few.  Counting their hashes shows which ones
   occur in several documents.
2. Around those anchors, the text that holds their strings is dealt into shards
   by the anchor's hash.  Each shard sorts the suffixes of its text: sums of
   prefixes weighted as a polynomial give the hash of any substring at once, a
   binary search over them finds how far two suffixes agree, and a mergesort
   needs no more than that.  The order is then verified on the bytes.
3. Equal neighbours tell which strings have an earlier copy, and their places go
   back to the documents.

Documents stay in blocks of a few megabytes.  An anchor found in very many
documents would make its shard too large, so each of its strings goes to the
shard of its own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import read_corpus
from larkspur.llm.words import slices
from larkspur.session import keep, run_dir

LENGTH, ANCHOR = 50, 28
TEXT_AT_ONCE = 4 << 20
POSITIONS_AT_ONCE = 1 << 18
ANCHORS_IN_SHARD = 1 << 17
#: Anchors found in more documents than this are dealt out string by string.
CROWDED = 20_000

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the polynomial's base and of its inverse, modulo 2^64."""
    count = POSITIONS_AT_ONCE + 2 * LENGTH
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(count, b, np.uint64))) for b in (BASE, pow(BASE, -1, 1 << 64)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins and ends."""
    turns = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append([0][:len(values)], turns).astype(np.int64), np.append(turns, [len(values)][:len(values)]).astype(np.int64)


class Hashed:
    """A text whose substrings can be compared by hash.

    ``place`` are the exponents of the bytes: they rise by one from byte to
    byte wherever substrings are taken.
    """

    def __init__(self, text: np.ndarray, place: np.ndarray | None = None) -> None:
        self.text = text
        powers, inverse = _powers()
        self.sums = np.append(np.uint64(0), np.cumsum((text + np.uint64(1)) * (powers[:len(text)] if place is None else powers[place])))
        self.inverse = inverse if place is None else inverse[place]

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.inverse[start]

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the 50 bytes from ``a`` and ``b`` on agree, by binary search."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def precedes(self, a: np.ndarray, b: np.ndarray, if_equal: np.ndarray) -> np.ndarray:
        """Whether the string at ``a`` comes before that at ``b``."""
        earlier, differ = if_equal.copy(), np.flatnonzero(self.of(a, LENGTH) != self.of(b, LENGTH))
        a, b = a[differ], b[differ]
        same = np.minimum(self.agree(a, b), LENGTH - 1)
        earlier[differ] = self.text[a + same] < self.text[b + same]
        return earlier


def compare_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """-1, 0 or 1 as the 50 bytes at ``a`` come before, equal or come after those at ``b``."""
    words = np.ndarray((max(0, len(text) - 7),), ">u8", text, strides=(1,))
    result = np.zeros(len(a), np.int8)
    for offset in [*range(0, LENGTH - 7, 8), LENGTH - 8]:
        x, y = words[a + offset], words[b + offset]
        result = np.where(result == 0, (x > y).astype(np.int8) - (x < y), result)
    return result


def sort_suffixes(hashed: Hashed, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the 50-byte strings at ``starts``, and which ones equal the one before them.

    Strings that agree in their first half are sorted among each other, by
    merging all pairs of runs at once: a string's place is its own in its run
    plus the number of strings before it in the other.
    """
    bucket = hashed.of(starts, LENGTH // 2)
    order = np.argsort(bucket)
    firsts, ends = runs(bucket[order])
    first, size, width = np.repeat(firsts, ends - firsts), np.repeat(ends - firsts, ends - firsts), 1
    while len(active := np.flatnonzero(size > width)):
        begin, end, own = first[active], first[active] + size[active], order[active]
        run = (active - begin) // width
        low = np.minimum(begin + (run ^ 1) * width, end)
        high, other = np.minimum(low + width, end), low.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            earlier = hashed.precedes(starts[order[middle]], starts[own[open_]], run[open_] % 2 == 1)
            low[open_], high[open_] = np.where(earlier, middle + 1, low[open_]), np.where(earlier, high[open_], middle)
        order[active - (run % 2) * width + low - other] = own
        width *= 2
    compared = np.append(np.int8(-1), compare_bytes(hashed.text, starts[order[:-1]], starts[order[1:]]))[:len(order)]
    if (compared[first < np.arange(len(order))] > 0).any():  # Two different substrings had one hash.
        order = np.argsort(np.lib.stride_tricks.sliding_window_view(hashed.text, LENGTH)[starts].copy().view(f"S{LENGTH}").ravel(), kind="stable")
        compared = np.append(np.int8(-1), compare_bytes(hashed.text, starts[order[:-1]], starts[order[1:]]))
    return order, compared == 0


class Anchors(NamedTuple):
    """Hashes of anchors, and the first and last start of the strings that each one stands for."""

    hashes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def find_anchors(text: np.ndarray, ends: np.ndarray, takes_part: np.ndarray) -> Anchors:
    """The anchors of documents that end at ``ends`` in ``text``, without those that take no part."""
    found, shifts = [], LENGTH - ANCHOR + 1
    for at in range(0, max(0, len(text) - LENGTH + 1), POSITIONS_AT_ONCE):
        part = text[at:at + POSITIONS_AT_ONCE + LENGTH - 1]
        hashes = _mix(Hashed(part).of(np.arange(len(part) - ANCHOR + 1), ANCHOR))
        # The upper half of each hash with its place: the smallest of several is the first of the lowest.
        least, span = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64), 1
        while span < shifts:
            step = min(span, shifts - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        whole = np.ones(len(least), bool)
        first = np.searchsorted(ends, at, side="right")
        for document in range(first, np.searchsorted(ends, at + len(least) + LENGTH) + 1):
            if document < len(ends):
                begin = ends[document] - LENGTH + 1 if takes_part[document] else (ends[document - 1] if document else 0)
                whole[max(0, begin - at):max(0, ends[document] - at)] = False
        starts = np.flatnonzero(whole)
        places = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        firsts, lasts = runs(places)
        # The smallest of several hashes is mostly small; mixed again they spread evenly.
        found.append((_mix(~hashes[places[firsts]]), starts[firsts] + at, starts[lasts - 1] + at))
    return Anchors(*map(np.concatenate, zip(*found))) if found else Anchors(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)


def pack(data: bytes) -> bytes:
    """``data`` compressed; blocks are shuffled twice, so the effort pays."""
    return pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def document_blocks(docs: DataFrame) -> DataFrame:
    """``block, ids, sizes, digests, texts``: a few megabytes of ``docs(doc_id, text)``, compressed."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            sizes = pc.binary_length(texts).to_numpy()
            for a, b in slices(np.append(0, np.cumsum(sizes, dtype=np.int64)), TEXT_AT_ONCE):
                own = texts[a:b].to_pylist()
                yield pa.RecordBatch.from_pylist([{
                    "block": (batch.column(0)[0].as_py() << 32) + count, "ids": batch.column(1)[a:b].to_pylist(), "sizes": sizes[a:b],
                    "digests": [hashlib.md5(t).digest() for t in own], "texts": pack(b"".join(own))}], schema=schema)
                count += 1

    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("digests", pa.list_(pa.binary())), ("texts", pa.binary())])
    return docs.select(F.spark_partition_id(), F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(
        blocks, "block long, ids array<long>, sizes array<long>, digests array<binary>, texts binary")


class Block:
    """The documents of a row of :func:`document_blocks`."""

    def __init__(self, row: dict) -> None:
        self.id, self.ids = row["block"], row["ids"]
        self.ends = np.cumsum(row["sizes"], dtype=np.int64)
        self.starts = self.ends - np.array(row["sizes"], np.int64)
        self.text = np.frombuffer(pa.decompress(row["texts"], int(self.ends[-1]), "zstd"), np.uint8)

    def anchors(self, shard_bits: int) -> tuple[Anchors, np.ndarray, np.ndarray]:
        """The anchors, the distinct upper bits of their hashes in ascending order, and which of them each has."""
        found = find_anchors(self.text, self.ends, np.array([i is not None for i in self.ids]))
        return found, *np.unique(found.hashes >> np.uint64(32 - shard_bits), return_inverse=True)


def shared_anchors(blocks: DataFrame, shard_bits: int) -> DataFrame:
    """``block, shard, marks``: for each distinct anchor of a block 1 if several documents have it, 2 if very many do."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                block = Block(batch[k:k + 1].to_pylist()[0])
                found, distinct, which = block.anchors(shard_bits)
                owner = np.searchsorted(block.ends, found.low, side="right")
                pairs = np.unique(which * len(block.ends) + owner) // len(block.ends)
                documents = np.minimum(np.bincount(pairs, minlength=len(distinct)), 65535).astype(np.uint16)
                shards = (distinct >> np.uint64(32)).astype(np.int64)
                rows = [{"block": block.id, "shard": shards[a], "hashes": distinct[a:b].astype(np.uint32).tobytes(), "documents": documents[a:b].tobytes()}
                        for a, b in zip(*runs(shards))]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def count(shard: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint32) for h in shard["hashes"].to_pylist()]
        documents = np.concatenate([np.frombuffer(d, np.uint16) for d in shard["documents"].to_pylist()])
        _, which = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(which, documents)[which]
        marks = np.split((total > 1).astype(np.uint8) + (total > CROWDED), np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table({"block": shard["block"], "shard": shard["shard"], "marks": pa.array([m.tobytes() for m in marks], pa.binary())})

    schema = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("hashes", pa.binary()), ("documents", pa.binary())])
    sent = blocks.select("block", "ids", "sizes", "texts").mapInArrow(send, "block long, shard long, hashes binary, documents binary")
    return sent.groupBy("shard").applyInArrow(count, "block long, shard long, marks binary")


def later_copies(blocks: DataFrame) -> DataFrame:
    """``block, places``: the documents of each block whose whole text an earlier document has."""
    rows = blocks.select("block", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "d")).select("block", "place", "d.ids", "d.digests")
    firsts = rows.groupBy("digests").agg(F.min("ids").alias("first"))
    return rows.join(firsts, "digests").where("ids > first").groupBy("block").agg(F.collect_list("place").alias("places"))


#: ``places`` holds the start, the size and the document's id of each piece of ``text``, compressed.
PIECES = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("count", pa.int64()), ("places", pa.binary()), ("text", pa.binary())])


def pieces_to_compare(blocks: DataFrame, marks: DataFrame, shard_bits: int) -> DataFrame:
    """The text around shared anchors by ``shard``; without ``text``, places known to have an earlier copy.

    ``marks(of, shard, marks, places)`` are the shared anchors and the later
    copies of each block.
    """

    def cut(blocks: pa.Table, marks: pa.Table) -> pa.Table:
        if not len(blocks):
            return PIECES.empty_table()
        block = Block(blocks.to_pylist()[0])
        copies = np.array([p for row in marks["places"].to_pylist() for p in row or []], np.int64)
        flags = marks.filter(marks["marks"].is_valid()).sort_by("shard")["marks"].to_pylist()
        found, _, which = block.anchors(shard_bits)
        mark = np.frombuffer(b"".join(flags), np.uint8)[which]
        owner = np.searchsorted(block.ends, found.low, side="right")
        mark = np.where(np.isin(owner, copies), 0, mark)
        once, crowded = np.flatnonzero(mark == 1), np.flatnonzero(mark == 2)
        each = np.repeat(crowded, found.high[crowded] - found.low[crowded] + 1)
        firsts, lasts = runs(each)
        own = np.arange(len(each)) - np.repeat(firsts, lasts - firsts)
        starts = np.concatenate([found.low[once], found.low[each] + own])
        sizes = np.concatenate([found.high[once] - found.low[once], np.zeros(len(each), np.int64)]) + LENGTH
        ids = np.array([i or 0 for i in block.ids], np.int64)[owner[np.concatenate([once, each])]]
        digests = hash_pieces(block.text, starts, sizes)
        hashes = np.append(found.hashes[once], digests[len(once):])
        # Of equal pieces in the block only that of the earliest document is sent; it settles the others.
        order = np.lexsort((ids, digests))
        firsts, lasts = runs(digests[order])
        leader = np.repeat(order[firsts], lasts - firsts)
        last = sizes[order] - LENGTH
        equal = (sizes[leader] == sizes[order]) & (compare_bytes(block.text, starts[leader], starts[order]) == 0)
        equal &= compare_bytes(block.text, starts[leader] + np.where(equal, last, 0), starts[order] + np.where(equal, last, 0)) == 0
        settled = equal & (ids[leader] < ids[order])
        known, sent = order[settled], order[~settled]
        whole = copies[block.ends[copies] - block.starts[copies] >= LENGTH]
        settled = np.stack([np.append(starts[known], block.starts[whole]), np.append(sizes[known], block.ends[whole] - block.starts[whole])])
        # These need no comparing; shards of their own, below 0, take them through the same shuffle.
        rows = [(-1 - (block.id + (block.id >> 32)) % (1 << shard_bits), block.id, settled.shape[1], pack(settled.tobytes()), None)]
        shards = (hashes[sent] >> np.uint64(63 - shard_bits) >> np.uint64(1)).astype(np.int64)
        sent, shards = sent[np.argsort(shards, kind="stable")], np.sort(shards)
        for a, b in zip(*runs(shards)):
            part = sent[a:b]
            rows.append((shards[a], block.id, len(part), pack(np.stack([starts[part], sizes[part], ids[part]]).tobytes()),
                         pack(_join(block.text, starts[part], sizes[part]).tobytes())))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return (blocks.select("block", "ids", "sizes", "texts").groupBy("block").cogroup(marks.groupBy("of"))
            .applyInArrow(cut, "shard long, block long, count long, places binary, text binary"))


def hash_pieces(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each piece of ``text``, of up to twice 50 bytes."""
    result = np.zeros(len(starts), np.uint64)
    for at in range(0, len(text), POSITIONS_AT_ONCE):
        own = np.flatnonzero((starts >= at) & (starts < at + POSITIONS_AT_ONCE))
        result[own] = Hashed(text[at:at + POSITIONS_AT_ONCE + 2 * LENGTH]).of(starts[own] - at, sizes[own])
    return _mix(result + sizes.astype(np.uint64))


def _join(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``text`` one after the other."""
    return text[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def earlier_copies(pieces: DataFrame) -> DataFrame:
    """``of, starts, sizes``: the stretches of each block's text that ``pieces`` show to have an earlier copy."""

    def read(row: dict, numbers: int) -> np.ndarray:
        return np.frombuffer(pa.decompress(row["places"], 8 * numbers * row["count"], "zstd"), np.int64).reshape(numbers, -1)

    def written(rows: list[dict], starts: list[np.ndarray], sizes: list[np.ndarray]) -> pa.Table:
        return pa.table({"of": pa.array([row["block"] for row in rows], pa.int64()),
                         **{name: pa.array([n.tobytes() for n in own], pa.binary()) for name, own in (("starts", starts), ("sizes", sizes))}})

    def compare(shard: pa.Table) -> pa.Table:
        rows = shard.to_pylist()
        if rows[0]["shard"] < 0:
            return written(rows, *zip(*(read(row, 2) for row in rows)))
        numbers = [read(row, 3) for row in rows]
        places, sizes, ids = np.concatenate(numbers, axis=1)
        text = np.frombuffer(b"".join(pa.decompress(row["text"], int(own[1].sum()), "zstd") for row, own in zip(rows, numbers)), np.uint8)
        offsets = np.cumsum(sizes) - sizes
        piece = np.repeat(np.arange(len(sizes)), sizes - LENGTH + 1)
        shift = np.arange(len(piece)) - np.repeat(np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1), sizes - LENGTH + 1)
        order, equal = sort_suffixes(Hashed(text, np.arange(len(text)) - np.repeat(offsets, sizes)), offsets[piece] + shift)
        groups = np.flatnonzero(~equal)
        first = np.repeat(np.minimum.reduceat(ids[piece[order]], groups), np.diff(np.append(groups, len(order))))
        copied = np.sort(order[first < ids[piece[order]]])
        # Two strings of one piece overlap, so the first and the last copied one bound a stretch.
        firsts, lasts = runs(piece[copied])
        own, begin, end = piece[copied[firsts]], shift[copied[firsts]], shift[copied[lasts - 1]] + LENGTH
        cuts = np.searchsorted(own, np.cumsum([row["count"] for row in rows]))[:-1]
        return written(rows, np.split(places[own] + begin, cuts), np.split(end - begin, cuts))

    return pieces.groupBy("shard").applyInArrow(compare, "of long, starts binary, sizes binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs(doc_id, text)``.

    ``kept`` are the bytes of the UTF-8 text that are in no 50-byte string
    which also starts in a document with a smaller ``doc_id``; the others form
    ``spans``, an array of ``start, stop``.  Null texts are empty.  Rows with one id
    are no copies of each other; rows without an id keep their text and
    settle nothing.
    """
    folder = run_dir(docs.sparkSession, "repeats")
    blocks = keep(document_blocks(docs), f"{folder}/blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    shard_bits = min(31, (2 * size // (LENGTH - ANCHOR + 2) // ANCHORS_IN_SHARD).bit_length())
    marks = shared_anchors(blocks, shard_bits).unionByName(later_copies(blocks), allowMissingColumns=True)
    hits = earlier_copies(pieces_to_compare(blocks, marks.withColumnRenamed("block", "of"), shard_bits))

    def remove(blocks: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(blocks):
            return result.empty_table()
        block = Block(blocks.to_pylist()[0])
        starts, sizes = (np.frombuffer(b"".join(hits[name].to_pylist()), np.int64) for name in ("starts", "sizes"))
        begin, end = np.sort(starts), np.sort(starts + sizes)
        cuts = np.searchsorted(begin, np.append(block.starts, len(block.text)))
        kept, spans = [], []
        for a, b, first, last in zip(block.starts, block.ends, cuts, cuts[1:]):
            edges = np.bincount(begin[first:last] - a, minlength=b - a + 1) - np.bincount(end[first:last] - a, minlength=b - a + 1)
            own = np.cumsum(edges)[:-1] > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            spans.append([{"start": x, "stop": y} for x, y in turns.reshape(-1, 2).tolist()])
            kept.append(block.text[a:b][~own].tobytes())
        return pa.table([pa.array(c, f.type) for c, f in zip((block.ids, block.ends - block.starts, spans, kept), result)], schema=result)

    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())])
    return (blocks.select("block", "ids", "sizes", "texts").groupBy("block").cogroup(hits.groupBy("of"))
            .applyInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"))


def run_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    cleaned = remove_repeats(read_corpus(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
