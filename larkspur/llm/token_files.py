"""Token files: documents as BPE ids, compressed by a grammar (Re-Pair).

Documents are written in order of id, in blocks that decode on their own.  In
each block the most frequent pairs of neighbouring symbols are replaced by
new symbols, again and again; the rules and the length that every symbol
expands to are stored with it.  The lengths lead straight to the symbols of a
document, so it is decoded without those around it.  Pairs never span two
documents.

The files are Parquet with one row a block, so Spark writes and reads them
wherever tables are kept, and a lost task leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.bpe import encode
from larkspur.llm.tables import read_corpus, tokenizer_file
from larkspur.llm.words import slices
from larkspur.session import run_dir

BLOCKS = ("part int, before long, doc_ids array<long>, doc_tokens array<int>, "
          "terminals int, rules binary, lengths binary, symbols binary")


class Grammar(NamedTuple):
    """``rules[k]`` are the two symbols that symbol ``terminals + k`` stands for."""

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def compress(ids: np.ndarray, ends: np.ndarray, least: int = 32, most: int = 4096) -> Grammar:
    """Replace pairs of ``ids`` until none occurs ``least`` times, never across the document ``ends``.

    A round replaces up to ``most`` different pairs.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(ids), bool)
    last[ends[ends > 0] - 1] = True
    terminals = int(ids.max(initial=-1)) + 1
    rules, lengths = np.zeros((0, 2), np.int64), np.ones(terminals, np.int64)
    oldest, frequent_before = 0, np.zeros(1 << 20, bool)
    while True:
        pairs = (symbols[:-1] << 32) | symbols[1:]
        pairs[last[:-1]] = -1
        # A pair of older symbols can only become rarer, so of those only the frequent ones are counted again.
        new = symbols >= oldest
        ordered = np.sort(pairs[new[:-1] | new[1:] | frequent_before[_slot(pairs)]] if oldest else pairs)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, int)
        counts, distinct = np.diff(np.append(starts, len(ordered))), ordered[starts]
        counts[distinct < 0] = 0
        oldest, frequent_before = terminals + len(rules), np.zeros(1 << 20, bool)
        frequent_before[_slot(distinct[counts >= least])] = True
        frequent = np.argsort(-counts, kind="stable")[:most]
        chosen = np.sort(distinct[frequent[counts[frequent] >= least]])
        if not len(chosen):
            break
        # Look rules up by a hash of the pair; of two with one slot only one is used.
        table = np.zeros(1 << 20, np.int32)
        table[_slot(chosen)] = np.arange(len(chosen))
        rule = table[_slot(pairs)]
        fits = np.flatnonzero(chosen[rule] == pairs)
        # Of places that overlap, every second one is replaced.
        run = np.flatnonzero(np.append(True, np.diff(fits) != 1))
        fits = fits[(np.arange(len(fits)) - np.repeat(run, np.diff(np.append(run, len(fits))))) % 2 == 0]
        symbols[fits] = terminals + len(rules) + rule[fits]
        last[fits] = last[fits + 1]
        kept = np.ones(len(symbols), bool)
        kept[fits + 1] = False
        symbols, last = symbols[kept], last[kept]
        made = np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1)
        rules, lengths = np.concatenate([rules, made]), np.concatenate([lengths, lengths[made].sum(axis=1)])
    return Grammar(terminals, rules.astype(np.int32), lengths.astype(np.int32), symbols.astype(np.int32))


def expand(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` to ``stop``, expanding only the symbols that hold them."""
    ends = np.cumsum(grammar.lengths[grammar.symbols], dtype=np.int64)
    first, end = np.searchsorted(ends, [start, stop - 1], side="right") if stop > start else (0, -1)
    symbols = grammar.symbols[first:end + 1]
    skipped = start - (int(ends[first - 1]) if first else 0)
    while len(composed := np.flatnonzero(symbols >= grammar.terminals)):
        pairs = grammar.rules[symbols[composed] - grammar.terminals]
        wider = np.repeat(symbols, np.where(symbols >= grammar.terminals, 2, 1))
        at = composed + np.arange(len(composed))
        wider[at], wider[at + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols[skipped:skipped + stop - start]


def write_token_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int, characters: int = 16 << 20,
                      block_tokens: int = 1 << 20) -> None:
    """Write ``docs(doc_id, text)`` to ``path`` as token blocks in order of ``doc_id``.

    Each document's ids are followed by ``end_id``; a null text is empty.
    Files hold about ``characters`` of text and blocks about
    ``block_tokens`` ids (a longer document has a block of its own).  Rows
    that repeat an id are all written, in order of their texts; a null id
    comes first.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(size // characters + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    encoded = encode(ordered.withColumn("part", F.spark_partition_id()), vocabulary_file)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            offsets = batch.column(2).offsets.to_numpy()
            ids = batch.column(2).values.to_numpy()
            for a, b in slices(offsets, block_tokens):
                tokens = np.insert(ids[offsets[a]:offsets[b]], offsets[a + 1:b + 1] - offsets[a], end_id)
                counts = np.diff(offsets[a:b + 1]) + 1
                grammar = compress(tokens, np.cumsum(counts))
                row = {"part": batch.column(1)[0].as_py(), "before": before, "doc_ids": batch.column(0)[a:b].to_pylist(),
                       "doc_tokens": counts, "terminals": grammar.terminals, "rules": grammar.rules.tobytes(),
                       "lengths": grammar.lengths[grammar.terminals:].tobytes(), "symbols": grammar.symbols.tobytes()}
                before += len(tokens)
                yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    encoded.mapInArrow(blocks, BLOCKS).write.parquet(path)


_SCHEMA = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("doc_tokens", pa.list_(pa.int32())), ("terminals", pa.int32()), ("rules", pa.binary()),
                     ("lengths", pa.binary()), ("symbols", pa.binary())])


def read_documents(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each document of a batch of blocks: its id, the ids before it in its part, and its own ids."""
    for row in batch.to_pylist():
        terminals = row["terminals"]
        grammar = Grammar(terminals, np.frombuffer(row["rules"], np.int32).reshape(-1, 2),
                          np.append(np.ones(terminals, np.int32), np.frombuffer(row["lengths"], np.int32)),
                          np.frombuffer(row["symbols"], np.int32))
        ids, at = expand(grammar, 0, sum(row["doc_tokens"])), 0
        for doc_id, count in zip(row["doc_ids"], row["doc_tokens"]):
            yield doc_id, row["before"] + at, ids[at:at + count]
            at += count


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files at ``path``."""
    blocks = spark.read.parquet(path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                found = [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                         for doc_id, start, ids in read_documents(batch[k:k + 1])]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column(0)[k], len(found)), *columns],
                                                 names=["part", "doc_id", "local", "n_tokens", "ids_crc32"])

    docs = blocks.mapInArrow(digests, "part int, doc_id long, local long, n_tokens long, ids_crc32 long")
    # One row a file, so a single ordered window is enough to place the parts, and Spark sees how small they are.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda n, x: n + x)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return docs.join(starts, "part").select(
        "doc_id", (F.col("first") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read every document back."""
    path = f"{run_dir(spark, 'token-files')}/tokens"
    write_token_files(read_corpus(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_index(spark, path)
