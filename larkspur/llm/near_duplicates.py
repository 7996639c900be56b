"""Near-duplicate documents by MinHash, banding and verification.

A document is its distinct shingles of five words; how often one occurs does
not matter.  ProbMinHash lets every shingle arrive at random slots of the
signature as a Poisson process, of the same rate in every document; each slot
keeps its first arrival.  Two signatures agree in a slot with the Jaccard
similarity of the documents, which is also what decides on a link.  A shingle
stops as soon as its next arrival comes after the last first arrival of all
slots, so long texts cost little more than one draw per shingle.

Signatures are cut into bands, and documents that share a band are compared by
the exact Jaccard similarity of their shingle sets.  They first meet at one
pivot, the member that shares most bands with others; linked documents form
classes, so a group of plain copies of any size costs one comparison per
member and band.  Members of a band that are then still in different classes
are compared with each other, in blocks of limited size, until no link between
two classes is left.  Copies with the same words count as one document until
the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import read_corpus
from larkspur.llm.words import hash_words, plain_words, shingles, slices
from larkspur.operators.components import connected_components
from larkspur.session import keep, run_dir

TEXT_AT_ONCE = 4 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64, a hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, count: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures of ``count`` weighted sets, a row of ``slots`` elements each.

    Element ``element[i]`` belongs to set ``owner[i]`` with weight
    ``weight[i]``.  A set without elements has a row of zeros.
    """
    first = np.full(count * slots, np.inf)
    winner = np.zeros(count * slots, np.uint64)
    time, state, element = np.zeros(len(element)), element.copy(), element.copy()
    latest = np.full(count, np.inf)
    while len(owner):
        state += np.uint64(0x9E3779B97F4A7C15)
        draw = _mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53) / weight
        slot = owner * slots + (_mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = element[won]
        sets = np.unique(owner)
        latest[sets] = first.reshape(count, slots)[sets].max(axis=1)
        live = time < latest[owner]
        owner, element, state, time, weight = (x[live] for x in (owner, element, state, time, weight))
    return winner.reshape(count, slots)


def _shingle_batches(batches: Iterator[pa.RecordBatch], width: int):
    """The ids, the words of each text and its distinct shingles, for parts of
    each batch of ``id, text``: words take far more room than text."""
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        for first, end in slices(np.append(0, np.cumsum(sizes, dtype=np.int64)), TEXT_AT_ONCE):
            words = [plain_words(t) for t in texts[first:end].to_pylist()]
            hashes = hash_words([w for own in words for w in own])
            ends = np.cumsum([0, *map(len, words)])
            yield batch.column(0)[first:end], words, [np.unique(shingles(hashes[a:b], width))
                                                      for a, b in zip(ends, ends[1:])]


def sketch(docs: DataFrame, bands: int, rows: int, width: int) -> DataFrame:
    """``doc_id, content, bands`` of ``docs(doc_id, text)``: a digest of the
    words, null without any, and a hash of each band of the signature."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, sets in _shingle_batches(batches, width):
            sizes = [len(s) for s in sets]
            signature = signatures(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets),
                                   np.ones(sum(sizes)), len(sets), bands * rows)
            banded = signature.reshape(-1, rows)
            factors = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(rows)], np.uint64)
            hashed = _mix((banded * factors).sum(axis=1, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                ids,
                pa.array([hashlib.md5(b" ".join(w)).digest() if w else None for w in words], pa.binary()),
                pa.FixedSizeListArray.from_arrays(pa.array(hashed), bands).cast(pa.list_(pa.int64()))],
                names=["doc_id", "content", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketches, f"doc_id {kind}, content binary, bands array<long>")


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, shingles`` of ``docs(doc_id, text)``: the distinct shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, own in _shingle_batches(batches, width):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))],
                names=["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sets, f"doc_id {kind}, shingles array<long>")


def pivot_members(members: DataFrame, folder: str) -> DataFrame:
    """``node, bucket, pivot``: the ``members(node, bucket)`` of shared buckets but the pivots themselves."""
    crowded = keep(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/crowded")
    shared = keep(members.join(crowded, "bucket"), f"{folder}/shared")
    pull = keep(shared.groupBy("node").agg(F.sum("n").alias("pull")), f"{folder}/pull")
    pivots = keep(shared.join(pull, "node").groupBy("bucket")
                  .agg(F.max(F.struct("pull", "node")).alias("pivot")), f"{folder}/pivots")
    return shared.join(pivots, "bucket").select("node", "bucket", F.col("pivot.node").alias("pivot")).where("node != pivot")


def open_blocks(members: DataFrame, block_shingles: int, folder: str) -> DataFrame:
    """``node, class, size, bucket, x, y, member, probe``: blocks in which all pairs
    of ``members(node, bucket, class, size)`` of a bucket, but of different classes, meet.

    Every such pair has a probe, a node outside the bucket's largest class.
    Members are dealt into ``x`` and probes into ``y`` by a hash, so that a
    block has about ``block_shingles`` of either.  Of buckets with the same
    members only one is taken.
    """
    parts = members.groupBy("bucket", "class").agg(F.sum("size").alias("size"), F.count("*").alias("n"),
                                                   F.bit_xor(F.xxhash64("node")).alias("nodes"))
    buckets = parts.groupBy("bucket").agg(
        F.count("*").alias("classes"), F.sum("size").alias("total"), F.max(F.struct("size", "class")).alias("main"),
        F.sum("n").alias("n"), F.bit_xor("nodes").alias("nodes")).where("classes > 1")
    buckets = keep(buckets.groupBy("n", "nodes", "total").agg(F.min(F.struct("bucket", "main")).alias("one")).select(
        "one.bucket", F.col("one.main.class").alias("main"), F.ceil(F.col("total") / block_shingles).alias("xs"),
        F.ceil((F.col("total") - F.col("one.main.size")) / block_shingles).alias("ys")), f"{folder}/open")
    dealt = (members.join(buckets, "bucket").withColumn("minor", F.col("class") != F.col("main"))
             .withColumn("own_x", F.pmod(F.xxhash64("node"), "xs")).withColumn("own_y", F.pmod(F.xxhash64("bucket", "node"), "ys")))
    row = F.transform(F.sequence(F.lit(0).cast("long"), F.col("ys") - 1), lambda y: F.struct(F.col("own_x").alias("x"), y.alias("y")))
    column = F.transform(F.sequence(F.lit(0).cast("long"), F.col("xs") - 1), lambda x: F.struct(x.alias("x"), F.col("own_y").alias("y")))
    cells = F.when(F.col("minor"), F.array_union(row, column)).otherwise(row)
    return dealt.select("*", F.inline(cells)).select(
        "node", "class", "size", "bucket", "x", "y", (F.col("x") == F.col("own_x")).alias("member"),
        (F.col("minor") & (F.col("y") == F.col("own_y"))).alias("probe"))


def class_links(sets: list[np.ndarray], classes: np.ndarray, member: np.ndarray, probe: np.ndarray,
                similarity: float) -> list[tuple[int, int]]:
    """Pairs of a probe and a member, at least ``similarity`` alike, that tie all classes which such pairs tie.

    Similar sets have similar sizes and share one of their rarest elements,
    so only those pairs are counted out.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    element = rank[element]
    element = element[np.lexsort((element, owner))]
    starts = np.cumsum(sizes) - sizes
    rare = sizes - np.ceil(similarity * sizes - 1e-6).astype(np.int64) + 1
    leading = np.arange(len(element)) - starts[owner] < rare[owner]
    posted = np.flatnonzero(leading & member[owner])
    posted = posted[np.argsort(element[posted], kind="stable")]
    holders, ends = owner[posted], np.searchsorted(element[posted], np.arange(len(counts) + 1))
    classes, links, marked = classes.copy(), [], np.zeros(len(counts), bool)
    for p in np.flatnonzero(probe):
        own = element[starts[p]:starts[p] + sizes[p]]
        near = np.unique(np.concatenate([holders[ends[e]:ends[e + 1]] for e in own[:rare[p]]]))
        near = near[(classes[near] != classes[p])
                    & (np.minimum(sizes[near], sizes[p]) >= similarity * np.maximum(sizes[near], sizes[p]) - 1e-6)]
        if not len(near):
            continue
        marked[own] = True
        common = np.array([np.count_nonzero(marked[element[starts[q]:starts[q] + sizes[q]]]) for q in near])
        marked[own] = False
        for q in near[common >= similarity * (sizes[near] + sizes[p] - common)]:
            if classes[q] != classes[p]:
                links.append((p, q))
                classes[classes == classes[q]] = classes[p]
    return links


def missed_links(blocks: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: classes that a link between two nodes of one of the ``blocks`` ties together."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table["class"].combine_chunks()
        shingled = table["shingles"].combine_chunks()
        offsets, values = shingled.offsets.to_numpy(), shingled.values.to_numpy()
        links = class_links([values[a:b] for a, b in zip(offsets, offsets[1:])], ids.dictionary_encode().indices.to_numpy(),
                            table["member"].to_numpy(), table["probe"].to_numpy(), similarity)
        a, b = (pa.array([link[k] for link in links], pa.int64()) for k in (0, 1))
        return pa.table({"a": ids.take(a), "b": ids.take(b)})

    kind = blocks.schema["class"].dataType.simpleString()
    return (blocks.join(sets.withColumnRenamed("doc_id", "node"), "node")
            .select("bucket", "x", "y", "class", "member", "probe", "shingles")
            .groupBy("bucket", "x", "y").applyInArrow(compare, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5,
                    bands: int = 20, rows: int = 5, block_shingles: int = 1 << 18) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs(doc_id, text)``.

    ``class_id`` is the smallest ``doc_id`` of the documents tied together by
    links of at least ``similarity``, or the document's own id if it has no
    near copy.  Documents without any word (null, empty, only punctuation)
    are no copies of each other.  Rows that repeat an id get one class.  A
    null id has a class only if other documents share its text.
    """
    folder = run_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    sketches = keep(sketch(docs, bands, rows, width), f"{folder}/sketches")
    texts = keep(sketches.where("content is not null and doc_id is not null").groupBy("content")
                 .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                 .select("content", F.col("first.doc_id").alias("node"), "first.bands"), f"{folder}/texts")
    members = keep(texts.select("node", F.posexplode("bands").alias("band", "hash"))
                   .select("node", F.xxhash64("band", "hash").alias("bucket")).distinct(), f"{folder}/members")
    met = keep(pivot_members(members, folder), f"{folder}/met")
    pairs = keep(met.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), f"{folder}/pairs")

    compared = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = keep(shingle_sets(docs.join(keep(compared, f"{folder}/compared"), "doc_id", "left_semi"), width),
                f"{folder}/sets")
    common = F.size(F.array_intersect("x", "y"))
    links = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
             .where(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b"))
    first = keep(connected_components(links), f"{folder}/first")
    sizes = sets.groupBy(F.col("doc_id").alias("node")).agg(F.max(F.size("shingles")).cast("long").alias("size"))
    known = keep(sizes.join(first, "node", "left").select("node", "size", F.coalesce("component", "node").alias("class")),
                 f"{folder}/known")
    blocks = open_blocks(met.select("node", "bucket").join(known, "node"), block_shingles, folder)
    missed = keep(missed_links(blocks, sets, similarity), f"{folder}/missed")
    merged = connected_components(missed).select(F.col("node").alias("class"), F.col("component").alias("merged"))
    components = known.join(merged, "class", "left").select("node", F.coalesce("merged", "class").alias("component"))
    classes = keep(texts.join(components, "node", "left")
                   .select("content", F.coalesce("component", "node").alias("class_id")), f"{folder}/classes")
    return (sketches.select("doc_id", "content").join(classes, "content", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"))
