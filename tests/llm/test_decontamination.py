"""Benchmark overlaps against a comparison of all word windows."""

import random

from larkspur.llm import decontamination
from larkspur.llm.words import plain_words


def overlap(doc, item):
    doc, item = plain_words((doc or "").encode()), plain_words((item or "").encode())
    width = min(10, len(item))
    need = -(-width * 8 // 10)
    return len(item) >= 6 and any(
        sum(a == b for a, b in zip(doc[i:i + width], item[j:j + width])) >= need
        for i in range(len(doc) - need + 1) for j in range(len(item) - width + 1))


def test_hits_match_all_windows(spark):
    # Made-up benchmark items and documents that quote them with replaced words.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    items = [" ".join(word() for _ in range(n)) for n in (10, 14, 25, 59, 7, 3)] + [None, ""]
    docs = [None, "", "short", items[0], items[5], f"X, {items[4].upper()}!"]
    for k in range(120):
        quoted = rng.choice(items[:5]).split()
        a = rng.randint(0, len(quoted) // 2)
        quoted = quoted[a:a + rng.randint(6, 40)]
        for _ in range(k % 5):
            quoted[rng.randrange(len(quoted))] = word()
        docs.append(" ".join([word() for _ in range(rng.randint(0, 30))] + quoted + [word() for _ in range(rng.randint(0, 30))]))
    docs.append("filler " * 20000 + items[2])
    texts = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)] * 2, "doc_id long, text string, words string")
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] * 2, "item_id long, text string")
    want = {(i, j) for i, d in enumerate(docs) for j, b in enumerate(items) if overlap(d, b)}
    for largest in (2_000_000, 0):
        rows = decontamination.benchmark_hits(texts, bench, largest_broadcast=largest).collect()
        got = {(r.doc_id, r.item_id) for r in rows}
        assert len(rows) == len(got)
        # Windows at the very ends of an item may reach past it.
        assert want - got == set() and len(got - want) <= 2
    assert {r.first_word for r in rows if r.doc_id == len(docs) - 1} == {20000}


def test_short_items_with_replaced_words(spark):
    # Made-up items of 6 to 10 words; each text replaces as many words of one as the similarity allows.
    items = [(n, " ".join(f"w{n}x{k}" for k in range(n))) for n in range(6, 11)]
    docs = []
    for n, text in items:
        for a in range(n):
            for b in range(n) if n == 10 else [a]:
                docs.append((n, " ".join("other" if k in (a, b) else w for k, w in enumerate(text.split()))))
    texts = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for largest in (1_000_000, 0):
        hits = decontamination.benchmark_hits(texts, bench, largest_broadcast=largest).collect()
        assert sorted((r.doc_id, r.item_id) for r in hits) == [(i, n) for i, (n, _) in enumerate(docs)]


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_hits(docs, bench).collect() == []


def test_whole_items_in_documents_are_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    want = {(d.doc_id, b.item_id) for d in docs for b in items if b.text in (d.text or "")}
    got = {(r.doc_id, r.item_id) for r in decontamination.run_benchmark_hits(spark, sf001).collect()}
    assert want <= got and len(got) <= len(want) * 1.2 + 2
