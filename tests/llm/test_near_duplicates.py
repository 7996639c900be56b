"""Near-duplicate classes against a comparison of all pairs."""

import random

import numpy as np
import pytest

from larkspur.llm import near_duplicates as nd
from larkspur.llm.words import plain_words


def grams(text):
    words = plain_words((text or "").encode())
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def brute_classes(rows):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, grams(t)) for i, t in rows]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i, _ in rows}


def test_signatures_estimate_probability_jaccard():
    a, b = np.arange(0, 80, dtype=np.uint64), np.arange(20, 100, dtype=np.uint64)
    elements, owner = np.concatenate([a, b]), np.repeat([0, 1], 80)
    got = nd.signatures(owner, elements, np.ones(160), 2, 4096)
    assert abs((got[0] == got[1]).mean() - 0.6) < 0.03
    heavy = np.where(np.isin(elements, [30, 31]), 40.0, 1.0)
    got = nd.signatures(owner, elements, heavy, 2, 4096)
    want = sum(1 / (98 + 2 * 40) * (1 if e not in (30, 31) else 40) for e in range(20, 80))
    assert abs((got[0] == got[1]).mean() - want) < 0.03


def test_classes_match_all_pairs(spark):
    # Made-up texts: a star of near copies, exact copies, short, odd and unrelated ones.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    base = [word() for _ in range(150)]
    texts = [" ".join(base)] * 3
    for k in range(40):
        copy = list(base)
        copy[(k * 7) % 145] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(60)]
    texts += ["Just three words", "just, three WORDS!", None, "", "  ", "?!", "a", "a", "x " * 5000]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, bands string")
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    assert got == brute_classes(rows)


def test_texts_of_shared_passages(spark):
    # Made-up texts, each of 10 out of 20 shared passages.
    rng = random.Random(2)
    passages = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(40)) for _ in range(20)]
    rows = [(i, " ".join(passages[k] for k in sorted(rng.sample(range(20), 10)))) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    want = brute_classes(rows)
    for block in (1 << 18, 5000):
        got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs, bands=40, block_shingles=block).collect()}
        assert got == want


def test_repeated_section_in_one_copy(spark):
    # Made-up pairs of near copies; one of each pair repeats half of its text many times.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    rows = []
    for k in range(60):
        words = [word() for _ in range(200)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:100] * 400 + words[100:] + [word() for _ in range(12)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    assert got == brute_classes(rows) == {i: i - i % 2 for i, _ in rows}


def test_empty_table_and_null_ids(spark):
    kind = "text string, doc_id long"
    assert nd.near_duplicates(spark.createDataFrame([], kind)).collect() == []
    docs = spark.createDataFrame([("one two", None), ("one two", 5), ("alone", None), ("one two", 5)], kind)
    got = sorted(map(tuple, nd.near_duplicates(docs).collect()), key=str)
    assert got == [(5, 5), (5, 5), (None, 5), (None, None)]


def test_documents_table_matches_all_pairs(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    got = {r.doc_id: r.class_id for r in nd.run_near_duplicates(spark, sf0001).collect()}
    assert got == brute_classes(sorted(map(tuple, docs.collect())))
