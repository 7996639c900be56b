"""Word counts and base scores by brute force, and the automaton as a probability."""

import math
import re
import zlib
from collections import Counter

import pytest

from larkspur.llm import language_model as lm


def expected(rows, train):
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for i, t in rows if train(i) for w in words(t))
    total = sum(counts.values())
    pairs = Counter(p for i, t in rows if train(i) for p in zip(["start ", *words(t)], words(t)))
    pairs = {p: n for p, n in pairs.items() if n > 1}
    visits, arcs = counts | {"start ": sum(train(i) for i, _ in rows)}, Counter()
    for (before, _), n in pairs.items():
        arcs[before] += n - 0.75

    def chance(before, word):
        root = (max(counts[word] - 0.75, 0) + 0.75 * len(counts) / (len(counts) + 1)) / total
        seen = visits.get(before) or 1
        return max(pairs.get((before, word), 0) - 0.75, 0) / seen + (1 - arcs[before] / seen) * root

    for i, t in rows:
        own = words(t)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        yield i, (len(own), sum(counts[w] > 0 for w in own), total), base, sum(math.log10(chance(b, w)) for b, w in zip(["start ", *own], own))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    got = {r.doc_id: r for r in lm.run_text_scores(spark, tables).collect()}
    assert len(got) == len(rows)
    for i, counts, base, score in expected(rows, lambda i: zlib.crc32(str(i).encode()) % 5 != 1):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == counts
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(score) and got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 1)
    held_out = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_odd_texts(spark):
    # Made-up texts with a control character that is no white space, unknown words and nulls.
    texts = ["a b a b a c", "a b b", "c A b", None, "a b \x1c c"]
    probes = ["a", "a a", "a b", "a c", "a a b", "a \x1c", "a unknown"]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(10 + i, t, False) for i, t in enumerate(probes)] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, "train").collect()}
    assert len(got) == len(rows)
    docs = spark.createDataFrame([r for r in rows if r[2]] + [(20, "", False)], "doc_id long, text string, train boolean")
    scored = {r.doc_id: r for r in lm.score_texts(docs, "train").collect()}
    assert scored[3].score == pytest.approx(scored[20].score) and scored[20].score < 0


def test_rare_pairs_have_arcs_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm, "TEXT_AT_ONCE", 100_000)
    monkeypatch.setattr(lm, "PAIRS_IN_SHARD", 1000)
    # Made-up texts: a pair of words seen three times among 200,000 others.
    rows = [(i, "filler " * 2000, True) for i in range(100)] + [(200 + i, "zig zag", True) for i in range(3)]
    rows += [(300, "zig zag", False), (301, "zag zig", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = {r.doc_id: r for r in lm.score_texts(docs, "train").collect()}
    assert got[300].base_score == pytest.approx(got[301].base_score)
    # After the start: 3 of 103 texts; then each word follows in 3 of 3 cases.
    want = math.log10((3 - 0.75) / 103) + 2 * math.log10((3 - 0.75) / 3)
    assert got[300].score == pytest.approx(want, abs=0.01) and got[301].score < want - 3


def test_walk_uses_arcs_and_failures():
    import numpy as np

    automaton = lm.Automaton(np.array([0.25, 0.0, 0.0, 0.5]), np.array([0.75, 0.5, 1.0, 0.5]))
    got = automaton.walk(np.array([0.2, 0.1, 0.2, 0.3])).sum()
    assert got == pytest.approx(sum(map(math.log10, [0.25 + 0.75 * 0.2, 0.5 * 0.1, 0.2, 0.5 + 0.5 * 0.3])))


def test_empty_tables(spark):
    kind = "doc_id long, text string, train boolean"
    assert lm.score_texts(spark.createDataFrame([], kind), "train").collect() == []
    only = lm.score_texts(spark.createDataFrame([(1, "a b", False)], kind), "train").first()
    assert (only.n_tokens, only.n_known, only.train_tokens) == (3, 0, 0)
