"""Removed passages against a table of all 50-byte strings."""

import random

import numpy as np
import pytest

from larkspur.llm import repeats


def expected(rows):
    first = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for k in range(len(t) - 49 if i is not None else 0):
            first[t[k:k + 50]] = min(i, first.get(t[k:k + 50], i))
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for k in range(len(t) - 49 if i is not None else 0):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        edges = [k for k in range(len(t) + 1) if gone[k] != (gone[k - 1] if k else 0)]
        yield i, len(t), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone) if not g)


def result(docs):
    return sorted(((r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()), key=repr)


@pytest.mark.parametrize("crowded", [20_000, 5])
def test_made_up_texts(spark, monkeypatch, crowded):
    # Made-up texts: passages of about 50 bytes, runs of one letter, copies, repeated ids and nulls.
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "TEXT_AT_ONCE", 5000)
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abé ", k=n))
    passages = [text(n) for n in (30, 44, 49, 50, 51, 60, 80, 300)] + ["a" * 70, "ab" * 40]
    rows = [(i, text(rng.randrange(60)) + rng.choice(passages) + text(rng.randrange(9)) + rng.choice(passages)) for i in range(150)]
    rows += [(i + 200, rows[i][1]) for i in range(20)] + [(300, None), (301, ""), (None, passages[7]), (-1, text(9) + passages[6]),
                                                         (7, rows[3][1]), (7, rows[3][1]), (302, "x" * 49), (303, "x" * 49), (304, "x" * 50)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, block int, shard string").repartition(3)
    assert result(docs) == sorted(expected(rows), key=repr)
    assert result(docs.limit(0)) == []


@pytest.mark.parametrize("base", [repeats.BASE, 1])
def test_order_of_suffixes(monkeypatch, base):
    # With base 1 a hash is a plain sum, so different strings often share one.
    monkeypatch.setattr(repeats, "BASE", base)
    repeats._powers.cache_clear()
    text = np.random.default_rng(1).choice(np.frombuffer(b"ab\xff", np.uint8), 3000, p=[0.9, 0.05, 0.05])
    text[1000:1400] = text[:400]
    order, equal = repeats.sort_suffixes(repeats.Hashed(text), np.arange(2951))
    repeats._powers.cache_clear()
    strings = [text[k:k + 50].tobytes() for k in order]
    assert sorted(order) == list(range(2951)) and sum(~equal) == len(set(strings))
    assert [a == b for a, b in zip(strings, strings[1:])] == equal[1:].tolist()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_documents_table(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text").orderBy("doc_id").limit(300)
    assert result(docs) == sorted(expected([tuple(r) for r in docs.collect()]), key=repr)
