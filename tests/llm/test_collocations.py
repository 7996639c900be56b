"""Phrases against counts of all word sequences in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from larkspur.llm import collocations


def expected(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for width in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    for lang, f in counts.items():
        covered, found = Counter(), []
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    covered[part] = max(covered[part], a)
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and covered[phrase] and 100 * covered[phrase] >= 50 * a):
                score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                     for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_documents_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    got = sorted(map(tuple, collocations.run_collocations(spark, tables).collect()))
    assert len(got) > 100 and got == sorted(expected(rows))


def test_odd_texts(spark):
    # Made-up texts with every mark, repeated words, other white space and clashing columns.
    rng = random.Random(8)
    word = lambda: rng.choice(["a", "A", "b", "é", "\x1c", " ", "c-d", "z"])
    texts = ["".join(word() + rng.choice("    \t\n\r\v\f.,;:!? ") for _ in range(rng.randrange(60))) for _ in range(80)]
    rows = [(rng.choice(["en", "und", None]), t) for t in [*texts, None, "", "a " * 30_000, *texts[:9]]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, word string").repartition(3)
    assert sorted(map(tuple, collocations.collocations(docs, top=40).collect())) == sorted(expected(rows, top=40))
    assert collocations.collocations(docs.limit(0)).collect() == []


@pytest.mark.parametrize("id_bits", [1, 2, 7, 16, 21, 22, 33, 42])
def test_filters_lose_nothing(id_bits):
    ids = np.random.default_rng(id_bits).integers(0, 1 << id_bits, 5000)
    ids[::2] %= 5
    at = collocations.layout((1 << id_bits) - 1, 40 << 20)
    got = Counter()
    for row in collocations.make_filters(ids, at).to_pylist():
        high, low, n = collocations.read_filter(row, at)
        got.update(dict(zip(zip(*collocations.restore(high, low, at).tolist()), n.tolist())))
    ids = ids.tolist()
    assert got == Counter([(*p, 0) for p in zip(ids, ids[1:]) if all(p)] + [t for t in zip(ids, ids[1:], ids[2:]) if all(t)])
