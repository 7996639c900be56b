"""Languages of held-out documents, and odd texts."""

import pytest
from pyspark.sql import functions as F

from larkspur.llm import language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    result = language.run_language_id(spark, sf001).join(docs, "doc_id")
    assert result.count() == docs.count()
    right = result.where("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert right > 0.97


@pytest.fixture(scope="module")
def profiles(spark):
    # Made-up training texts of two languages; rows without text or language teach nothing.
    rows = [(1, "the cat and the dog and the bird", "en"), (2, "der Hund und die Katze und der Vogel", "de"),
            (3, None, "fr"), (4, "le chat", None)]
    return language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_odd_texts(spark, profiles):
    assert list(profiles) == ["de", "en"]
    texts = [None, "", "123 ... !!", "The bird and the cat", "UND DER HUND", "the dog " * 50000, "漢字", "\x00"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, score int")
    got = {r.id: r for r in language.identify(docs, profiles).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert got[6].score == 0 and got[6].lang_pred == "de" and got[7].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.learn_profiles(empty) == {}
    docs = spark.createDataFrame([("words",)], "text string")
    assert language.identify(docs, {}).first().lang_pred == "und"


def test_ngrams_are_counted_by_letters():
    grams, counts = language.ngrams("Aa-b!", 2)
    code = lambda s: sum(ord(c) << 21 * k for k, c in enumerate(reversed(s)))
    assert dict(zip(grams.tolist(), counts.tolist())) == {
        code("a"): 2, code("b"): 1, code(" a"): 1, code("aa"): 1, code("a "): 1, code(" b"): 1, code("b "): 1}
