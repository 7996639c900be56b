"""BPE ids equal the tokenizers library's, and decoding restores the text."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larkspur.llm import bpe
from larkspur.llm.tables import tokenizer_file

# Made-up texts: control strings, odd white space, emoji, long runs.
TEXTS = [
    "Hello there, it's we'll don't I'D 123abc 4.5", "", None, " ", "  two  spaces ", "\n\n a\t\tb \r\n",
    "a<|endoftext|>b", "a <|endoftext|> b  <|endoftext|>", "<|endoftext|><|endoftext|>", " <| endoftext |> <|end",
    "éèü ß 中文 字 １２３ ½ Ⅷ", "🙂🙂 x‍🙂    x　y\u0085z᠎w​v", "\x00\x01\x1c\x1d\x1f \x7f",
    "!!!???... ---- ''' ''s 's't", "x" * 5000 + " " * 300 + "y", "word " * 20000, "  !a  ?", "  a",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


def test_ids_and_texts_match_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, token_ids string")
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.token_ids == library.encode(text, add_special_tokens=False).ids, repr(text[:50])
        assert r.text == library.decode(r.token_ids, skip_special_tokens=False) == text


def test_partial_characters_decode_as_in_the_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    ids = library.encode("🙂é").ids
    cuts = [ids[:1], ids[1:], ids[::-1], [], None]
    rows = spark.createDataFrame(list(enumerate(cuts)), "k int, token_ids array<int>").coalesce(1)
    got = {r.k: r.text for r in bpe.decode(rows, vocabulary).collect()}
    assert got == {k: library.decode(c or [], skip_special_tokens=False) for k, c in enumerate(cuts)}


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "text string, doc_id long")
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect() == []


def test_round_trip_of_a_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    result = bpe.run_bpe_round_trip(spark, sf001)
    assert result.count() == docs.count()
    changed = result.join(docs, "doc_id").where(F.col("decoded_sha256") != F.sha2("text", 256))
    assert changed.count() == 0
