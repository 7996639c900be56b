"""Token files return the ids that were written, document by document."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from larkspur.llm import token_files
from larkspur.llm.tables import tokenizer_file


def test_grammar_round_trip():
    rng = np.random.default_rng(5)
    for ids in (rng.integers(0, 6, 20000), np.zeros(5001, int), np.arange(50), np.zeros(0, int), np.tile([1, 2, 3], 4000)):
        ends = np.unique(rng.integers(0, len(ids) + 1, 30)) if len(ids) else np.array([0])
        grammar = token_files.compress(ids.astype(np.int32), ends)
        assert len(grammar.symbols) < max(1, 0.8 * len(ids)) or len(ids) < 100
        for a, b in [(0, len(ids)), *zip(ends, ends[1:]), (0, 0), (len(ids) // 3, len(ids) // 2)]:
            assert (token_files.expand(grammar, a, b) == ids[a:b]).all()


def test_no_frequent_pair_is_left():
    passage = np.random.default_rng(6).integers(0, 5000, 64)
    ids = np.tile(passage, 500).astype(np.int32)
    grammar = token_files.compress(ids, np.arange(64, len(ids) + 1, 64))
    assert len(grammar.symbols) == 500 and grammar.lengths.max() == 64
    assert (token_files.expand(grammar, 0, len(ids)) == ids).all()


def test_pairs_left_over_by_a_round_are_replaced_later():
    ids = np.random.default_rng(7).integers(0, 30, 60_000).astype(np.int32)
    grammar = token_files.compress(ids, np.array([len(ids)]), most=50)
    pairs = np.unique(np.stack([grammar.symbols[:-1], grammar.symbols[1:]]), axis=1, return_counts=True)[1]
    # Places that overlap, as in three equal symbols, count once each.
    assert pairs.max() < 2 * 32 and (token_files.expand(grammar, 0, len(ids)) == ids).all()


def test_rows_with_one_id_and_without(spark, tmp_path):
    # Made-up rows: repeated, null and equal ids.
    rows = [(5, "b c"), (None, "x"), (5, "a"), (5, "a"), (1, None), (None, None)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer_file("byte_bpe_50k.json"), 2)
    got = sorted(map(tuple, token_files.token_index(spark, path).collect()), key=lambda r: r[1])
    texts = [None, "x", None, "a", "a", "b c"]
    assert [r[0] for r in got] == [None, None, 1, 5, 5, 5]
    assert [r[1:] for r in got] == [r[1:] for r in expected(list(enumerate(texts)), 2)]


def expected(rows, end_id):
    library, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_many_parts_and_blocks(spark, tmp_path):
    texts = [None, "", "a", "one two three " * 500, "x" * 3000, "<|endoftext|>"] * 20
    rows = [(1000 - 7 * i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), 2, characters=20000, block_tokens=1000)
    assert spark.read.parquet(path).count() > 5
    assert sorted(map(tuple, token_files.token_index(spark, path).collect())) == list(expected(rows, 2))


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "none"), tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_files.token_index(spark, str(tmp_path / "none")).collect() == []


def test_documents_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, token_files.run_token_files(spark, sf0001).collect())) == list(expected(rows, 2))
