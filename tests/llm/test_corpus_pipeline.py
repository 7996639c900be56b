"""Every stage of the corpus pipeline drops what it should and nothing else."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, tmp_path):
    # Made-up documents: clean ones, copies, a benchmark quote and texts without letters.
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    clean, item = [text(60) for _ in range(12)], text(20)
    rows = [(i, t, "en", "web") for i, t in enumerate(clean)]
    rows += [(20, clean[0], "en", "web"), (21, clean[1] + " more", None, None), (22, f"{text(9)} {item}", "en", "web"),
             (23, None, "en", "web"), (24, "123 ...", "en", "web")]
    tables = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.length("text").cast("long")).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    result = corpus_pipeline.run(spark, tables).collect()
    assert sorted(r.doc_id for r in result) == list(range(12))
    assert all(r.restored and r.token_ids for r in result)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tables).schema == docs.schema


def test_texts_in_no_known_language_are_dropped(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up unlabelled texts in scripts that no label names, one with a few Latin letters.
    others = ["Съешь же ещё этих мягких французских булок, да выпей чаю. " * 5, "今天天气很好，我们一起去公园散步吧。" * 9,
              "Быстрая лиса прыгает через ленивую собаку, а потом спит до утра в лесу (see FAQ). " * 5]
    row = lambda i, text: tuple({"doc_id": i, "text": text, "n_chars": len(text)}.get(c) for c in docs.columns)
    added = spark.createDataFrame([row(-1 - i, t) for i, t in enumerate(others)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.union(added), sf0001).collect()}
    assert kept == {r.doc_id for r in docs.where("text rlike '[A-Za-z]'").collect()}


def test_rows_with_one_id_are_documents_of_their_own(spark, tmp_path):
    # Made-up texts: a near copy, a benchmark quote and a clean text share an id, and one row comes twice.
    rng = random.Random(12)
    x, y, z, item = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n)) for n in (60, 60, 60, 20))
    rows = [(3, x), (5, x + " more"), (5, y), (7, z), (7, z), (5, f"{item} {z[:90]}"), (None, f"{y} end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = [r.text for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, str(tmp_path)).collect()]
    assert len(kept) == 5 and kept.count(z) == 1 and None in kept and rows[5][1] in kept
    clean = corpus_pipeline.drop_benchmark_quotes(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, clean)) == sorted(map(str, docs.where("text is null or text != '" + rows[5][1] + "'").collect()))
