"""Language identification by rank-order profiles of character n-grams.

The most frequent n-grams of a text, in order of frequency, are compared with
those of each language: the out-of-place distance sums how far each n-gram is
from its rank in the language's profile, or the profile's length where it is
missing.  The language with the smallest distance wins.

Profiles are learned from a bounded sample of labelled documents, whole texts
each; every document is judged by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import fold, read_corpus

UNKNOWN = "und"


def ngrams(text: str, longest: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of 1 to ``longest`` characters and their counts.

    Letters are lower-cased; any run of other characters is one space, as is
    either end.  An n-gram is a number of 21 bits a character.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    distinct, at = np.unique(points, return_inverse=True)
    letters = np.array([c if chr(c).isalpha() else 32 for c in distinct], np.int64)[at]
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
    if len(letters) == 1:
        return letters[:0], letters[:0]
    grams, code = [letters[letters != 32]], letters
    for n in range(2, longest + 1):
        code = (code[:-1] << 21) | letters[n - 1:]
        grams.append(code)
    return np.unique(np.concatenate(grams), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties to the smaller one."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = 300, sample_per_language: int = 1000) -> dict[str, list[int]]:
    """The ranked n-grams of every language of ``docs(doc_id, text, lang)``.

    Learns from about ``sample_per_language`` documents a language (all, if
    there are fewer), chosen by a hash of their ids.  Rows without a text or
    a language teach nothing.
    """
    docs = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                grams, counts = ngrams(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                                 names=["lang", "gram", "n"])

    counts = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles: dict[str, list[int]] = {lang: [] for lang in sizes}
    for r in counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles[r.lang].append(r.gram)
    return {lang: grams for lang, grams in sorted(profiles.items()) if grams}


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300, prediction: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """``docs`` with the predicted language of ``text`` and a score from 0 to 1.

    The score is 1 for a text ranked just as the profile and 0 for one that
    shares no n-gram with it.  A null text, one without letters, or any text
    if there are no profiles, is ``und`` with score 0.  Equal distances go to
    the language that is first in the alphabet.  Columns of ``docs`` with the
    names of the results are replaced.
    """
    languages = list(profiles)
    known = np.unique(np.concatenate([np.array(p, np.int64) for p in profiles.values()] or [np.zeros(0, np.int64)]))
    ranks = np.full((len(known) + 1, len(languages)), size)
    for k, lang in enumerate(languages):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))
    kept = [f for f in docs.schema.fields if f.name not in (prediction, score)]
    at = [f.name for f in kept].index("text")

    def judge(text: str | None) -> tuple[str, float]:
        grams, counts = ngrams(text or "")
        if not languages or not len(grams):
            return UNKNOWN, 0.0
        own = ranked(grams, counts, size)
        place = np.searchsorted(known, own)
        place[(place == len(known)) | (known[np.minimum(place, len(known) - 1)] != own)] = len(known)
        theirs = ranks[place]
        distance = np.where(theirs < size, np.abs(theirs - np.arange(len(own))[:, None]), size).sum(axis=0)
        best = int(distance.argmin())
        return languages[best], 1 - float(distance[best]) / (size * len(own))

    def judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                names=[*batch.schema.names, prediction, score])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*[docs[f.name] for f in kept]).mapInArrow(judge_batches, f"{names}, `{prediction}` string, `{score}` double")


def lowest_score(judged: DataFrame, score: str = "score") -> float:
    """A score that texts in one of the known languages do not fall below.

    Half of what all but a hundredth of the labelled documents in
    ``judged(lang, ...)`` reach; 0 without any.
    """
    reached = judged.where(F.col("lang").isNotNull() & (F.col(score) > 0)).agg(F.percentile_approx(score, 0.01, 10000)).first()[0]
    return (reached or 0.0) / 2


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, tables_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    return (identify(docs.select("doc_id", "held_out", "text"), learn_profiles(docs.where("not held_out")))
            .select("doc_id", "held_out", "lang_pred", "score"))
