"""Byte-level BPE encoding and decoding over a distinct-word table.

Texts repeat their words, so merging byte pairs word by word wastes most of
the work.  Here Spark splits every text into words (the pieces inside which
BPE merges), each batch of documents builds the table of its distinct words,
encodes every word in it once, and joins the ids back to the words by
position.  Decoding joins ids to the pieces of the vocabulary.  Both are
narrow: no text, word or id is shuffled, so a batch can be redone anywhere if
an executor is lost.

Null texts are empty texts: they have no ids and decode to the empty text.
Special tokens of the vocabulary that stand in a text count as that token.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.llm.tables import read_corpus, tokenizer_file
from larkspur.llm.words import slices

#: White space as in Unicode, which Java's own class leaves out.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

WORDS_AT_ONCE = 1 << 20


def word_pattern(special_tokens: list[str]) -> str:
    """A Java pattern for the words of byte-level BPE.

    A special token is a word of its own, and the text on either side of it
    is split as if it ended there.
    """
    other = rf"[^{SPACE}\p{{L}}\p{{N}}]"
    words = [r"'s|'t|'re|'ve|'m|'ll|'d", r" ?\p{L}+", r" ?\p{N}+"]
    if special_tokens:
        special = "|".join(re.escape(t) for t in sorted(special_tokens, key=len, reverse=True))
        words = [special, *words, rf"(?: (?!{special}))?(?:(?!{special}){other})+",
                 rf"[{SPACE}]+(?={special})"]
    else:
        words.append(f" ?{other}+")
    return "|".join([*words, rf"[{SPACE}]+(?![^{SPACE}])", rf"[{SPACE}]+"])


def _byte_characters() -> list[str]:
    """How a byte-level vocabulary writes each byte: as itself where it is
    printable in Latin-1, else as the next free character from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return [chr(b if b in printable else 256 + rest.index(b)) for b in range(256)]


class Vocabulary:
    """The merges, special tokens and pieces of a byte-level BPE vocabulary."""

    def __init__(self, source: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(source)
        self._split = tokenizer.model.tokenize
        self._characters = dict(enumerate(_byte_characters()))
        self._special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self._names = {i: token for token, i in tokenizer.get_vocab().items()}

    def encode_word(self, word: str) -> list[int]:
        if word in self._special:
            return [self._special[word]]
        return [t.id for t in self._split(word.encode().decode("latin-1").translate(self._characters))]

    @cache
    def pieces(self) -> pa.Array:
        """The bytes of every id, in order of id."""
        bytes_of = {c: b for b, c in self._characters.items()}
        names = [self._names.get(i, "") for i in range(max(self._names) + 1)]
        return pa.array([bytes(bytes_of[c] for c in name) if bytes_of.keys() >= set(name) else name.encode()
                         for name in names], pa.binary())


@lru_cache(maxsize=2)
def _vocabulary(source: str) -> Vocabulary:
    """One vocabulary per Python worker, however many tasks it runs."""
    return Vocabulary(source)


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def word_table(words: pa.Array, vocabulary: Vocabulary) -> tuple[pa.ListArray, pa.Array]:
    """The ids of each distinct word, encoded once, and which of them each word is."""
    coded = words.dictionary_encode()
    ids, ends = array("i"), array("i", [0])
    for word in coded.dictionary.to_pylist():
        ids.extend(vocabulary.encode_word(word))
        ends.append(len(ids))
    return _lists(np.asarray(ends), pa.array(np.asarray(ids))), coded.indices


def decoded_bytes(ids: pa.ListArray, vocabulary: Vocabulary) -> Iterator[memoryview]:
    """The bytes that each list of ids stands for."""
    joined = vocabulary.pieces().take(ids.flatten())
    lengths = np.diff(ids.offsets.to_numpy())
    if ids.null_count:
        lengths = np.where(ids.is_valid().to_numpy(zero_copy_only=False), lengths, 0)
    ends = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:][np.append(0, np.cumsum(lengths))]
    data = memoryview(joined.buffers()[2] or b"")
    return (data[a:b] for a, b in zip(ends, ends[1:]))


def encode(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids", restored: str | None = None) -> DataFrame:
    """``docs`` with the array column ``ids`` in place of the column ``text``.

    ``vocabulary_file`` is a byte-level BPE vocabulary in the JSON format of
    the tokenizers library.  The ids are those that the library gives for the
    whole text without added special tokens.  A column of ``docs`` that is
    already called ``ids`` is replaced.  With ``restored``, a column of that
    name tells whether the ids decode to the text; they are decoded at once, in
    the same task.
    """
    source = Path(vocabulary_file).read_text()
    special = [t["content"] for t in json.loads(source).get("added_tokens") or []]
    kept = [f for f in docs.schema.fields if f.name not in (text, ids, restored)]
    digest = [F.md5(F.coalesce(docs[text], F.lit(""))).alias(restored)] if restored else []
    words = F.regexp_extract_all(F.coalesce(docs[text], F.lit("")), F.lit(word_pattern(special)), F.lit(0))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(kept))
            table, codes = word_table(column.flatten(), _vocabulary(source))
            starts = column.offsets.to_numpy() - column.offsets[0].as_py()
            # Ids take more room than text, so they leave in smaller batches.
            for a, b in slices(starts, WORDS_AT_ONCE):
                by_word = table.take(codes[starts[a]:starts[b]])
                ends = by_word.offsets.to_numpy()[starts[a:b + 1] - starts[a]]
                encoded = _lists(ends, by_word.flatten())
                checks = [pa.array([hashlib.md5(t).hexdigest() == d for t, d in zip(decoded_bytes(encoded, _vocabulary(source)), c[a:b].to_pylist())], pa.bool_())
                          for c in batch.columns[len(kept) + 1:]]
                yield pa.RecordBatch.from_arrays([*[c[a:b] for c in batch.columns[:len(kept)]], encoded, *checks],
                                                 names=[*batch.schema.names[:len(kept)], ids, *batch.schema.names[len(kept) + 1:]])
            del batch, column, table, codes
            pa.default_memory_pool().release_unused()

    schema = T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False),
                           *([T.StructField(restored, T.BooleanType(), False)] if restored else [])])
    return (docs.select(*[docs[f.name] for f in kept], words.alias(ids), *digest)
            .mapInArrow(encode_batches, schema))


def decode(encoded: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``encoded`` with the column ``text``: the pieces of its ``ids`` in order.

    Bytes that are no UTF-8 become U+FFFD.  Null or empty ids give the empty
    text.  A column that is already called ``text`` is replaced.
    """
    source = Path(vocabulary_file).read_text()
    kept = [f for f in encoded.schema.fields if f.name != text]
    at = [f.name for f in kept].index(ids)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [str(t, "utf-8", "replace") for t in decoded_bytes(batch.column(at), _vocabulary(source))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, text])

    schema = T.StructType([*kept, T.StructField(text, T.StringType(), False)])
    return encoded.select(*[encoded[f.name] for f in kept]).mapInArrow(decode_batches, schema)


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    vocabulary_file = tokenizer_file("byte_bpe_50k.json")
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode(encode(docs, vocabulary_file), vocabulary_file)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
