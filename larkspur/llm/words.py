"""Words and word shingles of texts as 64-bit hashes, for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_WORD_BYTES).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """A hash of each word that is the same on every machine."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    distinct = np.array([*coded.dictionary.to_pylist(), None], object)[:-1]
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words; of all words if there are fewer."""
    width = min(width, len(hashes))
    factor, total = np.uint64(1), np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        factor *= np.uint64(0x9E3779B97F4A7C15)
        total += (hashes[k:len(hashes) - width + 1 + k] ^ (hashes[k:len(hashes) - width + 1 + k] >> np.uint64(29))) * factor
    return total if width else total[:0]


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of rows, from one to before another, with about ``size`` elements each.

    ``offsets`` are where each row's elements start, and the end.
    """
    turns = np.flatnonzero(np.diff((offsets[:-1] - offsets[0]) // size)) + 1
    return ((a, b) for a, b in zip([0, *turns], [*turns, len(offsets) - 1]) if a < b)
