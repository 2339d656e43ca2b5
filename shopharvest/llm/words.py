"""Words and word shingles of whole texts as 64-bit hashes.

Two different words or shingles share a hash with a chance of about n*n / 2**65 for n of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_U = np.uint64
_A, _B, _C = _U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F), _U(0x165667B19E3779F9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> _U(31))) * _A
    return (x ^ (x >> _U(29))) * _B ^ (x >> _U(17))


def split_words(texts: pa.Array) -> pa.Array:
    """Runs of characters other than space and tab to carriage return, with some empty ones between.

    Unlike Arrow's own split at white space, this never cuts a letter of several bytes.
    """
    for space in "\n\t\r\v\f":
        if pc.any(pc.match_substring(texts, space)).as_py():
            texts = pc.replace_substring(texts, space, " ")
    return pc.split_pattern(texts, " ")


def word_hashes(texts: pa.Array, normal: Callable[[str], str] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one text after another, and how many each text has.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. ``normal``
    may change a word or drop it by making it empty.
    """
    parts = split_words(texts)
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    words = pc.list_flatten(parts).dictionary_encode()
    known = words.dictionary.to_pylist()
    if normal:
        known = [normal(w) for w in known]
    digest = xxhash.xxh3_64_intdigest
    hashed = np.fromiter((digest(w.encode().lower()) if w else 0 for w in known), np.uint64, len(known))
    found = hashed[words.indices.to_numpy(zero_copy_only=False)]
    kept = found != 0
    if not kept.all():
        counts = np.bincount(np.repeat(np.arange(len(texts)), counts)[kept], minlength=len(texts))
        found = found[kept]
    return found, counts


def shingle_sets(texts: pa.Array, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of ``size`` words of every text, and how many each text has.

    A text with fewer words has them all as its one shingle; a text without words has none.
    """
    words, counts = word_hashes(texts)
    starts = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    at = np.repeat(starts - np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, 0))[:-1]]), np.maximum(counts - size + 1, 0)) + np.arange(len(row))
    shingle = np.zeros(len(row), np.uint64)
    for k in range(size):
        shingle = mixed(shingle + words[at + k] + _U(k + 1))
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array(
        [xxhash.xxh3_64_intdigest(words[starts[i] : starts[i] + counts[i]].tobytes(), seed=1) for i in short.tolist()],
        np.uint64,
    )
    row, shingle = np.concatenate([row, short]), np.concatenate([shingle, whole])
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[first], np.bincount(row[first], minlength=len(counts))
