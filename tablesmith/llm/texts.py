"""Word hashes of whole texts in Arrow batches, shared by the operators that compare word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``max_bytes`` of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes) // max_bytes
    starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
    for start, end in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, a code for each word in order, and the distinct words behind the codes. NULL has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    real = (pc.binary_length(encoded.dictionary).to_numpy(zero_copy_only=False) > 0)[codes]
    if not real.all():  # white space at either end leaves an empty word
        owner = np.repeat(np.arange(len(counts)), counts)
        counts, codes = np.bincount(owner[real], minlength=len(counts)), codes[real]
    return counts, codes, encoded.dictionary.to_numpy(zero_copy_only=False)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and the 64-bit hashes of all words in order. A-Z counts as a-z; NULL has no words."""
    counts, codes, words = split_words(pc.ascii_lower(texts))
    known = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    return counts, known[codes]


def shingle_hashes(counts: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles per text and their hashes, repeats included; a shorter text is one shingle of all its words."""
    ends = np.cumsum(counts)
    starts = ends - counts
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    total = int(n.sum())
    if not total:
        return n, np.zeros(0, np.uint64)
    first = np.repeat(starts, n) + np.arange(total) - np.repeat(np.cumsum(n) - n, n)
    length = np.repeat(np.minimum(counts, width), n)
    out = length.astype(np.uint64)
    for k in range(width):
        inside = k < length
        word = words[np.where(inside, first + k, first)]
        out = np.where(inside, out * _MIX + word, out) if not inside.all() else out * _MIX + word
        out ^= out >> np.uint64(29)
    return n, mix64(out)
