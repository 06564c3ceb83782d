"""Benchmark passages in training documents, found with spaced seeds.

A seed hashes the words at some positions of a short window and ignores the others, so a passage
still matches when single words were replaced. Windows of both sides are joined on their hashes; around
each hit the two texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.bitmap import hash_bitmap, in_bitmap
from tablesmith.llm.texts import mix64, slices, word_hashes
from tablesmith.session import cut_lineage

#: Positions of a window that count (1) and that are ignored (0). However the replaced words of an accepted overlap of 13
#: to 20 words lie, one of these masks fits between them.
MASKS = ("1101111", "1110111", "1100010111", "11011000011")
#: Benchmark texts of so many words are too short for a mask and are looked for as they are. Still shorter ones
#: occur in too many texts by chance, so they only match a text that has no other words.
SHORT_TEXTS = ("11111", "111111")
#: An overlap has so many words, or all of a shorter benchmark text, of which this share is the same.
LEAST_WORDS, LEAST_SAME = 13, 0.8


def seed_hashes(counts: np.ndarray, words: np.ndarray, benchmark: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all masked windows and the position in ``words`` at which each begins.

    Windows of the length of a short text are taken from every document, but only from a ``benchmark`` text
    that has this length. A text of fewer words than any window has one seed: the hash of all its words.
    """
    ends = np.cumsum(counts)
    length = np.repeat(counts, counts)
    left = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the end of the text
    hashes, places = [], []
    for number, mask in enumerate((*MASKS, *SHORT_TEXTS)):
        fits = left >= len(mask)
        at = np.flatnonzero(fits & (length == len(mask)) if benchmark and mask in SHORT_TEXTS else fits)
        value = np.full(len(at), number + 1, np.uint64)
        for k in np.flatnonzero(np.frombuffer(mask.encode(), np.uint8) == ord("1")):
            value = value * np.uint64(0x9E3779B97F4A7C15) + words[at + k]
            value ^= value >> np.uint64(31)
        hashes.append(mix64(value))
        places.append(at)
    short = np.flatnonzero((counts > 0) & (counts < len(SHORT_TEXTS[0])))
    hashes.append(np.array([mix64(np.bitwise_xor.reduce(mix64(words[ends[k] - counts[k] : ends[k]] + np.arange(counts[k], dtype=np.uint64)), keepdims=True))[0] for k in short], np.uint64))
    places.append((ends - counts)[short])
    return np.concatenate(hashes), np.concatenate(places).astype(np.int64)


def longest_overlap(same: np.ndarray) -> tuple[int, int]:
    """Start and length of the longest stretch of which at least ``LEAST_SAME`` is true; it begins and ends true."""
    hits = np.flatnonzero(same)
    if not len(hits):
        return 0, 0
    height = np.r_[0, np.cumsum(same)] - LEAST_SAME * np.arange(len(same) + 1)
    lowest = np.minimum.accumulate(height[hits])  # over possible starts
    start = np.searchsorted(-lowest, -(height[hits + 1] + 1e-9))  # the first start that is low enough
    length = np.where(start < len(hits), hits - hits[np.minimum(start, len(hits) - 1)] + 1, 0)
    best = int(length.argmax())
    return int(hits[best] - length[best] + 1), int(length[best])


def _texts_with_seeds(bitmap=None):
    """Rows with seeds as ``words`` and ``seeds``; with a bitmap only seeds in it, and only texts that have any."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                counts, words = word_hashes(piece.column("text"))
                hashes, places = seed_hashes(counts, words, benchmark=bitmap is None)
                if bitmap is not None:
                    found = in_bitmap(bitmap.value, hashes)
                    hashes, places = hashes[found], places[found]
                ends = np.cumsum(counts)
                owner = np.searchsorted(ends, places, side="right")
                order = np.argsort(owner, kind="stable")
                owner, hashes, places = owner[order], hashes[order], places[order]
                for text in np.unique(owner):
                    low, high = np.searchsorted(owner, [text, text + 1])
                    start = ends[text] - counts[text]
                    seeds = pa.StructArray.from_arrays([pa.array(hashes[low:high].view(np.int64)), pa.array((places[low:high] - start).astype(np.int32))], ["hash", "at"])
                    row = [
                        piece.column("key").slice(text, 1),
                        pa.ListArray.from_arrays(pa.array([0, counts[text]], pa.int32()), pa.array(words[start : ends[text]].view(np.int64))),
                        pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()), seeds),
                    ]
                    yield pa.RecordBatch.from_arrays(row, ["key", "words", "seeds"])

    return find


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, items, out = [], [], []
        for key, item, shift, words, own in zip(*(batch.column(c) for c in ("key", "item", "shift", "words", "item_words")), strict=True):
            text, passage, shift = words.values.to_numpy(), own.values.to_numpy(), shift.as_py()
            low, high = max(shift, 0), min(len(text), len(passage) + shift)
            same = text[low:high] == passage[low - shift : high - shift]
            start, length = longest_overlap(same)
            if length >= min(LEAST_WORDS, LEAST_SAME * len(passage)):
                keys.append(key.as_py())
                items.append(item.as_py())
                out.append((low + start, length, int(same[start : start + length].sum())))
        starts, lengths, equal = (list(x) for x in zip(*out, strict=True)) if out else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(items, pa.string()), *(pa.array(x, pa.int32()) for x in (starts, lengths, equal))],
            ["key", "item", "start", "n_words", "n_same"],
        )


def text_key(text: str = "text"):
    """Equal texts have equal keys, whatever their ids."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def overlaps(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(key, item, start, n_words, n_same)`` for every pair of a text and a benchmark text that overlap.

    Both inputs have a column ``text``; ``key`` and ``item`` are their :func:`text_key`. ``start`` counts words
    from 0; of several overlaps of a pair the longest is returned. NULL and empty texts overlap with nothing.
    """
    session = texts.sparkSession
    shape = "key string, words array<long>, seeds array<struct<hash:long,at:int>>"
    items = benchmark.where("text is not null").select(text_key().alias("key"), "text").distinct()
    items = cut_lineage(items.mapInArrow(_texts_with_seeds(), shape))
    item_seeds = items.select(F.col("key").alias("item"), F.inline("seeds").alias("hash", "item_at"))
    bitmap = session.sparkContext.broadcast(hash_bitmap(item_seeds, "hash"))
    found = texts.select(text_key().alias("key"), "text").mapInArrow(_texts_with_seeds(bitmap), shape)
    found = cut_lineage(found.groupBy("key").agg(F.first("words").alias("words"), F.first("seeds").alias("seeds")))
    hits = found.select("key", F.inline("seeds").alias("hash", "at")).join(item_seeds, "hash")
    pairs = hits.select("key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = pairs.join(items.select(F.col("key").alias("item"), F.col("words").alias("item_words")), "item").join(found.select("key", "words"), "key")
    checked = pairs.select("key", "item", "shift", "words", "item_words").mapInArrow(_verify, "key string, item string, start int, n_words int, n_same int")
    best = checked.groupBy("key", "item").agg(F.max(F.struct("n_words", "n_same", (-F.col("start")).alias("back"))).alias("best"))
    return best.select("key", "item", (-F.col("best.back")).alias("start"), "best.n_words", "best.n_same")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text overlaps with a benchmark text; all columns stay."""
    dirty = cut_lineage(overlaps(docs, benchmark).select(F.col("key").alias("_key")).distinct())
    return docs.join(dirty, text_key() == F.col("_key"), "left_anti")
