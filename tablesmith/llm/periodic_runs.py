"""Stretches of words that repeat with a fixed period, in whole texts, and texts with the repeats folded.

A stretch that repeats at least four times holds an aligned block of a power of two words, at least as long as
the period, whose next occurrence lies exactly one period on: overlapping occurrences of a block form an
arithmetic progression, and its step is the period. So for every length 4, 8, 16, ... each block that occurs
again asks for its next occurrence: a range successor in the suffix array, answered by a wavelet tree. The
candidates are then extended word by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablesmith.llm.bits import BitVector
from tablesmith.llm.texts import slices, split_words

#: A run repeats its period at least this often and has at least this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
SHORTEST_BLOCK = 4
#: Texts searched together; a longer text is searched alone.
SLICE_BYTES = 256 << 10
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")]), False)


class WaveletTree:
    """Range queries over a sequence of distinct numbers below its length, one bit vector per binary digit."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for digit in range(int(len(values)).bit_length() - 1, -1, -1):
            bits = (values >> digit) & 1 == 1
            self.levels.append((digit, BitVector.of(bits), int(len(bits) - bits.sum())))
            values = np.concatenate([values[~bits], values[bits]])

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value above ``bound`` in each range [low, high), or -1."""
        smaller, a, b = np.zeros(len(low), np.int64), low, high
        for digit, bits, zeros in self.levels:  # how many values of the range are below bound + 1
            up = ((bound + 1) >> digit) & 1 == 1
            a1, b1 = bits.ones(a), bits.ones(b)
            smaller += np.where(up, (b - b1) - (a - a1), 0)
            a, b = np.where(up, zeros + a1, a - a1), np.where(up, zeros + b1, b - b1)
        found = np.flatnonzero(smaller < high - low)
        a, b, left, value = low[found], high[found], smaller[found], np.zeros(len(found), np.int64)
        for digit, bits, zeros in self.levels:  # the value with that many smaller ones
            a1, b1 = bits.ones(a), bits.ones(b)
            here = (b - b1) - (a - a1)
            up = left >= here
            left = np.where(up, left - here, left)
            value |= up.astype(np.int64) << digit
            a, b = np.where(up, zeros + a1, a - a1), np.where(up, zeros + b1, b - b1)
        out = np.full(len(low), -1)
        out[found] = value
        return out


def _suffixes(seq: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array, sorted as deep as blocks of ``longest`` words need, and the blocks that occur again.

    Doubles the sorted length each time and goes on only with suffixes that are not yet told apart. Each entry of
    the list holds a block length, aligned starts, and the range of the suffix array where the block occurs.
    """
    order = np.argsort(seq, kind="stable")
    slots, keys, width, blocks = np.arange(len(seq)), seq[order], 1, []
    rank = np.empty(len(seq), np.int64)
    while True:
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        size = np.diff(np.r_[first, len(keys)])
        low = np.repeat(slots[first], size)
        rank[order[slots]] = low
        again = np.repeat(size > 1, size)
        slots, low, high = slots[again], low[again], (low + np.repeat(size, size))[again]
        starts = order[slots]
        if width >= SHORTEST_BLOCK:
            aligned = starts % (width // 2) == 0
            blocks.append((width, starts[aligned], low[aligned], high[aligned]))
        if not len(slots) or 2 * width > longest:
            return order, blocks
        keys = low * len(seq) + rank[starts + width]
        by_key = np.argsort(keys)
        order[slots], keys = starts[by_key], keys[by_key]
        width *= 2


def _extend(seq: np.ndarray, at: np.ndarray, period: np.ndarray, reach: np.ndarray, step: int) -> np.ndarray:
    """How many further words from ``at`` in direction ``step`` equal the word one period on, up to ``reach``."""
    offset = np.cumsum(reach) - reach
    k = np.arange(int(reach.sum())) - np.repeat(offset, reach)
    i = np.repeat(at, reach) + step * k
    j = i + np.repeat(period, reach)
    inside = (i >= 0) & (j < len(seq))
    same = inside & (seq[np.where(inside, i, 0)] == seq[np.where(inside, j, 0)])
    return np.minimum.reduceat(np.where(same, np.repeat(reach, reach), k), offset)


def find_runs(seq: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    ``seq`` holds texts of at most ``longest`` words as numbers, each text followed by a number of its own.
    """
    nothing = (np.zeros(0, np.int64),) * 3
    order, blocks = _suffixes(seq, max(longest // 2, SHORTEST_BLOCK))
    if not sum(len(starts) for _, starts, _, _ in blocks):
        return nothing
    width = np.concatenate([np.full(len(starts), w) for w, starts, _, _ in blocks])
    at, low, high = (np.concatenate([block[k] for block in blocks]) for k in (1, 2, 3))
    period = WaveletTree(order).successor(low, high, at) - at
    # Shorter blocks have found the shorter periods.
    found = (period <= width) & (period > np.where(width > SHORTEST_BLOCK, width // 2, 0))
    at, period, width = at[found], period[found], width[found]
    if not len(at):
        return nothing
    by_period = np.lexsort((at, period))
    at, period, width = at[by_period], period[by_period], width[by_period]
    first = np.flatnonzero(np.r_[True, (period[1:] != period[:-1]) | (at[1:] > at[:-1] + width[:-1])])
    last = np.r_[first[1:], len(at)] - 1
    start, end, period, width = at[first], at[last] + width[last], period[first], width[first]
    least = np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    able = end - start + period + width >= least  # less than half a block is missing on either side
    start, end, period, width, least = (x[able] for x in (start, end, period, width, least))
    if not len(start):
        return nothing
    start = start - _extend(seq, start - 1, period, width // 2, -1)
    end = end + _extend(seq, end, period, width // 2, 1)
    length = end - start + period
    kept = np.flatnonzero(length >= least)
    kept = kept[np.lexsort((period[kept], start[kept]))]
    return start[kept], length[kept], period[kept]


def _fold(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without the repeats."""
    counts, codes, words = split_words(texts)
    ends = np.cumsum(counts)
    # One number of its own behind each text keeps blocks from matching across texts.
    seq = np.insert(codes.astype(np.int64), ends, len(words) + np.arange(len(counts)))
    start, length, period = find_runs(seq, int(counts.max(initial=0)))
    begins = ends - counts + np.arange(len(counts))
    owner = np.searchsorted(begins, start, side="right") - 1
    offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(counts)))].astype(np.int32)
    fields = [pa.array(x.astype(np.int64)) for x in (start - begins[owner], length, period)]
    runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

    change = np.zeros(len(seq) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    kept[ends + np.arange(len(counts))] = False
    before = np.r_[0, np.cumsum(kept)]
    offsets = np.r_[before[begins], before[-1]].astype(np.int32)
    pieces = pa.array(words, pa.string()).take(pa.array(seq[kept]))
    folded = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pieces), " ")
    return runs, pc.if_else(texts.is_valid(), folded, pa.scalar(None, pa.string()))


def fold_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the repeating stretches of each text, and ``folded``, the text without the repeats.

    A run is a stretch of consecutive words with a smallest period q, at least 4q and at least 6 words long, that no
    neighbouring word continues. Runs give their start (words counted from 0), length and period, ordered by start and
    period. ``folded`` leaves out the words of every run behind its first q and joins the others by single spaces.

    Words are case-sensitive and separated by ASCII white space. A NULL text has no runs and stays NULL; an empty one
    stays empty. Columns of ``docs`` that are named runs or folded are replaced; all others are kept. Texts are
    searched whole, each in one task.
    """
    docs = docs.drop("runs", "folded")
    shape = T.StructType([*docs.schema.fields, T.StructField("runs", RUNS), T.StructField("folded", T.StringType())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                runs, folded = _fold(part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, runs, folded], [*part.schema.names, "runs", "folded"])

    return docs.mapInArrow(fold, shape)
