"""An n-gram trie in Elias-Fano levels: words that follow one word, and again for each word before it.

All keys of a level form one ascending sequence, because each starts with the number of its parent. Such a sequence
takes about two bits a key beyond the low bits. The words behind a pair are not stored again but as their places
among the words that follow the pair's second word, which are small numbers. Probabilities are rounded
down to 1/1024 of a binary digit. The levels lie in a scratch file of the task and are memory-mapped, so a trie may be
larger than the memory it is searched in.
"""

from __future__ import annotations

import tempfile

import numpy as np

from tablesmith.llm.bits import BitVector

#: A seen n-gram passes this much of its count on to n-grams that were not seen.
DISCOUNT = 0.75
STEPS = 1024
NEVER = np.uint16(65535)


def to_codes(probability: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit steps of 1/1024 binary digit, never rounded up; 0 and what is below 2^-63 have a code of their own."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.ceil(-np.log2(probability) * STEPS - 1e-6), float(NEVER)).astype(np.uint16)


def from_codes(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == NEVER, 0.0, np.exp2(codes.astype(float) / -STEPS))


class Scratch:
    """Arrays in one unnamed file that goes with the object. Only the task that made it reads it."""

    def __init__(self) -> None:
        self.file, self.end = tempfile.TemporaryFile(), 0

    def mapped(self, array: np.ndarray) -> np.ndarray:
        if not len(array):
            return array
        self.file.seek(self.end)
        self.file.write(np.ascontiguousarray(array).data)
        self.file.flush()
        out = np.memmap(self.file, array.dtype, "r", self.end, array.shape)
        self.end += -(-array.nbytes // 64) * 64
        return out.view(np.ndarray)


class EliasFano:
    """An ascending sequence of distinct numbers below 2^62, searched without unpacking it."""

    def __init__(self, values: np.ndarray, scratch: Scratch) -> None:
        n = len(values)
        last = int(values[-1]) if n else 0
        self.size, self.width = n, max(0, (last // max(n, 1)).bit_length() - 1)
        self.buckets = (last >> self.width) + 1
        bits = np.zeros(n + self.buckets, bool)
        bits[(values >> self.width) + np.arange(n)] = True
        high = BitVector.of(bits)
        self.high = BitVector(scratch.mapped(high.words), scratch.mapped(high.ones_before))
        self.low = scratch.mapped(self._pack(values))

    def _pack(self, values: np.ndarray) -> np.ndarray:
        words = np.zeros(len(values) * self.width // 64 + 2, np.uint64)
        if self.width and len(values):
            low = (values & ((1 << self.width) - 1)).astype(np.uint64)
            at = np.arange(len(values)) * self.width
            shift, word = (at & 63).astype(np.uint64), at >> 6
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            words[word[first]] |= np.bitwise_or.reduceat(low << shift, first)
            over = np.flatnonzero(shift.astype(int) + self.width > 64)  # at most one number crosses each border
            words[word[over] + 1] |= low[over] >> (np.uint64(64) - shift[over])
        return words

    def _low(self, index: np.ndarray) -> np.ndarray:
        at = index * self.width
        shift, word = (at & 63).astype(np.uint64), at >> 6
        above = np.where(shift > 0, self.low[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return (((self.low[word] >> shift) | above) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        out = np.full(len(values), -1)
        bucket = values >> self.width
        asked = np.flatnonzero((bucket >= 0) & (bucket < self.buckets)) if self.size else np.zeros(0, np.int64)
        bucket, low = bucket[asked], values[asked] & ((1 << self.width) - 1)
        begin = np.zeros(len(bucket), np.int64)
        later = np.flatnonzero(bucket)
        begin[later] = self.high.zero(bucket[later] - 1) + 1
        start = begin - bucket
        end = start + self.high.run(begin)
        stop = end.copy()
        while (open_ := np.flatnonzero(start < stop)).size:  # the successor of the low bits within the bucket
            middle = (start[open_] + stop[open_]) // 2
            below = self._low(middle) < low[open_]
            start[open_] = np.where(below, middle + 1, start[open_])
            stop[open_] = np.where(below, stop[open_], middle)
        inside = np.flatnonzero(start < end)
        inside = inside[self._low(start[inside]) == low[inside]]
        out[asked[inside]] = start[inside]
        return out


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where a new group starts in sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def _once(find, values: np.ndarray) -> np.ndarray:
    """``find`` for values that mostly come in stretches of equal ones."""
    if not len(values):
        return values
    first = _groups(values)
    return np.repeat(find(values[first]), np.diff(np.r_[first, len(values)]))


class NgramTrie:
    """Interpolated probabilities of a word after two contexts, the nearer one a part of the farther one's.

    ``near`` and ``far`` are numbers below 2^32 and ``word`` numbers below 2^40, sorted by near, far, word, without
    repeats; ``count`` says how often each combination was seen, at least once.
    """

    def __init__(self, near: np.ndarray, far: np.ndarray, word: np.ndarray, count: np.ndarray) -> None:
        self.scratch = scratch = Scratch()
        first = _groups(near) if len(near) else np.zeros(0, np.int64)
        parent = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(near)]))
        self.near = EliasFano(near[first], scratch)

        followers = (parent << 40) | word
        order = np.argsort(followers, kind="stable")
        start = _groups(followers[order]) if len(near) else first
        keys = followers[order][start]
        self.words = EliasFano(keys, scratch)
        place = np.empty(len(near), np.int64)  # of each combination among all followers
        place[order] = np.repeat(np.arange(len(start)), np.diff(np.r_[start, len(near)]))
        seen = np.add.reduceat(count[order], start) if len(near) else count
        total = np.bincount(keys >> 40, seen, len(first))
        kinds = np.bincount(keys >> 40, minlength=len(first))
        after_near, rest_near = (seen - DISCOUNT) / total[keys >> 40], DISCOUNT * kinds / total
        self.begin = scratch.mapped(np.searchsorted(keys >> 40, np.arange(len(first))))
        self.after_near, self.rest_near = scratch.mapped(to_codes(after_near)), scratch.mapped(to_codes(rest_near))

        pair = _groups(parent, far) if len(near) else first
        child = np.repeat(np.arange(len(pair)), np.diff(np.r_[pair, len(near)]))
        self.pairs = EliasFano((parent[pair] << 32) | far[pair], scratch)
        total = np.bincount(child, count, len(pair))
        rest_far = DISCOUNT * np.bincount(child, minlength=len(pair)) / total
        relative = place - self.begin[parent]
        self.span = int(relative.max(initial=0)) + 1
        # Both keys ascend: within a pair the words do, and so do their places.
        self.triples = EliasFano(child * self.span + relative, scratch)
        self.after_far = scratch.mapped(to_codes((count - DISCOUNT) / total[child] + rest_far[child] * after_near[place]))
        self.rest_far = scratch.mapped(to_codes(rest_far))

    def look_up(self, near: np.ndarray, far: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of a and b: the word's probability is a + b times its probability without any context."""
        a, b = np.zeros(len(near)), np.ones(len(near))
        parent = _once(self.near.find, near)
        known = np.flatnonzero(parent >= 0)
        parent, far, word = parent[known], far[known], word[known]
        place, pair = self.words.find((parent << 40) | word), _once(self.pairs.find, (parent << 32) | far)
        follows, paired = place >= 0, pair >= 0
        a_near = np.zeros(len(known))
        a_near[follows] = from_codes(self.after_near[place[follows]])
        share = np.ones(len(known))
        share[paired] = from_codes(self.rest_far[pair[paired]])
        a_known = share * a_near
        both = np.flatnonzero(follows & paired)
        triple = self.triples.find(pair[both] * self.span + place[both] - self.begin[parent[both]])
        a_known[both[triple >= 0]] = from_codes(self.after_far[triple[triple >= 0]])
        a[known], b[known] = a_known, share * from_codes(self.rest_near[parent])
        return to_codes(a), to_codes(b)
