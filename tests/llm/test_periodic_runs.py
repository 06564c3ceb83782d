"""Periodic runs against a plain search over every period."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tablesmith.llm import periodic_runs


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((i, len(stretch), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def folded(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = np.random.default_rng(11)
    for k in range(400):
        words = [f"w{x}" for x in rng.integers(0, (1, 2, 3, 50)[k % 4] + 1, rng.integers(0, 90))]
        if k % 3 == 0:  # plant a long period, cut off anywhere, with a nested one
            unit = [f"u{x}" for x in rng.integers(0, 3, rng.integers(1, 40))] + ["z"] * int(rng.integers(0, 9))
            words[k % 7 : k % 7] = (unit * 6)[: len(unit) * 4 + int(rng.integers(-1, len(unit)))]
        yield words


def test_runs_equal_a_plain_search():
    texts = list(made_up_texts())
    for size in (1, 7, 400):
        for at in range(0, len(texts) if size > 1 else 60, size):
            part = texts[at : at + size]
            runs, left = periodic_runs._fold(pa.array([" \t".join(words) + " " for words in part]))
            for words, found, rest in zip(part, runs.to_pylist(), left.to_pylist(), strict=True):
                expected = plain_runs(words)
                assert [tuple(r.values()) for r in found] == expected
                assert rest == folded(words, expected)


def test_range_successor_equals_a_plain_search():
    rng = np.random.default_rng(12)
    values = rng.permutation(777)
    low = rng.integers(0, 777, 500)
    high = np.minimum(low + rng.integers(0, 60, 500), 777)
    bound = rng.integers(-1, 777, 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, bound, strict=True)]
    assert periodic_runs.WaveletTree(values).successor(low, high, bound).tolist() == expected


def test_odd_rows_and_other_columns(spark):
    long = " ".join(["a b c"] * 100_000)
    rows = [(1, None, "x"), (2, "", "y"), (3, " \n", None), (4, "no no no no no no", "z"), (5, long, "z"), (5, long, "z"), (None, "é é é é é é É", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["folded"]) for r in periodic_runs.fold_repeats(docs).collect()]
    whole = (5, [(0, 300_000, 3)], "a b c")
    assert found == [(1, [], None), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "no"), whole, whole, (None, [(0, 6, 1)], "é É")]
    assert periodic_runs.fold_repeats(docs.where("false")).count() == 0
