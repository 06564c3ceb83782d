"""Hard negatives against a plain search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.llm import hard_negatives

SHAPE = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 47, 65), (100, 64, 130), (70, 33, 1), (0, 40, 50)])
@pytest.mark.parametrize("size", [200, 1 << 40])
def test_strassen_equals_the_plain_product(shape, size):
    rng = np.random.default_rng(4)
    a, b = rng.integers(-size, size, shape[:2]), rng.integers(-9, 9, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def expected(values):
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label, _ in values if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in rows if i % 5 == 0):
        score = {i: sum(x * y for x, y in zip(rows[a][1], v, strict=True)) for i, (_, v) in rows.items() if len(v) == len(rows[a][1])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:5]:
            hard = [i for i in order if rows[i][0] != rows[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard[:3], 1)}
    return out


def test_negatives_equal_all_pairs_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TILE", 16)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_TILE", 40)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 40))
    values = [(k, (centres[k % 6] + rng.normal(scale=0.8, size=40)).tolist(), int(rng.integers(0, 3)), None) for k in range(240)]
    values += [(k, values[7][1], k % 2, None) for k in range(240, 300)]  # one vector many times: all ties
    values += [(300, None, 1, None), (305, [], 1, None), (310, [float("nan")] * 40, 1, None), (315, [None] * 40, 1, None), (320, values[0][1], None, None)]
    values += [(None, values[0][1], 1, None), (325, [1.0, 2.0], 1, None), (326, [1.0, 2.0], 1, None), (327, [1.0, 1.0], 2, None), (330, [0.0] * 40, 9, None)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(values, SHAPE), F.col("vec_id") % 5 == 0)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(values) and len(rows) > 300


def test_repeated_rows_count_once_and_an_empty_table_gives_nothing(spark):
    values = [(5, [1.0, 0.0], 1, None), (6, [1.0, 0.5], 1, None), (7, [0.8, 0.0], 2, None)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(values * 3, SHAPE), F.col("vec_id") % 5 == 0)
    assert [tuple(r) for r in found.collect()] == [(5, 6, 1, 7, 65536, 52224)]
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SHAPE), F.col("vec_id") % 5 == 0).count() == 0
