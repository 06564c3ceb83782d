"""Clustering and map training inside one task: the plain result, without all distances in memory at once."""

from __future__ import annotations

import tracemalloc

from types import SimpleNamespace

import numpy as np
import pandas as pd

from tablesmith.operators.cluster import Centroids, _nearest_np
from tablesmith.operators.som import _local_epochs, _winners


def peak_megabytes(work) -> tuple[float, object]:
    tracemalloc.start()
    try:
        result = work()
        return tracemalloc.get_traced_memory()[1] / 1e6, result
    finally:
        tracemalloc.stop()


def test_nearest_centres_of_many_rows():
    x, centres = np.random.default_rng(1).random((20_500, 4)), np.random.default_rng(2).random((200, 4))
    peak, found = peak_megabytes(lambda: _nearest_np(x, centres, "sq_euclidean", None))
    assert peak < 40
    np.testing.assert_array_equal(found[::50], ((x[::50, None] - centres) ** 2).sum(2).argmin(1))


def test_labels_of_a_large_batch():
    x, centres = np.random.default_rng(1).random((20_500, 4)), np.random.default_rng(2).random((200, 4))
    batch = pd.DataFrame(x, columns=list("abcd"))
    # stands in for a table of one batch, so that the labelling runs in this process
    table = SimpleNamespace(schema=SimpleNamespace(simpleString=lambda: "struct<a:double>"), mapInPandas=lambda run, _: next(run([batch])))
    model = Centroids(list("abcd"), dict(enumerate(centres.tolist())))
    peak, found = peak_megabytes(lambda: model._assign_batches(table, "cluster", "distance"))
    assert peak < 40
    squares = ((x[::50, None] - centres) ** 2).sum(2)
    np.testing.assert_array_equal(found["cluster"][::50], squares.argmin(1))
    np.testing.assert_allclose(found["distance"][::50], squares.min(1))


def test_an_epoch_of_a_map_over_many_rows():
    x = np.random.default_rng(3).random((20_500, 4))
    units = x[:100].copy()
    peak, (weights, mass, _) = peak_megabytes(lambda: _local_epochs(x, units, np.ones((100, 100)) - np.eye(100), [0.01], 0.0))
    assert peak < 20
    won = ((x[:, None] - units) ** 2).sum(2).argmin(1)
    np.testing.assert_array_equal(mass, np.bincount(won, minlength=100))
    np.testing.assert_allclose(weights, [x[won == unit].mean(0) for unit in range(100)])


def test_winning_units_are_exact_at_ties_and_far_from_zero():
    x = np.random.default_rng(4).integers(0, 4, (3_000, 3)) + 1e6
    units = np.r_[x[:60], x[:20]] + 0.5
    np.testing.assert_array_equal(_winners(x, units), ((x[:, None] - units) ** 2).sum(2).argmin(1))
