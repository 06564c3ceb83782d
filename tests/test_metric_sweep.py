"""Distances that count coordinates, and centroids of the stars under every metric."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.operators.vectors import METRICS, array_distance, distance
from tablesmith.plans import stars
from tablesmith.sources.tables import STAR_FEATURES


@pytest.mark.parametrize(
    ("metric", "expected"), [("hamming", [3.0, 0.0]), ("jaccard", [1.0, 0.0]), ("dice", [0.5, 0.0])]
)
def test_counting_distances(spark, metric, expected):
    pairs = [([1.0, 0.0, 2.0, 0.0], [3.0, 4.0, 0.0, 0.0]), ([0.0] * 4, [0.0] * 4)]
    df = spark.createDataFrame(pairs, "u array<double>, v array<double>")
    u, v = ([F.col(c)[k] for k in range(4)] for c in "uv")
    found = df.select(distance(u, v, metric).alias("a"), array_distance(F.col("u"), F.col("v"), metric).alias("b")).collect()
    assert [r["a"] for r in found] == [r["b"] for r in found] == pytest.approx(expected)


def test_sweep_equals_plain_lloyd(spark, sf_small):
    found = stars.kmeans_metric_sweep(spark, sf_small).toPandas().set_index(["metric", "cluster"]).sort_index()
    table = stars.scaled_measurements(spark, sf_small).toPandas()
    x = table[STAR_FEATURES].to_numpy()
    start = table.groupby("star_type")[STAR_FEATURES].mean().to_numpy()
    assert len(found) == len(METRICS) * len(start)
    for metric, power in (("euclidean", 2), ("manhattan", 1), ("minkowski", 3)):
        centres = start
        while True:
            near = (np.abs(x[:, None] - centres) ** power).sum(2).argmin(1)
            moved = np.array([x[near == k].mean(0) if (near == k).any() else c for k, c in enumerate(centres)])
            far = np.linalg.norm(moved - centres, axis=1).max()
            centres = moved
            if far <= 0.01:
                break
        assert np.allclose(found.loc[metric][STAR_FEATURES], centres)
        near = (np.abs(x[:, None] - centres) ** power).sum(2).argmin(1)
        assert found.loc[metric]["size"].tolist() == np.bincount(near, minlength=len(centres)).tolist()


def test_sweep_of_odd_rows_places_every_star(spark, odd_dir):
    found = stars.kmeans_metric_sweep(spark, odd_dir).toPandas()
    assert set(found.groupby("metric")["size"].sum()) == {stars.scaled_measurements(spark, odd_dir).count()}
    assert found[STAR_FEATURES].notna().all().all()
