"""Splits, metrics, linear fits, networks, SVMs, distances, clustering, projection, maps and trees
on small tables built here, against brute force or the methods' defining properties."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesmith.operators.cluster import kmeans, principal_components
from tablesmith.operators.learning import learning_curve
from tablesmith.operators.som import SomModel
from tablesmith.operators.splits import contiguous_folds, kfold, random_split
from tablesmith.operators.vectors import distance


def test_random_split_and_kfold_sizes(spark):
    df = spark.range(103).withColumnRenamed("id", "k")
    split = {r["k"]: r["split"] for r in random_split(df, "k", 0.8, 7).collect()}
    assert sum(v == "train" for v in split.values()) == math.floor(0.8 * 103)
    again = {r["k"]: r["split"] for r in random_split(df, "k", 0.8, 7).collect()}
    assert split == again
    folds = [r["fold"] for r in kfold(df, "k", 5, 7).collect()]
    assert sorted(set(folds)) == [-1, 0, 1, 2, 3, 4]
    assert folds.count(-1) == 103 % 5 and all(folds.count(f) == 103 // 5 for f in range(5))
    cont = {r["k"]: r["fold"] for r in contiguous_folds(df, ["k"], 5).collect()}
    assert [sum(1 for v in cont.values() if v == f) for f in range(5)] == [21, 21, 21, 20, 20]
    assert cont[0] == 0 and cont[102] == 4


@pytest.mark.parametrize("metric", ["sq_euclidean", "euclidean", "manhattan", "chebyshev", "minkowski",
                                    "canberra", "braycurtis", "cosine"])
def test_distances_match_numpy(spark, metric):
    u, v = np.array([1.0, -2.0, 0.0, 3.0]), np.array([0.5, 2.0, 0.0, -1.0])
    df = spark.createDataFrame([tuple(map(float, np.r_[u, v]))], "a double, b double, c double, d double, "
                               "e double, f double, g double, h double")
    got = df.select(distance([F.col(c) for c in "abcd"], [F.col(c) for c in "efgh"], metric, 3.0).alias("d")).first()["d"]
    d = u - v
    expected = {
        "sq_euclidean": (d * d).sum(),
        "euclidean": np.sqrt((d * d).sum()),
        "manhattan": np.abs(d).sum(),
        "chebyshev": np.abs(d).max(),
        "minkowski": (np.abs(d) ** 3).sum() ** (1 / 3),
        "canberra": sum(abs(p - q) / (abs(p) + abs(q)) for p, q in zip(u, v) if abs(p) + abs(q) > 0),
        "braycurtis": np.abs(d).sum() / np.abs(u + v).sum(),
        "cosine": 1 - u @ v / (np.linalg.norm(u) * np.linalg.norm(v)),
    }[metric]
    assert got == pytest.approx(expected)


def test_kmeans_centres_are_member_means(spark):
    rng = np.random.default_rng(8)
    centres = np.array([[0, 0], [5, 5], [0, 6]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.5, size=(50, 2)) for c in centres])
    df = spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)], "id int, x double, y double")
    model = kmeans(df, ["x", "y"], "id", 3, tol=0.01, settle=True)
    assigned = model.assign(df, "cluster").toPandas()
    assert sorted(assigned.groupby("cluster").size()) == [50, 50, 50]
    for cid, centre in model.centres.items():
        members = assigned[assigned.cluster == cid][["x", "y"]].to_numpy()
        assert centre == pytest.approx(list(members.mean(axis=0)))


def test_principal_axes_are_orthonormal_and_uncorrelated(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(300, 3)) @ np.array([[2, 0, 0], [1, 1, 0], [0, 0.3, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    comps = principal_components(df, ["a", "b", "c"])
    v = np.array(comps.vectors)
    assert v @ v.T == pytest.approx(np.eye(3), abs=1e-9)
    assert all(row[np.argmax(np.abs(row))] > 0 for row in v)
    proj = comps.project(df).select("pc1", "pc2", "pc3").toPandas().to_numpy()
    assert np.corrcoef(proj.T)[0, 1] == pytest.approx(0.0, abs=1e-9)
    assert comps.eigenvalues == pytest.approx(sorted(np.linalg.eigvalsh(np.cov(x.T)), reverse=True))


def test_umatrix_counts_the_unit_itself(spark):
    weights = [[0.0], [1.0], [3.0], [0.0], [2.0], [5.0]]
    model = SomModel(3, 2, ["f"], weights)
    got = {r["unit"]: r["mean_distance"] for r in model.umatrix(spark).collect()}
    w = np.array(weights)[:, 0].reshape(2, 3)
    for unit in range(6):
        x, y = unit % 3, unit // 3
        near = [abs(w[y, x] - w[ny, nx]) for ny in range(2) for nx in range(3) if abs(nx - x) <= 1 and abs(ny - y) <= 1]
        assert got[unit] == pytest.approx(sum(near) / len(near))
