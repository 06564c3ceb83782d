"""Centroid clustering, cluster agreement and principal components.

Lloyd's k-means keeps only the k centroids on the Spark driver. Each iteration is one scan: the
nearest centroid is a column expression with the centroids as literals, and the new centroids are
a grouped mean over k keys, combined map-side, so a cluster holding most rows costs no more than
any other. The input is checkpointed once before iterating. Seeding runs k-means++ on a bounded
sample (the first rows in seeded hash order), and an optional warm start runs Lloyd's iterations
inside each bounded partition in one Spark job and averages the partitions' centres by size; the
exact global iterations then start close to convergence, which keeps the number of jobs small.

Principal components come from one aggregate of the covariance matrix; its eigenvectors are
computed on the driver (a d x d problem) and projection is column arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.vectors import nearest
from tablesmith.session import cut_lineage


EXPRESSION_CENTRES = 32


@dataclass
class Centroids:
    """1-based cluster id -> centre, with the metric used to assign rows."""

    features: list[str]
    centres: dict[int, list[float]]
    metric: str = "sq_euclidean"
    p: float | None = None
    iterations: int = 0
    sizes: dict[int, int] = field(default_factory=dict)

    def nearest_expr(self) -> Column:
        return nearest([F.col(c).cast("double") for c in self.features], sorted(self.centres.items()), self.metric, self.p)

    def assign(self, df: DataFrame, cluster: str = "cluster", distance: str | None = None) -> DataFrame:
        """Add the 1-based id of the nearest centre (ties to the lower id) and optionally its distance.

        Up to ``EXPRESSION_CENTRES`` centres become literals in one column expression; more are
        compared inside Arrow batches with NumPy, which avoids compiling a huge expression.
        """
        if len(self.centres) > EXPRESSION_CENTRES:
            return self._assign_batches(df, cluster, distance)
        best = self.nearest_expr()
        out = df.withColumn("_best", best).withColumn(cluster, F.col("_best.id"))
        if distance:
            out = out.withColumn(distance, F.col("_best.distance"))
        return out.drop("_best")

    def _assign_batches(self, df: DataFrame, cluster: str, distance: str | None) -> DataFrame:
        keys = sorted(self.centres)
        centres = np.array([self.centres[c] for c in keys], dtype=float)
        ids = np.array(keys)
        feats, metric, p = list(self.features), self.metric, self.p
        schema = df.schema.simpleString()[len("struct<"):-1]
        schema = f"{schema}, `{cluster}` int" + (f", `{distance}` double" if distance else "")

        def run(batches):
            for pdf in batches:
                best, least = _nearest_with_distance(pdf[feats].to_numpy(dtype=float), centres, metric, p)
                out = pdf.copy()
                out[cluster] = ids[best].astype("int32")
                if distance:
                    out[distance] = least
                yield out

        return df.mapInPandas(run, schema)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(cid, int(self.sizes.get(cid, 0)), *[float(v) for v in vec]) for cid, vec in sorted(self.centres.items())]
        schema = "cluster int, size bigint, " + ", ".join(f"`{c}` double" for c in self.features)
        return spark.createDataFrame(rows, schema)


def class_means(df: DataFrame, features: Sequence[str], label: str) -> Centroids:
    """Centroids that are the per-class mean vectors, cluster id = class value."""
    rows = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in features]
    ).collect()
    centres = {int(r[label]): [float(r[c]) for c in features] for r in rows if r[label] is not None}
    sizes = {int(r[label]): int(r["_n"]) for r in rows if r[label] is not None}
    return Centroids(list(features), centres, sizes=sizes)


def _uniform(id_col: str, seed: int, salt: int) -> Column:
    """A seeded pseudo-random number in (0, 1] from the row id."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(id_col))
    return (F.pmod(h, F.lit(1 << 30)).cast("double") + F.lit(1.0)) / F.lit(float(1 << 30))


def _sample(data: DataFrame, features: list[str], id_col: str, seed: int, rows: int) -> np.ndarray:
    picked = data.orderBy(_uniform(id_col, seed, 0), F.col(id_col)).limit(rows).select(*features).collect()
    return np.array([[float(r[c]) for c in features] for r in picked], dtype=float)


def _np_distance(x: np.ndarray, c: np.ndarray, metric: str, p: float | None) -> np.ndarray:
    """Distances rows x centres, matching :func:`tablesmith.operators.vectors.distance`."""
    d = x[:, None, :] - c[None, :, :]
    if metric == "sq_euclidean":
        return (d * d).sum(axis=2)
    if metric == "euclidean":
        return np.sqrt((d * d).sum(axis=2))
    if metric == "manhattan":
        return np.abs(d).sum(axis=2)
    if metric == "chebyshev":
        return np.abs(d).max(axis=2)
    if metric == "minkowski":
        return (np.abs(d) ** p).sum(axis=2) ** (1.0 / p)
    if metric == "canberra":
        den = np.abs(x)[:, None, :] + np.abs(c)[None, :, :]
        return np.where(den == 0, 0.0, np.abs(d) / np.where(den == 0, 1.0, den)).sum(axis=2)
    if metric == "braycurtis":
        den = np.abs(x[:, None, :] + c[None, :, :]).sum(axis=2)
        return np.abs(d).sum(axis=2) / np.where(den == 0, np.nan, den)
    if metric == "cosine":
        nx = np.linalg.norm(x, axis=1)[:, None]
        nc = np.linalg.norm(c, axis=1)[None, :]
        return 1.0 - (x @ c.T) / np.where((nx == 0) | (nc == 0), np.nan, nx * nc)
    raise ValueError(f"unknown metric {metric!r}")


def _nearest_with_distance(x: np.ndarray, c: np.ndarray, metric: str, p: float | None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row and its distance; only some rows' distances are held at a time."""
    win, least = np.zeros(len(x), np.int64), np.zeros(len(x))
    for start in range(0, len(x), 1_000):
        distance = np.nan_to_num(_np_distance(x[start : start + 1_000], c, metric, p), nan=np.inf)
        win[start : start + 1_000] = np.argmin(distance, axis=1)
        least[start : start + 1_000] = distance.min(axis=1)
    return win, least


def _nearest_np(x: np.ndarray, c: np.ndarray, metric: str, p: float | None) -> np.ndarray:
    return _nearest_with_distance(x, c, metric, p)[0]


def _seed_centres(sample: np.ndarray, k: int, seed: int, metric: str, p: float | None) -> list[list[float]]:
    """k-means++ on a sample: each next centre drawn with probability proportional to D^2."""
    rng = np.random.default_rng(seed)
    centres = [sample[rng.integers(len(sample))]]
    for _ in range(1, k):
        dist = np.nan_to_num(_np_distance(sample, np.array(centres), metric, p), nan=np.inf).min(axis=1)
        weight = dist if metric == "sq_euclidean" else dist * dist
        weight = np.where(np.isfinite(weight), weight, 0.0)
        if weight.sum() <= 0:
            break
        centres.append(sample[rng.choice(len(sample), p=weight / weight.sum())])
    return [list(map(float, c)) for c in centres]


def _lloyd_np(x: np.ndarray, centres: np.ndarray, metric: str, p: float | None, tol: float, iters: int):
    for _ in range(iters):
        win = _nearest_np(x, centres, metric, p)
        new = centres.copy()
        for j in range(len(centres)):
            members = x[win == j]
            if len(members):
                new[j] = members.mean(axis=0)
        move = float(np.max(np.abs(new - centres)))
        centres = new
        if move <= tol:
            break
    win = _nearest_np(x, centres, metric, p)
    return centres, np.bincount(win, minlength=len(centres))


def _warm_start(data: DataFrame, features: list[str], centres: dict[int, list[float]], metric: str,
                p: float | None, tol: float, iters: int) -> dict[int, list[float]]:
    keys = sorted(centres)
    start = np.array([centres[c] for c in keys], dtype=float)

    def run(batches):
        frames = [b for b in batches if not b.empty]
        if not frames:
            return
        x = np.concatenate([f[features].to_numpy(dtype=float) for f in frames])
        c, sizes = _lloyd_np(x, start.copy(), metric, p, tol, iters)
        yield pd.DataFrame({"c": [c.ravel().tolist()], "sizes": [sizes.astype(float).tolist()]})

    rows = data.select(*features).mapInPandas(run, "c array<double>, sizes array<double>").collect()
    total = np.zeros(len(keys))
    acc = np.zeros_like(start)
    for r in rows:
        s = np.asarray(r["sizes"])
        total += s
        acc += s[:, None] * np.asarray(r["c"]).reshape(start.shape)
    merged = np.where(total[:, None] > 0, acc / np.where(total[:, None] > 0, total[:, None], 1.0), start)
    return {c: list(map(float, merged[i])) for i, c in enumerate(keys)}


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    k: int,
    *,
    tol: float = 0.01,
    metric: str = "sq_euclidean",
    p: float | None = None,
    seed: int = 42,
    max_iter: int = 100,
    settle: bool = False,
    initial: dict[int, list[float]] | None = None,
    init: str = "k-means++",
    warm_start: bool = True,
    sample_rows: int = 20_000,
    rows_per_partition: int = 200_000,
    local_iter: int = 100,
) -> Centroids:
    """Lloyd's algorithm: assign by ``metric``, update by the mean, stop when no centre moves
    more than ``tol`` (largest coordinate change) or after ``max_iter`` iterations.

    ``settle`` keeps iterating past ``tol`` until the centres stop moving at all (still bounded by
    ``max_iter``), so every centre is exactly the mean of its members. An emptied cluster is
    re-seeded with the row farthest from its centre. Rows with a NULL feature are left out.
    ``init`` is ``k-means++`` on a sample of at most ``sample_rows`` rows or ``sample`` (the first
    ``k`` rows in seeded hash order). ``warm_start`` first runs Lloyd's iterations within each
    partition (at most ``rows_per_partition`` rows) and averages the centres by size.
    """
    features = list(features)
    clean = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in features]).dropna()
    n = clean.count()
    if n == 0:
        raise ValueError("no complete rows to cluster")
    parts = -(-n // rows_per_partition)
    data = cut_lineage(clean.repartition(parts, id_col))
    if initial:
        centres = dict(initial)
    else:
        sample = _sample(data, features, id_col, seed, max(sample_rows, k))
        if init == "sample":
            picked = [list(map(float, r)) for r in sample[:k]]
        else:
            picked = _seed_centres(sample, k, seed, metric, p)
        centres = {i + 1: c for i, c in enumerate(picked)}
        if warm_start:
            centres = _warm_start(data, features, centres, metric, p, tol, local_iter)
    sizes: dict[int, int] = {}
    it = 0
    while it < max_iter:
        it += 1
        model = Centroids(features, centres, metric, p)
        stats = model.assign(data, "_cluster").groupBy("_cluster").agg(
            F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in features]
        ).collect()
        new = {int(r["_cluster"]): [float(r[c]) for c in features] for r in stats}
        sizes = {int(r["_cluster"]): int(r["_n"]) for r in stats}
        empty = [cid for cid in centres if cid not in new]
        for cid in empty:
            far = model.assign(data, "_cluster", "_d").select(
                F.max_by(F.struct(*features), F.struct("_d", F.col(id_col))).alias("_c")
            ).first()["_c"]
            new[cid] = [float(far[c]) for c in features]
        move = max(
            max(abs(a - b) for a, b in zip(new[cid], centres[cid])) for cid in centres
        )
        centres = new
        if empty:
            continue
        if move == 0.0 or (not settle and move <= tol):
            break
    return Centroids(features, centres, metric, p, it, sizes)


def cluster_agreement(df: DataFrame, cluster: str, label: str) -> DataFrame:
    """Per cluster: size, rows whose label equals the cluster id, the rest, majority label
    (ties to the lower label) and purity = majority count / size."""
    counts = df.groupBy(cluster, label).agg(F.count(F.lit(1)).alias("_k"))
    per = counts.groupBy(cluster).agg(
        F.sum("_k").alias("size"),
        F.sum(F.when(F.col(label) == F.col(cluster), F.col("_k")).otherwise(F.lit(0))).alias("success"),
        F.min(F.struct((-F.col("_k")).alias("neg"), F.col(label).alias("lab"))).alias("_best"),
    )
    return per.select(
        F.col(cluster).cast("int").alias("cluster"),
        F.col("size").cast("long"),
        F.col("success").cast("long"),
        (F.col("size") - F.col("success")).cast("long").alias("failed"),
        F.col("_best.lab").cast("int").alias("majority_class"),
        (-F.col("_best.neg") / F.col("size")).cast("double").alias("purity"),
    )


@dataclass
class Components:
    """Means, unit eigenvectors (rows, by decreasing eigenvalue) and eigenvalues."""

    features: list[str]
    means: list[float]
    vectors: list[list[float]]
    eigenvalues: list[float]

    def project(self, df: DataFrame, k: int | None = None, prefix: str = "pc") -> DataFrame:
        k = k or len(self.vectors)
        centred = [F.col(c).cast("double") - F.lit(m) for c, m in zip(self.features, self.means)]
        cols = {}
        for i, vec in enumerate(self.vectors[:k]):
            expr = F.lit(0.0)
            for x, w in zip(centred, vec):
                expr = expr + x * F.lit(float(w))
            cols[f"{prefix}{i + 1}"] = expr
        return df.withColumns(cols)

    def variance_table(self, spark: SparkSession) -> DataFrame:
        total = sum(self.eigenvalues)
        rows, running = [], 0.0
        for i, ev in enumerate(self.eigenvalues):
            share = ev / total if total else None
            running += share or 0.0
            rows.append((i + 1, float(ev), share, 100.0 * running if total else None))
        return spark.createDataFrame(rows, "component int, eigenvalue double, share double, cumulative_pct double")


def principal_components(df: DataFrame, features: Sequence[str]) -> Components:
    """Eigen-decomposition of the sample covariance of complete rows (centred, not scaled).

    Each axis has unit length and its largest-magnitude entry positive.
    """
    features = list(features)
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in features]).dropna()
    means_row = clean.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in features]).first()
    n = int(means_row["_n"])
    if n < 2:
        raise ValueError("principal components need at least two complete rows")
    means = [float(means_row[c]) for c in features]
    centred = {c: F.col(c) - F.lit(m) for c, m in zip(features, means)}
    exprs = [
        F.sum(centred[a] * centred[b]).alias(f"{i}_{j}")
        for i, a in enumerate(features)
        for j, b in enumerate(features)
        if j >= i
    ]
    row = clean.agg(*exprs).first()
    d = len(features)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"{i}_{j}"] / (n - 1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    axes = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append([float(x) for x in v])
    return Components(features, means, axes, [float(max(values[i], 0.0)) for i in order])

