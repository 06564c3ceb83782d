"""Self-organising maps: the batch training rule, winners, hit counts, U-matrix and planes.

Units sit on a ``width x height`` grid with ``unit = y*width + x``. Training is the batch SOM
(Kohonen, 2013): each epoch finds every row's winning unit, sums rows and counts per winning unit,
and sets each unit to the neighbourhood-weighted mean ``sum_i h(j,i) S_i / sum_i h(j,i) N_i`` with
a Gaussian neighbourhood of radius ``radius * decay**epoch``. Epochs run inside Arrow batches on
bounded partitions and are merged at synchronisation points, so a thousand epochs cost a handful of
Spark jobs; only the codebook lives on the Spark driver. Scoring (winners, hits) uses a column
expression with the codebook as literals.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.vectors import array_distance, nearest
from tablesmith.session import cut_lineage


@dataclass
class SomModel:
    """Grid size, feature names and one weight vector per unit (index = unit)."""

    width: int
    height: int
    features: list[str]
    weights: list[list[float]]
    epochs: int = 0
    radii: list[float] = field(default_factory=list)

    def position(self, unit: int) -> tuple[int, int]:
        return unit % self.width, unit // self.width

    def assign(self, df: DataFrame, unit: str = "unit", distance: str | None = None) -> DataFrame:
        """Winning unit (least Euclidean distance, ties to the lower unit), its x and y."""
        point = [F.col(c).cast("double") for c in self.features]
        best = nearest(point, list(enumerate(self.weights)), "sq_euclidean")
        out = df.withColumn("_best", best).withColumn(unit, F.col("_best.id"))
        out = out.withColumn("x", (F.col(unit) % F.lit(self.width)).cast("int")).withColumn(
            "y", (F.col(unit) / F.lit(self.width)).cast("int")
        )
        if distance:
            out = out.withColumn(distance, F.sqrt(F.col("_best.distance")))
        return out.drop("_best")

    def codebook(self, spark: SparkSession) -> DataFrame:
        rows = [(u, *self.position(u), [float(v) for v in w]) for u, w in enumerate(self.weights)]
        return spark.createDataFrame(rows, "unit int, x int, y int, weights array<double>")

    def hits(self, df: DataFrame) -> DataFrame:
        """Rows won per unit, zero included, busiest first (ties by unit)."""
        spark = df.sparkSession
        counted = self.assign(df.select(*self.features).dropna()).groupBy("unit").agg(
            F.count(F.lit(1)).alias("hits")
        )
        units = self.codebook(spark).select("unit", "x", "y")
        return (
            units.join(F.broadcast(counted), "unit", "left")
            .select("unit", "x", "y", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"))
            .orderBy(F.col("hits").desc(), F.col("unit"))
        )

    def umatrix(self, spark: SparkSession) -> DataFrame:
        """Mean Euclidean distance from each unit to the in-bounds units of its 3 x 3 block,
        itself included (adding 0 and one to the divisor)."""
        book = self.codebook(spark)
        offsets = F.explode(
            F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
        )
        around = book.select("unit", "x", "y", "weights", offsets.alias("o")).select(
            "unit", "x", "y", "weights",
            (F.col("x") + F.col("o.dx")).alias("nx"), (F.col("y") + F.col("o.dy")).alias("ny"),
        )
        other = book.select(F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("weights").alias("nw"))
        joined = around.join(other, ["nx", "ny"])
        return joined.groupBy("unit", "x", "y").agg(
            F.avg(array_distance(F.col("weights"), F.col("nw"), "euclidean")).alias("mean_distance")
        ).orderBy("unit")

    def component_planes(self, spark: SparkSession) -> DataFrame:
        """``(feature, unit, x, y, weight)``: one plane per feature."""
        names = F.array(*[F.lit(f) for f in self.features])
        return self.codebook(spark).select(
            "unit", "x", "y", F.posexplode("weights").alias("i", "weight")
        ).select(
            F.element_at(names, F.col("i") + 1).alias("feature"), "unit", "x", "y", "weight"
        )

    def to_json(self) -> str:
        return json.dumps({"width": self.width, "height": self.height, "features": self.features,
                           "weights": self.weights, "epochs": self.epochs})

    def save(self, spark: SparkSession, path: str) -> None:
        self.codebook(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path}/codebook")
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("errorifexists").parquet(
            f"{path}/model"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SomModel:
        d = json.loads(spark.read.parquet(f"{path}/model").first()["model"])
        return cls(d["width"], d["height"], d["features"], d["weights"], d["epochs"])


def seeded_codebook(df: DataFrame, features: Sequence[str], id_col: str, units: int, seed: int) -> list[list[float]]:
    """Initial weights: the rows first in seeded hash order (a bounded top-``units`` pick)."""
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = df.select(id_col, *features).dropna().orderBy(key, F.col(id_col)).limit(units).collect()
    if not rows:
        raise ValueError("no complete rows to start the map from")
    return [[float(rows[u % len(rows)][c]) for c in features] for u in range(units)]


def _winners(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest unit of each row, found for as many rows at a time as fit the processor's cache.

    Products rank the units; where rounding could decide between two of them, their distances do.
    """
    middle = weights.mean(axis=0)
    own = weights - middle
    lengths = (own * own).sum(axis=1)
    ranking = np.vstack([-2.0 * own.T, lengths])
    win = np.empty(len(x), np.int64)
    for start in range(0, len(x), 500):
        part = x[start : start + 500]
        moved = np.c_[part - middle, np.ones(len(part))]
        score = moved @ ranking  # the squared distance less the row's own length
        best = score.argmin(axis=1)
        slack = 1e-12 * (np.einsum("ij,ij->i", moved, moved) + lengths.max())
        close = np.count_nonzero(score <= (score[np.arange(len(part)), best] + slack)[:, None], axis=1) != 1
        if close.any():
            best[close] = ((part[close, None, :] - weights) ** 2).sum(axis=2).argmin(axis=1)
        win[start : start + 500] = best
    return win


def _local_epochs(x: np.ndarray, weights: np.ndarray, grid_d2: np.ndarray, sigmas: list[float], tol: float):
    """Run batch SOM epochs over the rows ``x``; returns weights, per-unit neighbourhood mass of
    the last epoch and the last movement."""
    units = weights.shape[0]
    mass = np.zeros(units)
    move = 0.0
    for sigma in sigmas:
        win = _winners(x, weights)
        counts = np.bincount(win, minlength=units).astype(float)
        sums = np.stack([np.bincount(win, values, units) for values in x.T], axis=1)
        h = np.exp(-grid_d2 / (2.0 * sigma * sigma)) if sigma > 0 else np.eye(units)
        mass = h @ counts
        num = h @ sums
        new = np.where(mass[:, None] > 0, num / np.where(mass[:, None] > 0, mass[:, None], 1.0), weights)
        move = float(np.max(np.abs(new - weights)))
        weights = new
        if sigma < 1.0 and move <= tol:
            break
    return weights, mass, move


def fit_batch_som(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    width: int = 10,
    height: int = 10,
    *,
    epochs: int = 1000,
    radius: float | None = None,
    decay: float = 0.99,
    tol: float = 1e-4,
    seed: int = 42,
    initial: list[list[float]] | None = None,
    sync_every: int = 100,
    rows_per_partition: int = 200_000,
) -> SomModel:
    """Batch SOM over complete rows; stops after ``epochs`` or once, with the radius below 1,
    no weight moves more than ``tol``. ``radius`` defaults to ``max(width, height) // 2``.

    Rows are spread over partitions of at most ``rows_per_partition``; every synchronisation is
    one Spark job in which each partition runs ``sync_every`` batch epochs from the shared
    codebook inside an Arrow batch, and the Spark driver merges the partitions' codebooks per
    unit, weighted by their neighbourhood mass. On one partition this is exactly the batch SOM.
    """
    features = list(features)
    units = width * height
    radius = float(radius if radius is not None else max(width, height) // 2)
    clean = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in features]).dropna()
    n = clean.count()
    if n == 0:
        raise ValueError("no complete rows to train the map on")
    parts = -(-n // rows_per_partition)
    data = cut_lineage(clean.repartition(parts, id_col))
    weights = np.asarray(initial if initial is not None else seeded_codebook(data, features, id_col, units, seed), dtype=float)
    grid = np.array([(u % width, u // width) for u in range(units)], dtype=float)
    grid_d2 = ((grid[:, None, :] - grid[None, :, :]) ** 2).sum(axis=2)
    done = 0
    radii: list[float] = []
    while done < epochs:
        local = min(sync_every, epochs - done)
        sigmas = [radius * decay ** (done + e) for e in range(local)]
        start = weights.copy()

        def run(batches, start=start, sigmas=sigmas):
            frames = [b for b in batches if not b.empty]
            if not frames:
                return
            x = np.concatenate([f[features].to_numpy(dtype=float) for f in frames])
            w, mass, move = _local_epochs(x, start.copy(), grid_d2, sigmas, tol)
            yield pd.DataFrame({"w": [w.ravel().tolist()], "mass": [mass.tolist()], "move": [move]})

        rows = data.select(*features).mapInPandas(run, "w array<double>, mass array<double>, move double").collect()
        total = np.zeros(units)
        acc = np.zeros_like(weights)
        for r in rows:
            m = np.asarray(r["mass"])
            total += m
            acc += m[:, None] * np.asarray(r["w"]).reshape(weights.shape)
        new = np.where(total[:, None] > 0, acc / np.where(total[:, None] > 0, total[:, None], 1.0), weights)
        move = float(np.max(np.abs(new - weights)))
        weights = new
        radii += sigmas
        done += local
        if sigmas[-1] < 1.0 and (move <= tol or all(r["move"] <= tol for r in rows)):
            break
    return SomModel(width, height, features, weights.tolist(), done, radii)
