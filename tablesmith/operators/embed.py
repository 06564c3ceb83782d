"""Two-dimensional t-SNE embedding through a bounded set of landmarks.

Exact t-SNE is quadratic in the number of rows, so it runs on at most ``landmarks`` rows drawn in
seeded hash order (a bounded top-k pick); their 2-D layout is computed with the standard
gradient scheme of van der Maaten and Hinton (2008) on the Spark driver, which holds only those
landmarks. Every row is then placed on executors, inside Arrow batches, at the average of the
landmark positions weighted by its own Gaussian affinities to the landmarks, with the bandwidth
calibrated to the same perplexity. The result is an approximation of whole-table t-SNE.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _calibrated_affinities(d2: np.ndarray, perplexity: float, iters: int = 60) -> np.ndarray:
    """Row-wise Gaussian affinities over squared distances ``d2`` (rows x candidates) whose
    entropy matches ``log(perplexity)``; found by bisection on the precision."""
    target = np.log(perplexity)
    n = d2.shape[0]
    lo = np.full(n, 0.0)
    hi = np.full(n, np.inf)
    beta = np.ones(n)
    shifted = d2 - np.nanmin(np.where(np.isfinite(d2), d2, np.nan), axis=1, keepdims=True)
    shifted = np.where(np.isfinite(shifted), shifted, np.inf)
    for _ in range(iters):
        w = np.exp(-shifted * beta[:, None])
        s = w.sum(axis=1)
        s = np.where(s > 0, s, 1e-300)
        p = w / s[:, None]
        h = np.log(s) + beta * (p * np.where(np.isfinite(shifted), shifted, 0.0)).sum(axis=1)
        too_flat = h > target
        lo = np.where(too_flat, beta, lo)
        hi = np.where(too_flat, hi, beta)
        beta = np.where(np.isfinite(hi), (lo + hi) / 2.0, beta * 2.0)
    w = np.exp(-shifted * beta[:, None])
    return w / np.maximum(w.sum(axis=1, keepdims=True), 1e-300)


def exact_tsne(x: np.ndarray, perplexity: float = 50.0, iterations: int = 750, seed: int = 42) -> np.ndarray:
    """Exact t-SNE of a small matrix: symmetric affinities, early exaggeration 12 for the first
    250 iterations, momentum 0.5 then 0.8, learning rate 200 with adaptive gains."""
    n = x.shape[0]
    if n == 1:
        return np.zeros((1, 2))
    perplexity = min(perplexity, max(1.0, (n - 1) / 3.0))
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(d2, np.inf)
    p = _calibrated_affinities(d2, perplexity)
    p = (p + p.T) / (2.0 * n)
    p = np.maximum(p, 1e-12)
    rng = np.random.default_rng(seed)
    y = rng.normal(0.0, 1e-4, size=(n, 2))
    velocity = np.zeros_like(y)
    gains = np.ones_like(y)
    for it in range(iterations):
        exaggeration = 12.0 if it < 250 else 1.0
        momentum = 0.5 if it < 250 else 0.8
        diff = y[:, None, :] - y[None, :, :]
        num = 1.0 / (1.0 + (diff ** 2).sum(axis=2))
        np.fill_diagonal(num, 0.0)
        q = np.maximum(num / num.sum(), 1e-12)
        coeff = (exaggeration * p - q) * num
        grad = 4.0 * (coeff[:, :, None] * diff).sum(axis=1)
        same = np.sign(grad) == np.sign(velocity)
        gains = np.where(same, gains * 0.8, gains + 0.2).clip(min=0.01)
        velocity = momentum * velocity - 200.0 * gains * grad
        y = y + velocity
        y = y - y.mean(axis=0)
    return y


@dataclass
class LandmarkEmbedding:
    """Landmark features and their 2-D positions; places any row by its affinities."""

    features: list[str]
    landmarks: list[list[float]]
    positions: list[list[float]]
    perplexity: float

    def place(self, df: DataFrame, keep: Sequence[str], x: str = "tsne_x", y: str = "tsne_y") -> DataFrame:
        """Rows with complete features, with ``keep`` columns and their 2-D coordinates."""
        feats = list(self.features)
        marks = np.asarray(self.landmarks, dtype=float)
        pos = np.asarray(self.positions, dtype=float)
        perp = min(self.perplexity, max(1.0, (len(marks) - 1) / 3.0))
        keep = list(keep)
        data = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in feats]).dropna(subset=feats)
        fields = [f for f in data.schema.fields if f.name in keep]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + f", `{x}` double, `{y}` double"

        def run(batches):
            for pdf in batches:
                if pdf.empty:
                    continue
                v = pdf[feats].to_numpy(dtype=float)
                d2 = ((v[:, None, :] - marks[None, :, :]) ** 2).sum(axis=2)
                w = _calibrated_affinities(d2, perp)
                xy = w @ pos
                out = pdf[keep].copy()
                out[x] = xy[:, 0]
                out[y] = xy[:, 1]
                yield out

        return data.mapInPandas(run, schema)


def tsne_embed(
    df: DataFrame,
    features: Sequence[str],
    id_col: str,
    perplexity: float = 50.0,
    landmarks: int = 400,
    iterations: int = 750,
    seed: int = 42,
) -> LandmarkEmbedding:
    """Fit the landmark embedding on complete rows (all of them when there are few enough)."""
    feats = list(features)
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = (
        df.select(id_col, *[F.col(c).cast("double").alias(c) for c in feats])
        .dropna()
        .orderBy(key, F.col(id_col))
        .limit(landmarks)
        .collect()
    )
    if not rows:
        raise ValueError("no complete rows to embed")
    marks = np.array([[r[c] for c in feats] for r in rows], dtype=float)
    pos = exact_tsne(marks, perplexity, iterations, seed)
    return LandmarkEmbedding(feats, marks.tolist(), pos.tolist(), perplexity)

