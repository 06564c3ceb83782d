"""Exact-size splits and folds: ordered, seeded random, validation hold-out and k-fold.

Sizes are exact (``floor(train*n)`` and friends), unlike ``DataFrame.randomSplit``. Order comes
from distributed row positions along a unique key. Random order is ``md5('<seed>:<id>')`` with the
id as tie-break, so the split depends only on the seed and the id - not on partitioning, arrival
order or time - and can be reproduced by any SQL engine with ``md5``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.ranks import with_position


def hash_order_key(id_col: str, seed: int) -> Column:
    """The seeded pseudo-random sort key ``md5('<seed>:<id>')``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")))


def _positions(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    return with_position(df, order, "_pos")


def ordered_split(
    df: DataFrame, order_cols: Sequence[str], train: float = 0.8, name: str = "split",
    labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """First ``floor(train*n)`` rows along ``order_cols`` (unique) get ``labels[0]``, the rest ``labels[1]``."""
    if not 0.0 <= train <= 1.0:
        raise ValueError("train share must lie in [0, 1]")
    n = df.count()
    cut = math.floor(train * n)
    pos = _positions(df, [(c, True) for c in order_cols])
    return pos.withColumn(
        name, F.when(F.col("_pos") < cut, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    ).drop("_pos")


def random_split(
    df: DataFrame, id_col: str, train: float = 0.8, seed: int = 42, name: str = "split",
    labels: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Exactly ``floor(train*n)`` rows get ``labels[0]``, chosen by the seeded hash order of ``id_col``."""
    if not 0.0 <= train <= 1.0:
        raise ValueError("train share must lie in [0, 1]")
    keyed = df.withColumn("_hk", hash_order_key(id_col, seed))
    n = df.count()
    cut = math.floor(train * n)
    pos = _positions(keyed, [("_hk", True), (id_col, True)])
    return pos.withColumn(
        name, F.when(F.col("_pos") < cut, F.lit(labels[0])).otherwise(F.lit(labels[1]))
    ).drop("_pos", "_hk")


def validation_split(df: DataFrame, id_col: str, fraction: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Hold out a seeded fraction: ``floor(n*(1-fraction))`` rows stay ``train``, the rest ``validation``.

    ``fraction`` must lie in [0, 0.5]; 0 gives no validation rows.
    """
    if not 0.0 <= fraction <= 0.5:
        raise ValueError("validation fraction must lie in [0, 0.5]")
    keyed = df.withColumn("_hk", hash_order_key(id_col, seed))
    n = df.count()
    cut = math.floor(n * (1.0 - fraction))
    pos = _positions(keyed, [("_hk", True), (id_col, True)])
    return pos.withColumn(
        name, F.when(F.col("_pos") < cut, F.lit("train")).otherwise(F.lit("validation"))
    ).drop("_pos", "_hk")


def kfold(df: DataFrame, id_col: str, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Folds ``0..k-1`` of exactly ``floor(n/k)`` rows each in seeded hash order; leftovers get -1."""
    if k < 2:
        raise ValueError("k must be at least 2")
    keyed = df.withColumn("_hk", hash_order_key(id_col, seed))
    n = df.count()
    size = n // k
    pos = _positions(keyed, [("_hk", True), (id_col, True)])
    fold = F.lit(-1) if size == 0 else F.when(
        F.col("_pos") < size * k, (F.col("_pos") / F.lit(size)).cast("int")
    ).otherwise(F.lit(-1))
    return pos.withColumn(name, fold.cast("int")).drop("_pos", "_hk")


def position_folds(df: DataFrame, order_cols: Sequence[str], k: int = 5, name: str = "fold") -> DataFrame:
    """Fold = 0-based position along ``order_cols`` modulo ``k`` (every row in some fold)."""
    pos = _positions(df, [(c, True) for c in order_cols])
    return pos.withColumn(name, (F.col("_pos") % k).cast("int")).drop("_pos")


def contiguous_folds(df: DataFrame, order_cols: Sequence[str], k: int = 5, name: str = "fold",
                     position: str | None = None) -> DataFrame:
    """``k`` contiguous folds along ``order_cols``; the first ``n mod k`` folds get one extra row."""
    n = df.count()
    base, extra = divmod(n, k)
    pos = _positions(df, [(c, True) for c in order_cols])
    big = (base + 1) * extra
    p = F.col("_pos")
    fold = F.when(p < big, (p / F.lit(base + 1)).cast("int")).otherwise(
        (F.lit(extra) + ((p - F.lit(big)) / F.lit(max(base, 1))).cast("int"))
    )
    out = pos.withColumn(name, fold.cast("int"))
    if position:
        return out.withColumnRenamed("_pos", position)
    return out.drop("_pos")
