"""Hard negatives for contrastive training: near rows of another label, by exact integer inner products.

Anchors and candidates meet in blocks, so every task multiplies one tile of bounded size. Tiles are
multiplied by Strassen's recursion on 64-bit integers. A tile keeps only each anchor's best few rows, and the
best of several tiles are the best of their union, so results merge whatever the blocks are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage

#: Components are rounded down to multiples of 1/256.
SCALE = 256
ANCHORS_PER_TILE, CANDIDATES_PER_TILE = 1024, 4096
#: Side from which on a product is no longer split.
LEAF = 32
#: Squared length of a scaled vector below which 100 times any inner product fits a 64-bit integer.
LONGEST = 2.0**52
_NONE = np.iinfo(np.int64).min


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two integer matrices; through doubles where no partial sum can exceed 2^53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2.0**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of their quarters; odd sides are padded with zeros.

    Integer sums wrap round alike on the way and back, so the result is exact whenever it fits 64 bits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _product(a, b)
    if rows % 2 or inner % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    if inner % 2 or columns % 2:
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, k, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    out = np.zeros((2 * r, 2 * c), np.int64)
    top_left, top_right, low_left, low_right = out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:]
    for left, right, added, taken in (
        (a11 + a22, b11 + b22, (top_left, low_right), ()),
        (a21 + a22, b11, (low_left,), (low_right,)),
        (a11, b12 - b22, (top_right, low_right), ()),
        (a22, b21 - b11, (top_left, low_left), ()),
        (a11 + a12, b22, (top_right,), (top_left,)),
        (a21 - a11, b11 + b12, (low_right,), ()),
        (a12 - a22, b21 + b22, (top_left,), ()),
    ):
        part = strassen(left, right)
        for quarter in added:
            quarter += part
        for quarter in taken:
            quarter -= part
    return out[:rows, :columns]


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; equal scores go by column."""
    masked = np.where(allowed, scores, _NONE)
    if masked.shape[1] <= k:
        return np.nonzero(allowed)
    last = np.partition(masked, masked.shape[1] - k, axis=1)[:, [masked.shape[1] - k]]
    above, level = masked > last, (masked == last) & allowed
    missing = k - above.sum(1, keepdims=True)
    crowded = np.flatnonzero(level.sum(1) > missing[:, 0])
    level[crowded] &= np.cumsum(level[crowded], axis=1, dtype=np.int32) <= missing[crowded]
    return np.nonzero(above | level)


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _sides(group: pa.Table) -> tuple[pa.Table, pa.Table]:
    anchor = group.column("anchor")
    return group.filter(anchor), group.filter(pa.compute.invert(anchor)).sort_by("vec_id")


def _positives(k: int):
    def search(group: pa.Table) -> pa.Table:
        anchors, others = _sides(group)
        found = [(np.zeros(0, np.int64),) * 3]
        if len(anchors) and len(others):
            a, b = _matrix(anchors), _matrix(others)
            own, ids = anchors.column("vec_id").to_numpy(), others.column("vec_id").to_numpy()
            own_label, label = anchors.column("label").to_numpy(), others.column("label").to_numpy()
            for value in np.unique(own_label):
                i, j = np.flatnonzero(own_label == value), np.flatnonzero(label == value)
                if len(j):
                    scores = strassen(a[i], b[j].T)
                    row, column = best(scores, own[i][:, None] != ids[j], k)
                    found.append((own[i][row], ids[j][column], scores[row, column]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return search


def _negatives(k: int, low: int, high: int):
    def search(group: pa.Table) -> pa.Table:
        anchors, others = _sides(group)
        found = [(np.zeros(0, np.int64),) * 5]
        if len(anchors) and len(others):
            scores = strassen(_matrix(anchors), _matrix(others).T)
            own, ids = anchors.column("vec_id").to_numpy(), others.column("vec_id").to_numpy()
            differs = anchors.column("label").to_numpy()[:, None] != others.column("label").to_numpy()
            positives = anchors.column("positives").combine_chunks()
            at = positives.value_parent_indices().to_numpy()
            number = np.arange(len(at)) - np.searchsorted(at, at)
            pairs = positives.flatten()
            positive, reached = pairs.field("positive_id").to_numpy(), pairs.field("positive_score").to_numpy()
            for n in range(number.max(initial=-1) + 1):  # the n-th positive of every anchor that has one
                mine = np.flatnonzero(number == n)
                part, limit = scores[at[mine]], reached[mine][:, None]
                row, column = best(part, differs[at[mine]] & (100 * part >= low * limit) & (100 * part <= high * limit), k)
                found.append((own[at[mine]][row], positive[mine][row], reached[mine][row], ids[column], part[row, column]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return search


def _tiles(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int):
    """Every block of anchors beside every block of rows, grouped by tile. Vectors of one length meet only each other."""

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    one = anchors.withColumn("anchor", F.lit(True)).withColumn("a", block(anchor_blocks)).withColumn("b", every(row_blocks))
    two = rows.withColumn("anchor", F.lit(False)).withColumn("b", block(row_blocks)).withColumn("a", every(anchor_blocks))
    both = one.unionByName(two, allowMissingColumns=True).withColumn("width", F.size("vector"))
    # A fixed number of partitions: the tiles are small to move but long to multiply, so they must not be merged.
    tasks = min(4 * anchor_blocks * row_blocks, 50_000)
    return both.repartition(tasks, "width", "a", "b").groupBy("width", "a", "b")


def _first(df: DataFrame, k: int, keys: list[str], score: str, tie: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vectors(vec_id, embedding, label)``.

    A score is the inner product of two vectors whose components were rounded down to 1/256, in units of 1/65536.
    An anchor's positives are the ``positives`` highest-scoring other rows of its label. For each, the result holds the
    ``negatives`` highest-scoring rows of other labels that reach ``low`` to ``high`` percent of the positive's score.
    Equal scores go by vec_id. Further columns are ignored.

    Rows without a vec_id or label take no part, nor do vectors that are NULL, empty, hold a NULL or a number that is
    not finite, or are longer than about 260,000. Vectors of different lengths are never compared. Of rows with the
    same vec_id, the one with the smallest label and vector counts. An empty table gives no rows.
    """
    good = F.size("embedding") > 0
    good &= F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    scaled = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    length = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    rows = vectors.where(good & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("chosen")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").where(length < LONGEST)
    rows = cut_lineage(rows)
    total, chosen = rows.agg(F.count("*"), F.count_if("chosen")).first()
    blocks = max(1, -(-chosen // ANCHORS_PER_TILE)), max(1, -(-total // CANDIDATES_PER_TILE))
    anchors, rows = rows.where("chosen").drop("chosen"), rows.drop("chosen")

    shape = "anchor_id long, positive_id long, positive_score long"
    near = _tiles(anchors, rows, *blocks).applyInArrow(_positives(positives), shape)
    near = _first(near, positives, ["anchor_id"], "positive_score", "positive_id")
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = cut_lineage(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))

    hard = _tiles(anchors, rows, *blocks).applyInArrow(_negatives(negatives, low, high), f"{shape}, negative_id long, negative_score long")
    hard = _first(hard, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
