"""Cross-validated learning curves for linear (least-squares or ridge) models.

The rows are laid out along a unique order and cut into ``k`` contiguous folds. For test fold
``f`` and a training fraction ``p``, the model is fitted on the first ``floor(p*m)`` rows of the
other folds in order (``m`` rows in all). Every such training set is a union of at most two
intervals of row positions, so all of them are unions of the segments between a few dozen
boundaries: one grouped aggregate of moment sums per segment (combined map-side) is enough to
solve every model on the Spark driver, which never sees a row. The errors of all models then come
from one more scan with one conditional average per model and part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.linear import grouped_moment_sums, solve_moment_sums
from tablesmith.operators.splits import contiguous_folds


def _segment_expr(boundaries: Sequence[int]):
    """Index of the segment ``[b_i, b_(i+1))`` that holds ``_pos``."""
    expr = F.lit(len(boundaries) - 1)
    for i in range(len(boundaries) - 1, 0, -1):
        expr = F.when(F.col("_pos") < F.lit(boundaries[i]), F.lit(i - 1)).otherwise(expr)
    return expr


def learning_curve(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    order_col: str,
    k: int = 5,
    fractions: Sequence[float] = (0.1, 0.325, 0.55, 0.775, 1.0),
    alpha: float = 0.0,
) -> DataFrame:
    """``(train_size, fold, train_mape, test_mape)``: MAPE as a fraction over non-zero labels.

    ``df`` must hold complete rows; ``order_col`` must be unique. The first ``n mod k`` folds
    get one extra row. A training set of zero rows gives NULL errors.
    """
    spark: SparkSession = df.sparkSession
    features = list(features)
    data = df.select(order_col, *[F.col(c).cast("double").alias(c) for c in [*features, label]])
    n = data.count()
    base, extra = divmod(n, k)
    sizes = [base + 1 if f < extra else base for f in range(k)]
    starts = [sum(sizes[:f]) for f in range(k)]

    plans = []
    for f in range(k):
        m = n - sizes[f]
        for p in fractions:
            cut = math.floor(p * m)
            head = min(cut, starts[f])
            tail = max(0, cut - starts[f])
            end_f = starts[f] + sizes[f]
            intervals = [(0, head), (end_f, end_f + tail)]
            plans.append({"fold": f, "size": cut, "intervals": [(a, b) for a, b in intervals if b > a]})

    boundaries = sorted({0, n, *starts, *(b for pl in plans for iv in pl["intervals"] for b in iv)})
    positioned = contiguous_folds(data, [order_col], k, position="_pos")
    segmented = positioned.withColumn("_seg", _segment_expr(boundaries))
    sums, sx, sy = grouped_moment_sums(segmented, features, label, ["_seg"])

    models = {}
    for i, pl in enumerate(plans):
        parts = [
            sums[(s,)]
            for s in range(len(boundaries) - 1)
            if (s,) in sums and any(a <= boundaries[s] and boundaries[s + 1] <= b for a, b in pl["intervals"])
        ]
        if not parts:
            continue
        total = parts[0]
        for extra_part in parts[1:]:
            total = total + extra_part
        models[i] = solve_moment_sums(total, features, sx, sy, alpha)

    pos = F.col("_pos")
    y = F.col(label)
    exprs = []
    for i, pl in enumerate(plans):
        if i not in models:
            exprs += [F.lit(None).cast("double").alias(f"tr{i}"), F.lit(None).cast("double").alias(f"te{i}")]
            continue
        err = F.abs(models[i].predict_expr() - y) / y
        in_train = F.lit(False)
        for a, b in pl["intervals"]:
            in_train = in_train | ((pos >= F.lit(a)) & (pos < F.lit(b)))
        usable = y != 0
        exprs.append(F.avg(F.when(in_train & usable, err)).alias(f"tr{i}"))
        exprs.append(F.avg(F.when((F.col("fold") == pl["fold"]) & usable, err)).alias(f"te{i}"))
    row = positioned.agg(*exprs).first()
    out = [(int(pl["size"]), int(pl["fold"]), row[f"tr{i}"], row[f"te{i}"]) for i, pl in enumerate(plans)]
    return spark.createDataFrame(out, "train_size bigint, fold int, train_mape double, test_mape double")
