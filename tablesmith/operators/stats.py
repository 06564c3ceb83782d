"""Column statistics shared by scaling, outlier, imputation and profiling operators.

Whole-column moments come from one aggregate over all requested columns. Quantiles come from
``values_at_ranks`` under one of three rules:

* ``floor``: ``s[floor(p*n)]`` (0-based), the library's convention for IQR fences and scalers;
* ``linear``: ``h = p*(n-1)``, interpolating between ``s[floor(h)]`` and the next value;
* ``r8``: ``h = (n + 1/3)*p + 1/3`` clamped to ``[1, n]`` (1-based), interpolating likewise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.ranks import values_at_ranks


def to_long(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into ``(id_cols..., column_name, value)`` as DOUBLE, dropping NULLs."""
    cast = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in cols])
    long = cast.unpivot(list(id_cols), list(cols), "column_name", "value")
    return long.where(F.col("value").isNotNull())


def column_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """Per column over non-NULL values: n, min, max, mean, population and sample sd (one scan)."""
    if not cols:
        return {}
    exprs = []
    for c in cols:
        v = F.col(c).cast("double")
        exprs += [
            F.count(v).alias(f"{c}__n"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_pop(v).alias(f"{c}__sd_pop"),
            F.stddev_samp(v).alias(f"{c}__sd_samp"),
        ]
    row = df.agg(*exprs).first()
    out = {}
    for c in cols:
        out[c] = {k: row[f"{c}__{k}"] for k in ("n", "min", "max", "mean", "sd_pop", "sd_samp")}
        if out[c]["n"] and out[c]["min"] == out[c]["max"]:  # rounding would leave a tiny deviation, which scales to huge values
            out[c] |= {"mean": out[c]["min"], "sd_pop": 0.0, "sd_samp": 0.0}
        if out[c]["n"] < 2:
            out[c]["sd_samp"] = None
    return out


def _rule_ranks(rule: str, probs: dict[str, float]):
    def ranks(n: int) -> dict:
        out = {}
        for name, p in probs.items():
            if rule == "floor":
                out[f"{name}__a"] = math.floor(p * n)
            elif rule == "linear":
                h = p * (n - 1)
                out[f"{name}__a"] = math.floor(h)
                out[f"{name}__b"] = min(math.floor(h) + 1, n - 1)
            elif rule == "r8":
                h = min(max((n + 1.0 / 3.0) * p + 1.0 / 3.0, 1.0), float(n))
                out[f"{name}__a"] = math.floor(h) - 1
                out[f"{name}__b"] = min(math.floor(h), n - 1)
            elif rule == "median":
                out[f"{name}__a"] = (n - 1) // 2
                out[f"{name}__b"] = n // 2
            else:
                raise ValueError(f"unknown quantile rule {rule!r}")
        return out

    return ranks


def quantile_table(
    df: DataFrame,
    cols: Sequence[str],
    probs: dict[str, float],
    rule: str = "floor",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Per (group, column_name): ``n`` and one DOUBLE column per entry of ``probs``.

    ``probs`` maps an output name to a probability (ignored by the ``median`` rule).
    """
    long = to_long(df, cols, group_cols)
    raw = values_at_ranks(long, [*group_cols, "column_name"], "value", _rule_ranks(rule, probs))
    exprs = []
    for name, p in probs.items():
        a = F.col(f"{name}__a")
        if rule == "floor":
            exprs.append(a.alias(name))
            continue
        b = F.col(f"{name}__b")
        if rule == "linear":
            h = F.lit(p) * (F.col("n") - 1)
            frac = h - F.floor(h)
        elif rule == "r8":
            h = F.least(F.greatest((F.col("n") + F.lit(1.0 / 3.0)) * F.lit(p) + F.lit(1.0 / 3.0), F.lit(1.0)), F.col("n").cast("double"))
            frac = h - F.floor(h)
        else:
            frac = F.lit(0.5)
        exprs.append((a + frac * (b - a)).alias(name))
    return raw.select(*group_cols, "column_name", "n", *exprs)


def collect_by_column(table: DataFrame) -> dict[str, dict]:
    """A small per-column statistics table as ``{column_name: {field: value}}``."""
    return {r["column_name"]: r.asDict() for r in table.collect()}
