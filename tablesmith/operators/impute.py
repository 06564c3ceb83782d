"""Missing-value imputation by mean, median or mode of each column's known values.

A missing cell is NULL or, for text columns, one of the given missing tokens. Means come from one
aggregate, medians from exact rank selection, modes from a grouped count per column (combined
map-side); filling is then a projection with the fitted values as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.stats import collect_by_column, column_moments, quantile_table


def _missing(col: str, dtype: str, tokens: Sequence[str]) -> Column:
    c = F.col(col)
    if dtype == "string" and tokens:
        return c.isNull() | c.isin(list(tokens))
    return c.isNull()


#: Spark numbers the columns of a grouping by the bits of one long.
GROUPED_TOGETHER = 60


def _modes(known: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """The most frequent value of each column, ties smallest, from one pass over the rows."""
    counts = known.groupingSets([[F.col(c)] for c in cols], *cols).agg(F.grouping_id().alias("_column"), F.count(F.lit(1)).alias("_k"))
    counts = counts.where(F.array_contains(F.array(*[F.col(c).isNotNull() for c in cols]), True))
    best = counts.groupBy("_column").agg(F.min(F.struct((-F.col("_k")).alias("_k"), *cols)).alias("best"))
    return {c: row["best"][c] for row in best.collect() for c in cols if row["best"][c] is not None}


def fitted_values(
    df: DataFrame, cols: Sequence[str], method: str = "mean", missing: Sequence[str] = (), truncate: bool = False
) -> dict[str, object]:
    """The fill value per column for ``method`` in ``mean``, ``median`` or ``mode``."""
    types = dict(df.dtypes)
    if method == "mean":
        known = df.select(*[F.when(~_missing(c, types[c], missing), F.col(c)).alias(c) for c in cols])
        m = column_moments(known, cols)
        out = {c: m[c]["mean"] for c in cols}
        if truncate:
            out = {c: (None if v is None else float(math.floor(v))) for c, v in out.items()}
        return out
    if method == "median":
        q = collect_by_column(quantile_table(df, cols, {"median": 0.5}, "median"))
        out = {c: q.get(c, {}).get("median") for c in cols}
        if truncate:
            out = {c: (None if v is None else float(math.floor(v))) for c, v in out.items()}
        return out
    if method == "mode":
        known = df.select(*[F.when(~_missing(c, types[c], missing), F.col(c)).alias(c) for c in cols])
        out = dict.fromkeys(cols)
        for start in range(0, len(cols), GROUPED_TOGETHER):
            out |= _modes(known, cols[start : start + GROUPED_TOGETHER])
        return out
    raise ValueError(f"unknown imputation method {method!r}")


def impute(
    df: DataFrame, cols: Sequence[str], method: str = "mean", missing: Sequence[str] = (), truncate: bool = False
) -> DataFrame:
    """Replace missing cells of each column with its fitted value; known cells are unchanged."""
    types = dict(df.dtypes)
    values = fitted_values(df, cols, method, missing, truncate)
    out = {}
    for c in cols:
        v = values[c]
        fill = F.lit(v).cast(types[c]) if v is not None else F.lit(None).cast(types[c])
        out[c] = F.when(_missing(c, types[c], missing), fill).otherwise(F.col(c))
    return df.withColumns(out)
