"""Outlier fences, flags, row filters, winsorizing and the per-value report.

Fences are fitted once into a small table (one row per group and column) and applied as plain
column predicates; with no grouping the fitted numbers become literals, so applying them is a
narrow projection with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.ranks import _small
from tablesmith.operators.stats import collect_by_column, column_moments, quantile_table, to_long


def iqr_bounds(
    df: DataFrame,
    cols: Sequence[str],
    group_cols: Sequence[str] = (),
    rule: str = "floor",
    k: float = 1.5,
    limits: tuple[float, float] | None = None,
) -> DataFrame:
    """Per (group, column_name): n, q1, q3, lower and upper fences ``q -/+ k*IQR``.

    ``rule`` is ``floor`` (``s[floor(p*n)]``) or ``linear`` interpolation. ``limits`` adds the
    winsorizing limits ``lo = s[floor(a*n)]`` and ``hi = s[floor(b*n)]`` (floor-index).
    """
    probs = {"q1": 0.25, "q3": 0.75}
    together = limits is not None and rule == "floor"
    if together:
        probs.update({"lo": limits[0], "hi": limits[1]})
    table = quantile_table(df, cols, probs, rule, group_cols)
    iqr = F.col("q3") - F.col("q1")
    table = table.withColumns(
        {"lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr}
    )
    if together:
        return table.select(*group_cols, "column_name", "n", "q1", "q3", "lower", "upper", "lo", "hi")
    if limits is not None:
        lim = quantile_table(df, cols, {"lo": limits[0], "hi": limits[1]}, "floor", group_cols)
        table = table.join(lim.drop("n"), on=[*group_cols, "column_name"])
    return table


def _outside(value: Column, lower: Column, upper: Column) -> Column:
    return (value < lower) | (value > upper)


def iqr_flags(
    df: DataFrame, cols: Sequence[str], bounds: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace each column by its flag: strictly outside the fences; NULL stays NULL."""
    if not group_cols:
        fit = collect_by_column(bounds)
        return df.withColumns(
            {
                c: _outside(F.col(c), F.lit(fit[c]["lower"]), F.lit(fit[c]["upper"]))
                if c in fit
                else F.lit(None).cast("boolean")
                for c in cols
            }
        )
    wide = _wide(bounds, group_cols, cols, ["lower", "upper"])
    joined = df.join(_small(wide), on=list(group_cols), how="left")
    flagged = joined.withColumns(
        {c: _outside(F.col(c), F.col(f"{c}__lower"), F.col(f"{c}__upper")) for c in cols}
    )
    return flagged.drop(*[f"{c}__{s}" for c in cols for s in ("lower", "upper")])


def _wide(bounds: DataFrame, group_cols, cols, fields) -> DataFrame:
    aggs = [
        F.first(F.when(F.col("column_name") == c, F.col(f)), ignorenulls=True).alias(f"{c}__{f}")
        for c in cols
        for f in fields
    ]
    return bounds.groupBy(*group_cols).agg(*aggs)


def any_outlier(df: DataFrame, cols: Sequence[str], bounds: DataFrame) -> Column:
    """A Boolean column: some column of the row lies strictly outside its global fences."""
    fit = collect_by_column(bounds)
    conds = [
        F.coalesce(_outside(F.col(c), F.lit(fit[c]["lower"]), F.lit(fit[c]["upper"])), F.lit(False))
        for c in cols
        if c in fit
    ]
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return out


def drop_outliers(df: DataFrame, cols: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Keep the rows with no flagged value; NULL is never an outlier."""
    return df.where(~any_outlier(df, cols, bounds))


def winsorize(df: DataFrame, cols: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Clamp only flagged values into ``[lo, hi]`` from ``iqr_bounds(..., limits=...)``."""
    fit = collect_by_column(bounds)
    out = {}
    for c in cols:
        if c not in fit:
            continue
        f = fit[c]
        flagged = _outside(F.col(c), F.lit(f["lower"]), F.lit(f["upper"]))
        clamped = F.least(F.lit(f["hi"]), F.greatest(F.lit(f["lo"]), F.col(c)))
        out[c] = F.when(flagged, clamped).otherwise(F.col(c))
    return df.withColumns(out)


def outlier_report(
    df: DataFrame, id_cols: Sequence[str], cols: Sequence[str], bounds: DataFrame
) -> DataFrame:
    """``(id..., column_name, value, is_outlier)`` for every non-NULL value, fences joined by name."""
    long = to_long(df, cols, id_cols)
    fences = bounds.select("column_name", "lower", "upper")
    joined = long.join(_small(fences, len(cols)), on="column_name")
    return joined.select(
        *id_cols,
        "column_name",
        "value",
        _outside(F.col("value"), F.col("lower"), F.col("upper")).alias("is_outlier"),
    )


def zscore_flags(df: DataFrame, cols: Sequence[str], threshold: float = 3.0, ddof: int = 0) -> DataFrame:
    """Replace each column by ``|x - mean|/sd > threshold``; sd 0 flags nothing, NULL stays NULL."""
    moments = column_moments(df, cols)
    out = {}
    for c in cols:
        m = moments[c]
        sd = m["sd_pop"] if ddof == 0 else m["sd_samp"]
        if m["n"] == 0 or sd is None or sd == 0:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(False))
        else:
            out[c] = F.abs(F.col(c) - F.lit(m["mean"])) / F.lit(sd) > F.lit(threshold)
    return df.withColumns(out)


def zscore_filter(df: DataFrame, cols: Sequence[str], threshold: float = 3.0, ddof: int = 1) -> DataFrame:
    """Keep rows whose every non-NULL value has ``|z| <= threshold`` (sample sd by default)."""
    moments = column_moments(df, cols)
    keep = F.lit(True)
    for c in cols:
        m = moments[c]
        sd = m["sd_pop"] if ddof == 0 else m["sd_samp"]
        if m["n"] == 0 or sd is None or sd == 0:
            continue
        ok = F.abs(F.col(c) - F.lit(m["mean"])) / F.lit(sd) <= F.lit(threshold)
        keep = keep & F.coalesce(ok, F.lit(True))
    return df.where(keep)
