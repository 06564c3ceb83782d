"""Column scalers with fitted state, their inverses, and per-column method choice.

A fit is one aggregate (plus exact rank selection for the robust scaler) whose result is a small
state table; ``transform`` and ``inverse`` are column arithmetic with the state as literals, so
scaling is a single narrow projection. Degenerate state (zero range, sd or IQR) gives NULL.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.stats import collect_by_column, column_moments, quantile_table

METHODS = ("minmax", "zscore", "robust", "log", "none")


def _div(a: Column, b: float | None) -> Column:
    if b is None or b == 0:
        return F.lit(None).cast("double")
    return a / F.lit(float(b))


@dataclass
class FittedScaler:
    """Per-column method and fitted numbers; ``transform`` scales, ``inverse`` restores."""

    state: dict[str, dict] = field(default_factory=dict)

    def column_expr(self, name: str, col: Column | None = None) -> Column:
        c = F.col(name) if col is None else col
        s = self.state[name]
        m = s["method"]
        if m == "minmax":
            rng = None if s["max"] is None else s["max"] - s["min"]
            frac = _div(c - F.lit(s["min"]), rng)
            return F.lit(s["lo"]) + F.lit(s["hi"] - s["lo"]) * frac
        if m == "zscore":
            return _div(c - F.lit(s["mean"]), s["sd"])
        if m == "robust":
            iqr = None if s["q3"] is None else s["q3"] - s["q1"]
            return _div(c - F.lit(s["median"]), iqr)
        if m == "log":
            return F.when(c > 0, F.log(c))
        return c

    def inverse_expr(self, name: str, col: Column | None = None) -> Column:
        c = F.col(name) if col is None else col
        s = self.state[name]
        m = s["method"]
        if m == "minmax":
            rng = None if s["max"] is None else s["max"] - s["min"]
            if not rng:
                return F.lit(None).cast("double")
            return F.lit(s["min"]) + (c - F.lit(s["lo"])) * F.lit(rng / (s["hi"] - s["lo"]))
        if m == "zscore":
            if not s["sd"]:
                return F.lit(None).cast("double")
            return c * F.lit(s["sd"]) + F.lit(s["mean"])
        if m == "robust":
            iqr = None if s["q3"] is None else s["q3"] - s["q1"]
            if not iqr:
                return F.lit(None).cast("double")
            return c * F.lit(iqr) + F.lit(s["median"])
        if m == "log":
            return F.exp(c)
        return c

    def model_input(self, name: str, col: Column | None = None) -> Column:
        """The scaled column for use as a model input: a degenerate column (zero range, sd or
        IQR, so constant over the fitted rows) carries no information and becomes the lower end
        of the min-max range, or 0 for the centring methods, instead of NULL."""
        s = self.state[name]
        fill = s["lo"] if s["method"] == "minmax" else 0.0
        return F.coalesce(self.column_expr(name, col), F.lit(float(fill)))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.column_expr(c) for c in self.state if c in df.columns})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.inverse_expr(c) for c in self.state if c in df.columns})

    def state_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, s["method"], json.dumps(s)) for c, s in self.state.items()]
        return spark.createDataFrame(rows, "column_name string, method string, state string")

    def save(self, spark: SparkSession, path: str) -> None:
        self.state_table(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedScaler:
        rows = spark.read.parquet(path).collect()
        return cls({r["column_name"]: json.loads(r["state"]) for r in rows})


def fit_scalers(
    df: DataFrame, methods: Mapping[str, str], lo: float = 0.0, hi: float = 1.0
) -> FittedScaler:
    """Fit one method per column in one pass (robust adds an exact rank selection).

    Unknown columns are ignored; an unknown method raises. ``lo``/``hi`` set the min-max range.
    """
    if lo >= hi:
        raise ValueError("min-max range needs lo < hi")
    for m in methods.values():
        if m not in METHODS:
            raise ValueError(f"unknown scaling method {m!r}")
    present = {c: m for c, m in methods.items() if c in df.columns}
    moments = column_moments(df, [c for c, m in present.items() if m in ("minmax", "zscore")])
    robust_cols = [c for c, m in present.items() if m == "robust"]
    quant = {}
    if robust_cols:
        quant = collect_by_column(
            quantile_table(df, robust_cols, {"median": 0.5, "q1": 0.25, "q3": 0.75}, "floor")
        )
    state = {}
    for c, m in present.items():
        if m == "minmax":
            state[c] = {"method": m, "min": moments[c]["min"], "max": moments[c]["max"], "lo": lo, "hi": hi}
        elif m == "zscore":
            state[c] = {"method": m, "mean": moments[c]["mean"], "sd": moments[c]["sd_pop"]}
        elif m == "robust":
            q = quant.get(c, {})
            state[c] = {"method": m, "median": q.get("median"), "q1": q.get("q1"), "q3": q.get("q3")}
        else:
            state[c] = {"method": m}
    return FittedScaler(state)


def scale_minmax(df: DataFrame, cols: Sequence[str], lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    return fit_scalers(df, {c: "minmax" for c in cols}, lo, hi).transform(df)


def scale_zscore(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fit_scalers(df, {c: "zscore" for c in cols}).transform(df)


def scale_robust(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fit_scalers(df, {c: "robust" for c in cols}).transform(df)


def scale_log(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return fit_scalers(df, {c: "log" for c in cols}).transform(df)
