"""Profiling tables: summary statistics, equal-width histograms and fitted normal curves.

These are the tables behind distribution charts. Each is computed from one scan of the data plus
small per-column state; bin counts are a grouped count over the unpivoted values (combined
map-side) left-joined from a generated bin range, so empty bins appear with a zero count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.ranks import _small
from tablesmith.operators.stats import collect_by_column, column_moments, quantile_table, to_long


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: n, min, max, mean and sample sd (NULL when n < 2)."""
    m = column_moments(df, cols)
    rows = [
        (c, int(m[c]["n"]), m[c]["min"], m[c]["max"], m[c]["mean"], m[c]["sd_samp"]) for c in cols
    ]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, min double, max double, mean double, stddev double"
    )


def _binned(df: DataFrame, cols: Sequence[str], layout: dict[str, tuple]) -> DataFrame:
    """Counts per (column, bin) for ``layout[c] = (n, mn, width, bins)``, empty bins included."""
    spark = df.sparkSession
    layout_rows = [(c, float(mn), float(w), int(b), int(n)) for c, (n, mn, w, b) in layout.items()]
    lay = spark.createDataFrame(
        layout_rows, "column_name string, _mn double, _w double, _bins int, _n bigint"
    )
    long = to_long(df, [c for c in cols if c in layout])
    raw_bin = F.when(F.col("_w") > 0, F.floor((F.col("value") - F.col("_mn")) / F.col("_w")).cast("int")).otherwise(F.lit(0))
    counted = (
        long.join(_small(lay, len(layout_rows)), on="column_name")
        .withColumn("bin", F.least(F.greatest(raw_bin, F.lit(0)), F.col("_bins") - 1))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    all_bins = lay.select(
        "column_name", "_mn", "_w", "_n", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin")
    )
    out = all_bins.join(counted, on=["column_name", "bin"], how="left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("_mn") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_mn") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("_n"),
        F.col("_w"),
    )
    return out


def sqrt_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``floor(sqrt(n))`` equal bins over ``[min, max]`` as counts and density ``count/(n*width)``.

    The last bin also holds the maximum; a constant column gives one bin with NULL density.
    """
    m = column_moments(df, cols)
    layout = {}
    for c in cols:
        n = int(m[c]["n"])
        if n == 0:
            continue
        mn, mx = m[c]["min"], m[c]["max"]
        if mx == mn:
            layout[c] = (n, mn, 0.0, 1)
        else:
            bins = max(1, math.isqrt(n))
            layout[c] = (n, mn, (mx - mn) / bins, bins)
    out = _binned(df, cols, layout)
    density = F.when(F.col("_w") > 0, F.col("count") / (F.col("_n") * F.col("_w")))
    return out.select("column_name", "bin", "lower", "upper", "count", density.alias("density"))


def fd_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Freedman-Diaconis bins: width ``2*IQR/n^(1/3)`` with R-8 quartiles, ``ceil(range/width)`` bins.

    A zero IQR falls back to ``ceil(sqrt(n))`` bins; a constant column gives one bin.
    """
    m = column_moments(df, cols)
    q = collect_by_column(quantile_table(df, cols, {"q1": 0.25, "q3": 0.75}, "r8"))
    layout = {}
    for c in cols:
        n = int(m[c]["n"])
        if n == 0:
            continue
        mn, mx = m[c]["min"], m[c]["max"]
        if mx == mn:
            layout[c] = (n, mn, 0.0, 1)
            continue
        iqr = q[c]["q3"] - q[c]["q1"]
        if iqr == 0:
            bins = math.ceil(math.sqrt(n))
            width = (mx - mn) / bins
        else:
            width = 2.0 * iqr / n ** (1.0 / 3.0)
            bins = max(1, math.ceil((mx - mn) / width))
        layout[c] = (n, mn, width, bins)
    out = _binned(df, cols, layout)
    return out.select("column_name", "bin", "lower", "upper", "count")


def normal_curve(df: DataFrame, cols: Sequence[str], steps: int = 100) -> DataFrame:
    """Fitted normal density (mean, sample sd) at ``steps + 1`` points spanning ``[min, max]``."""
    spark = df.sparkSession
    m = column_moments(df, cols)
    rows = [
        (c, m[c]["min"], m[c]["max"], m[c]["mean"], m[c]["sd_samp"])
        for c in cols
        if m[c]["n"] and m[c]["max"] != m[c]["min"] and m[c]["sd_samp"]
    ]
    schema = T.StructType(
        [T.StructField("column_name", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in ("mn", "mx", "m", "s")]
    )
    fitted = spark.createDataFrame(rows, schema)
    pts = fitted.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("i"))
    x = F.col("mn") + F.col("i") * (F.col("mx") - F.col("mn")) / F.lit(float(steps))
    pts = pts.withColumn("x", x)
    dens = F.exp(-F.pow(F.col("x") - F.col("m"), 2) / (2 * F.col("s") * F.col("s"))) / (
        F.col("s") * F.lit(math.sqrt(2 * math.pi))
    )
    return pts.select("column_name", F.col("i").cast("int").alias("i"), "x", dens.alias("density"))
