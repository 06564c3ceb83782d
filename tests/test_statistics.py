"""Rank selection, quantile rules, running totals, latest versions, scaling, outliers, imputation
and encoding, checked against brute force on small tables built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablesmith.operators.impute import impute
from tablesmith.operators.outliers import iqr_bounds, winsorize, zscore_filter
from tablesmith.operators.ranks import running_totals, values_at_ranks, with_position
from tablesmith.operators.scale import fit_scalers
from tablesmith.operators.splits import ordered_split
from tablesmith.operators.stats import quantile_table
from tablesmith.operators.versions import latest_versions


def _groups(rng):
    rows = []
    for g, n in (("a", 1), ("b", 8), ("c", 37), ("d", 200)):
        vals = rng.integers(0, 15, size=n).astype(float)
        for i, v in enumerate(vals):
            rows.append((g, i, float(v)))
    rows.append(("c", 999, None))
    return rows


@pytest.mark.parametrize("exact_limit,bins", [(200_000, 1024), (5, 4)])
def test_values_at_ranks_matches_sorting(spark, exact_limit, bins):
    rng = np.random.default_rng(1)
    rows = _groups(rng)
    df = spark.createDataFrame(rows, "g string, i int, v double")
    out = values_at_ranks(df, ["g"], "v", lambda n: {"lo": 0, "mid": n // 2, "hi": n - 1, "q": math.floor(0.75 * n)},
                          exact_limit=exact_limit, bins=bins)
    got = {r["g"]: r for r in out.collect()}
    for g in "abcd":
        s = sorted(v for gg, _, v in rows if gg == g and v is not None)
        n = len(s)
        assert got[g]["n"] == n
        assert got[g]["lo"] == s[0] and got[g]["hi"] == s[-1]
        assert got[g]["mid"] == s[n // 2]
        assert got[g]["q"] == s[min(math.floor(0.75 * n), n - 1)]


def test_quantile_rules(spark):
    df = spark.createDataFrame([(float(x),) for x in range(8)], "x double")
    floor = quantile_table(df, ["x"], {"q1": 0.25}, "floor").first()
    assert floor["q1"] == 2.0  # s[floor(0.25*8)] = s[2]
    linear = quantile_table(df, ["x"], {"q1": 0.25}, "linear").first()
    assert linear["q1"] == pytest.approx(np.quantile(np.arange(8.0), 0.25))
    median = quantile_table(df, ["x"], {"m": 0.5}, "median").first()
    assert median["m"] == 3.5
    r8 = quantile_table(df, ["x"], {"q": 0.25}, "r8").first()
    h = (8 + 1 / 3) * 0.25 + 1 / 3
    assert r8["q"] == pytest.approx(h - 1)


def test_running_totals_and_positions(spark):
    rng = np.random.default_rng(2)
    rows = [("big" if i % 10 else "small", i, int(rng.integers(-5, 9))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k int, v long")
    out = running_totals(df, [("k", True)], {"cum": "v"}, ["g"]).collect()
    got = {(r["g"], r["k"]): r["cum"] for r in out}
    for g in ("big", "small"):
        total = 0
        for _, k, v in sorted(r for r in rows if r[0] == g):
            total += v
            assert got[(g, k)] == total
    mins = running_totals(df, [("k", True)], {"low": "v"}, kind="min").collect()
    best = math.inf
    low = {r["k"]: r["low"] for r in mins}
    for _, k, v in sorted(rows, key=lambda r: r[1]):
        best = min(best, v)
        assert low[k] == best
    pos = with_position(df, [("k", False)]).collect()
    assert sorted(r["position"] for r in pos) == list(range(300))
    assert {r["k"]: r["position"] for r in pos}[299] == 0


@pytest.mark.parametrize("n,train", [(0, 0.8), (1, 0.8), (300, 0.0), (300, 0.41), (300, 0.8), (300, 1.0)])
def test_ordered_split_is_exact(spark, n, train):
    rows = [(i // 7 if i else None, i) for i in range(n)]
    split = ordered_split(spark.createDataFrame(rows, "day int, id int").repartition(5), ["day", "id"], train)
    assert {r["id"] for r in split.where("split = 'train'").collect()} == set(range(math.floor(train * n)))
    assert split.count() == n


def test_latest_versions_keeps_newest_and_collapses_repeats(spark):
    rows = [(1, 10, 1.0), (1, 20, 2.0), (1, 20, 2.0), (2, 5, 7.0), (1, 15, 9.0), (3, 1, None)]
    df = spark.createDataFrame(rows, "id long, loaded long, v double")
    got = {r["id"]: (r["loaded"], r["v"]) for r in latest_versions(df, "id", "loaded").collect()}
    assert got == {1: (20, 2.0), 2: (5, 7.0), 3: (1, None)}


def test_scalers_round_trip_and_degenerate_columns(spark):
    rows = [(i, float(i * i), 5.0, float(i + 1)) for i in range(10)] + [(10, None, 5.0, None)]
    df = spark.createDataFrame(rows, "id int, a double, flat double, b double")
    methods = {"a": "minmax", "b": "log", "flat": "zscore"}
    sc = fit_scalers(df, methods, 0.1, 1.0)
    scaled = sc.transform(df)
    vals = {r["id"]: r for r in scaled.collect()}
    assert vals[0]["a"] == pytest.approx(0.1) and vals[9]["a"] == pytest.approx(1.0)
    assert vals[3]["flat"] is None
    assert vals[10]["a"] is None
    back = {r["id"]: r for r in sc.inverse(scaled).collect()}
    for i in range(10):
        assert back[i]["a"] == pytest.approx(i * i)
        assert back[i]["b"] == pytest.approx(i + 1)
    robust = fit_scalers(df, {"a": "robust"}).state["a"]
    s = sorted(float(i * i) for i in range(10))
    assert (robust["median"], robust["q1"], robust["q3"]) == (s[5], s[2], s[7])


def test_iqr_fences_winsorize_and_zscore_filter(spark):
    vals = [float(x) for x in range(20)] + [100.0, -50.0]
    df = spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(vals)], "id int, x double, c double")
    b = iqr_bounds(df, ["x"], limits=(0.05, 0.90)).first()
    s = sorted(vals)
    n = len(s)
    q1, q3 = s[math.floor(0.25 * n)], s[math.floor(0.75 * n)]
    assert (b["q1"], b["q3"]) == (q1, q3)
    assert (b["lo"], b["hi"]) == (s[math.floor(0.05 * n)], s[math.floor(0.90 * n)])
    bounds = iqr_bounds(df, ["x"], limits=(0.05, 0.90))
    clamped = {r["id"]: r["x"] for r in winsorize(df, ["x"], bounds).collect()}
    assert clamped[20] == b["hi"] and clamped[21] == b["lo"]
    assert all(clamped[i] == vals[i] for i in range(20))
    kept = zscore_filter(df, ["x", "c"], 3.0, ddof=1)
    assert kept.count() == len(vals) - 1  # 100 is beyond 3 sample sd; the constant column drops nothing


def test_impute_mode_ties_and_mean(spark):
    rows = [(1, "b", 1.0), (2, "a", None), (3, "b", 3.0), (4, "a", 2.0), (5, "unknown", None), (6, None, 6.0)]
    df = spark.createDataFrame(rows, "id int, c string, x double")
    mode = {r["id"]: r["c"] for r in impute(df, ["c"], "mode", ("unknown",)).collect()}
    assert mode[5] == "a" and mode[6] == "a" and mode[1] == "b"
    mean = {r["id"]: r["x"] for r in impute(df, ["x"], "mean").collect()}
    assert mean[2] == pytest.approx(3.0)


def test_constant_columns_have_no_deviation(spark):
    values = {"a": 0.1, "b": 1.1, "c": 93.2, "d": -36.4, "e": 5191.7}
    df = spark.range(10_007).repartition(7).select(*[F.lit(v).alias(c) for c, v in values.items()])
    scaler = fit_scalers(df, {c: "zscore" for c in values})
    assert {c: scaler.state[c]["sd"] for c in values} == dict.fromkeys(values, 0.0)
    assert df.select(*[scaler.model_input(c) for c in values]).distinct().collect() == [(0.0,) * 5]
