"""Z-score profiles and the comparison of solvers against plain versions; constant inputs; short demand sections."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from tablesmith.plans import points, routes, stars
from tablesmith.sources.routes import parse_route_files
from tablesmith.sources.tables import POINT_COORDS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zscore_profile_equals_numpy(spark, data_root, scratch_dir, folder):
    found = points.zscore_profile(spark, f"{data_root}/{folder}", f"{scratch_dir}/profile").toPandas()
    raw = spark.read.parquet(f"{data_root}/{folder}/cluster_points.parquet").toPandas()
    assert set(found.column_name) == set(POINT_COORDS)
    for c in POINT_COORDS:
        v = raw[c].to_numpy(float)
        v = np.nan_to_num((v - np.nanmean(v)) / np.nanstd(v))
        counts, edges = np.histogram(v, math.isqrt(len(v)))
        own = found[found.column_name == c].sort_values("bin")
        width = edges[1] - edges[0]
        assert own.density.to_numpy() * width * len(v) == pytest.approx(counts, abs=1.001)  # a value on an edge may fall either way
        assert (own.density * width).sum() == pytest.approx(1)
        middle = (edges[1:] + edges[:-1]) / 2
        sd = v.std(ddof=1)
        assert own.normal_density.to_numpy() == pytest.approx(np.exp(-(((middle - v.mean()) / sd) ** 2) / 2) / sd / math.sqrt(2 * math.pi))


def test_solver_scoreboard_equals_plain_counts(spark, sf_small):
    checked = [r for r in routes._checked_tours(spark, sf_small).collect()]
    best, own = {}, defaultdict(list)
    for r in checked:
        own[r["solver"]].append(r)
        if r["reason"] is None and r["cost"] is not None:
            best[r["file_name"]] = min(r["cost"], best.get(r["file_name"], math.inf))
    found = {r["solver"]: tuple(r)[1:] for r in routes.solver_scoreboard(spark, sf_small).collect()}
    assert found.keys() == own.keys()
    for solver, rows in own.items():
        valid = [r for r in rows if r["reason"] is None]
        costed = [r for r in valid if r["cost"] is not None]
        excess = [100 * (r["cost"] / best[r["file_name"]] - 1) for r in costed if best[r["file_name"]]]
        won = {r["file_name"] for r in costed if r["cost"] == best[r["file_name"]]}
        assert found[solver][:3] == (len(rows), len(valid), len(won))
        assert found[solver][3] == (pytest.approx(sum(excess) / len(excess)) if excess else None)


def test_a_constant_measurement_is_zero_in_the_metric_sweep(spark, sf_small, scratch_dir):
    spark.read.parquet(f"{sf_small}/star_catalog.parquet").selectExpr("* EXCEPT (radius)", "2.5D AS radius").write.parquet(f"{scratch_dir}/star_catalog.parquet")
    assert {r["radius"] for r in stars.scaled_measurements(spark, scratch_dir).collect()} == {0.0}
    assert stars.kmeans_metric_sweep(spark, scratch_dir).count() > 0


def test_a_short_demand_section_makes_a_file_invalid(spark):
    head = "NAME: d\nTYPE: CVRP\nDIMENSION: 3\nEDGE_WEIGHT_TYPE: EUC_2D\nNODE_COORD_SECTION\n1 0 0\n2 1 1\n3 2 2\nDEMAND_SECTION\n1 0\n2 4\n"
    files = spark.createDataFrame([("short.vrp", head), ("full.vrp", head + "3 5\nEOF\n")], "file_name string, body string")
    found = {r["file_name"]: (r["is_valid"], r["problem"]) for r in parse_route_files(files).instances.collect()}
    assert found == {"short.vrp": (False, "short_demands"), "full.vrp": (True, None)}
