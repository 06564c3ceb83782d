"""Physical plans of preparation queries: no Python in the row path, no single-partition
exchange, and column pruning that reaches the Parquet scan."""

from __future__ import annotations

import pytest

from tablesmith.plans import contacts, market, turbine
from tablesmith.sources.tables import labelled_contacts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    turbine.zscore_scaling, turbine.mean_imputation, turbine.zscore_outlier_flags,
    market.mixed_column_scaling, market.linear_iqr_outlier_flags, market.sample_zscore_filter,
    market.feature_assembly, contacts.confusion_counts, contacts.summary_stats,
], ids=lambda q: q.__name__)
def test_preparation_plans_stay_in_the_jvm(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_scan_reads_only_used_columns(spark, sf_small):
    plan = _plan(contacts.confusion_counts(spark, sf_small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    for unused in ("marital", "education", "nr_employed", "cons_price_idx"):
        assert unused not in scan, scan
    for used in ("branch_id", "duration", "poutcome"):
        assert used in scan, scan


def test_picking_labelled_contacts_does_not_sort_the_table(spark, scratch_dir):
    rows = [(1, 10, 30, "no"), (1, 20, 31, " Yes"), (2, 10, None, "yes"), (3, 10, 40, "unknown"), (4, 10, 50, "no")]
    spark.createDataFrame(rows, "contact_id long, loaded_at long, age int, y string").write.parquet(f"{scratch_dir}/bank_contacts.parquet")
    picked = labelled_contacts(spark, scratch_dir).select("contact_id", "age", "label")
    assert "Sort" not in _plan(picked)
    assert sorted(map(tuple, picked.collect())) == [(1, 31, 1), (4, 50, 0)]
