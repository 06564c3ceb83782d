"""Queries that have reference SQL agree with DuckDB on the shared tables and on the odd copy."""

from __future__ import annotations

import pytest

from tablesmith.plans import contacts, market, points, stars, streams, turbine
from tests.frames import assert_same_rows, duck

CASES = [
    ("median_imputation", market.median_imputation, market.MEDIAN_IMPUTATION_SQL, ["week_id"]),
    ("mixed_column_scaling", market.mixed_column_scaling, market.MIXED_COLUMN_SCALING_SQL, ["week_id"]),
    ("linear_iqr_outlier_flags", market.linear_iqr_outlier_flags, market.LINEAR_IQR_OUTLIER_FLAGS_SQL, ["week_id"]),
    ("feature_assembly", market.feature_assembly, market.FEATURE_ASSEMBLY_SQL, ["week_id"]),
    ("normal_curve", market.normal_curve, market.NORMAL_CURVE_SQL, ["column_name", "i"]),
    ("log_scaling", stars.log_scaling, stars.LOG_SCALING_SQL, ["star_id"]),
    ("nearest_centroid_assign", points.nearest_centroid_assign, points.NEAREST_CENTROID_ASSIGN_SQL, ["point_id"]),
    ("cluster_agreement", points.cluster_agreement, points.CLUSTER_AGREEMENT_SQL, ["cluster"]),
    ("turbine_reading_upsert", turbine.turbine_reading_upsert, turbine.TURBINE_READING_UPSERT_SQL, ["reading_id"]),
    ("zscore_scaling", turbine.zscore_scaling, turbine.ZSCORE_SCALING_SQL, ["reading_id"]),
    ("mean_imputation", turbine.mean_imputation, turbine.MEAN_IMPUTATION_SQL, ["reading_id"]),
    ("robust_scaling", turbine.robust_scaling, turbine.ROBUST_SCALING_SQL, ["reading_id"]),
    ("zscore_outlier_flags", turbine.zscore_outlier_flags, turbine.ZSCORE_OUTLIER_FLAGS_SQL, ["reading_id"]),
    ("iqr_outlier_bounds", turbine.iqr_outlier_bounds, turbine.IQR_OUTLIER_BOUNDS_SQL, ["column_name"]),
    ("summary_stats", contacts.summary_stats, contacts.SUMMARY_STATS_SQL, ["column_name"]),
    ("ordered_split", contacts.ordered_split, contacts.ORDERED_SPLIT_SQL, ["contact_id"]),
    ("random_split", contacts.random_split, contacts.RANDOM_SPLIT_SQL, ["contact_id"]),
    ("kfold_assign", contacts.kfold_assign, contacts.KFOLD_ASSIGN_SQL, ["contact_id"]),
    ("confusion_counts", contacts.confusion_counts, contacts.CONFUSION_COUNTS_SQL, ["branch_id"]),
    ("contact_stream_scoring", streams.contact_stream_scoring, contacts.CONTACT_STREAM_SCORING_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, name, query, sql, key):
    sf_dir = f"{data_root}/{scale}"
    ours = query(spark, sf_dir).toPandas()
    theirs = duck(sf_dir).execute(sql).df()
    assert_same_rows(ours, theirs, key, tol=1e-9)
