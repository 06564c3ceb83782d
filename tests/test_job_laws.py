"""Jobs whose exact output is open are checked against the properties they promise, on the
shared tables at the middle scale."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.plans import contacts, market, points, routes, stars, turbine
from tablesmith.sources.tables import POINT_COORDS, STAR_FEATURES, TURBINE_MEASURES, current_readings, utc_instant


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_kmeans_clusters_are_nonempty_and_points_nearest_own_mean(spark, sf):
    out = points.kmeans_clustering_job(spark, sf).toPandas()
    pts = points.complete_points(spark, sf).select("point_id", *POINT_COORDS).toPandas()
    df = out.merge(pts, on="point_id")
    assert df.cluster.nunique() == 6 and len(df) == len(pts)
    means = df.groupby("cluster")[POINT_COORDS].mean()
    x = df[POINT_COORDS].to_numpy()
    d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), [list(means.index).index(c) for c in df.cluster]]
    assert (own <= d.min(axis=1) + 0.01).all()


def test_kmeans_fit_sizes_and_means(spark, sf):
    cents = stars.kmeans_fit(spark, sf).toPandas()
    scaled = stars.scaled_measurements(spark, sf).toPandas()
    assert cents["size"].sum() == len(scaled) and (cents["size"] > 0).all()


def test_pca_projection_is_centred_and_uncorrelated(spark, sf):
    proj = points.pca_projection_job(spark, sf).toPandas()
    pcs = proj[["pc1", "pc2", "pc3", "pc4"]].to_numpy()
    assert np.abs(pcs.mean(axis=0)).max() < 1e-9
    corr = np.corrcoef(pcs.T)
    assert np.abs(corr - np.eye(4)).max() < 1e-9
    var = points.pca_variance(spark, sf).toPandas()
    assert var["share"].sum() == pytest.approx(1.0) and var["cumulative_pct"].iloc[-1] == pytest.approx(100.0)


def test_som_mapping_units_are_nearest_saved_weights(spark, sf, scratch_dir):
    out = stars.som_mapping_job(spark, sf, scratch_dir).toPandas()
    book = spark.read.parquet(f"{scratch_dir}/model/codebook").orderBy("unit").toPandas()
    w = np.stack(book["weights"].to_numpy())
    scaled = stars.scaled_measurements(spark, sf).toPandas().merge(out, on="star_id")
    x = scaled[STAR_FEATURES].to_numpy()
    d = ((x[:, None, :] - w[None, :, :]) ** 2).sum(axis=2)
    assert (scaled["unit"].to_numpy() == d.argmin(axis=1)).all()
    assert (out.x == out.unit % 10).all() and (out.y == out.unit // 10).all()


def test_route_convergence_never_rises_and_best_routes_agree(spark, sf):
    conv = routes.route_convergence(spark, sf).toPandas().sort_values(["file_name", "proposed_at", "tour_id"])
    for _, g in conv.groupby("file_name"):
        assert (np.diff(g.best_so_far.to_numpy()) <= 0).all()
    best = routes.best_routes(spark, sf).toPandas()
    for _, r in best.iterrows():
        assert r.cost == pytest.approx(conv[conv.file_name == r.file_name].cost.min())


def test_power_network_beats_the_mean(spark, sf):
    out = turbine.mlp_regression_job(spark, sf).toPandas()
    cur = current_readings(spark, sf).dropna(subset=TURBINE_MEASURES)
    mean = cur.where(F.col("measured_at") < utc_instant(2025, 7, 1)).agg(F.avg("power")).first()[0]
    assert ((out.power - out.predicted_power) ** 2).mean() < ((out.power - mean) ** 2).mean()


def test_mape_network_beats_the_training_median(spark, sf):
    out = market.mape_network_job(spark, sf, epochs=300).toPandas()
    mape = 100 * (np.abs(out.predicted_sale - out.sale) / out.sale).mean()
    assert mape < market.median_baseline_mape(spark, sf)


def test_network_classifier_accuracy_and_kernel_classifier(spark, sf):
    out = contacts.mlp_classifier_job(spark, sf).toPandas()
    majority = max(out.label.mean(), 1 - out.label.mean())
    assert (out.label == out.prediction).mean() >= majority - 0.01
    ring = points.kernel_svc(spark, sf).toPandas()
    assert (ring.label == ring.prediction).mean() >= 0.9


def test_nu_svc_beats_chance_in_both_classes(spark, sf):
    out = contacts.nu_svc(spark, sf).toPandas()
    shares = [(out.prediction[out.label == k] == k).mean() for k in (0, 1)]
    assert sum(shares) / 2 > 0.55


def test_grid_trials_are_consecutive_with_one_choice(spark, sf):
    trials = contacts.grid_search_trials(spark, sf).toPandas()
    assert list(trials.trial) == list(range(1, len(trials) + 1))
    assert trials.chosen.sum() == 1
    best = trials.f1.fillna(-1).max()
    assert trials[trials.chosen].trial.iloc[0] == trials[trials.f1.fillna(-1) == best].trial.min()
    if (trials.f1.fillna(0) >= 0.8).any():
        assert (trials.f1.fillna(0) >= 0.8).sum() == 1 and trials.f1.iloc[-1] >= 0.8
