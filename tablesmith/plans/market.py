"""Jobs over weekly store marketing figures: imputation, scaling, outliers, profiling and sales models.

``market_weeks`` has one row per week id; a store may report several rows for one week and some
figures are NULL. Every job reads the folder that holds the raw tables. Statistics skip NULLs;
models use the complete rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.impute import impute
from tablesmith.operators.learning import learning_curve as ridge_learning_curve
from tablesmith.operators.linear import LinearModel, fit_linear
from tablesmith.operators.mlp import history_frame, predict_expr, train_network
from tablesmith.operators.outliers import iqr_bounds, iqr_flags, zscore_filter
from tablesmith.operators.profile import fd_histogram, normal_curve as fitted_normal_curve
from tablesmith.operators.profile import sqrt_histogram, summary_stats
from tablesmith.operators.scale import fit_scalers
from tablesmith.operators.splits import validation_split
from tablesmith.operators.stats import column_moments, quantile_table
from tablesmith.session import fresh_dir
from tablesmith.sources.tables import MARKET_COLUMNS, MARKET_FEATURES, read_table, utc_instant

GAPPY = ["radio", "online_ads_spending", "sale"]
RIDGE_ALPHA = 0.8
CURVE_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)


def _weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_weeks")


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks with all seven features and the sale known."""
    return _weeks(spark, data_dir).dropna(subset=MARKET_COLUMNS)


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill NULL radio, online ads and sale figures with each column's median of known values."""
    weeks = _weeks(spark, data_dir).select("week_id", *GAPPY)
    return impute(weeks, GAPPY, "median")


MIXED_METHODS = {
    "in_store_spending": "minmax",
    "tv_spending": "minmax",
    "radio": "minmax",
    "online_ads_spending": "minmax",
    "price": "zscore",
    "sale": "log",
}


def mixed_column_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max the spending columns to [0, 1], z-score the price, log the sale; pass the rest."""
    weeks = _weeks(spark, data_dir).select("week_id", *MARKET_COLUMNS)
    return fit_scalers(weeks, MIXED_METHODS, 0.0, 1.0).transform(weeks)


def linear_iqr_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per figure, flag values outside fences from linearly interpolated quartiles."""
    weeks = _weeks(spark, data_dir).select("week_id", *MARKET_COLUMNS)
    bounds = iqr_bounds(weeks, MARKET_COLUMNS, rule="linear")
    return iqr_flags(weeks, MARKET_COLUMNS, bounds)


def sample_zscore_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep weeks whose every known figure lies within 3 sample standard deviations of its mean."""
    weeks = _weeks(spark, data_dir).select("week_id", "store_id", "week_start", *MARKET_COLUMNS)
    return zscore_filter(weeks, MARKET_COLUMNS, 3.0, ddof=1)


def assemble_features(df: DataFrame, id_col: str, columns: list[str], label: str | None = None) -> DataFrame:
    """``(id, features ARRAY<DOUBLE>, label)``: the label defaults to the last listed column.

    Rows with a NULL among the listed columns are left out.
    """
    label = label or columns[-1]
    features = [c for c in columns if c != label]
    complete = df.dropna(subset=[*features, label])
    return complete.select(
        id_col,
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market weeks as a seven-figure features array and the sale as label."""
    return assemble_features(_weeks(spark, data_dir), "week_id", MARKET_COLUMNS)


def distribution_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary statistics and fitted normal curves of each figure; return its
    Freedman-Diaconis histogram (also written)."""
    out_dir = out_dir or fresh_dir(spark, "distribution_profile")
    weeks = _weeks(spark, data_dir).select(*MARKET_COLUMNS)
    summary_stats(weeks, MARKET_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    fitted_normal_curve(weeks, MARKET_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/normal_curve")
    fd_histogram(weeks, MARKET_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/histogram")
    return spark.read.parquet(f"{out_dir}/histogram")


def normal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """101 points of each figure's fitted normal density (mean, sample sd) across its range."""
    return fitted_normal_curve(_weeks(spark, data_dir).select(*MARKET_COLUMNS), MARKET_COLUMNS)


def scaled_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-max each figure to [0, 1], fill gaps with the scaled mean, then summarise every column.

    The square-root-rule density histogram of the filled columns is written beside the summary.
    """
    out_dir = out_dir or fresh_dir(spark, "scaled_profile")
    weeks = _weeks(spark, data_dir).select(*MARKET_COLUMNS)
    scaled = fit_scalers(weeks, {c: "minmax" for c in MARKET_COLUMNS}, 0.0, 1.0).transform(weeks)
    filled = impute(scaled, MARKET_COLUMNS, "mean")
    sqrt_histogram(filled, MARKET_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/histogram")
    return summary_stats(filled, MARKET_COLUMNS)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and its least-squares prediction from all seven figures, with TV spend and price."""
    complete = _complete(spark, data_dir)
    model = fit_linear(complete, MARKET_FEATURES, "sale")
    return model.transform(complete.select("week_id", "tv_spending", "price", "sale", *MARKET_FEATURES)).select(
        "week_id", "tv_spending", "price", "sale", "prediction"
    )


def saved_model_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit least squares on weeks before 2025, save it, then load it in a new session (isolated
    configuration and views over the same cluster) and score the weeks from 2025 on."""
    out_dir = out_dir or fresh_dir(spark, "saved_sales_model")
    weeks = _weeks(spark, data_dir)
    cutoff = utc_instant(2025, 1, 1)
    train = weeks.where(F.col("week_start") < cutoff).dropna(subset=MARKET_COLUMNS)
    fit_linear(train, MARKET_FEATURES, "sale").save(spark, f"{out_dir}/model")

    scoring = spark.newSession()
    model = LinearModel.load(scoring, f"{out_dir}/model")
    newer = _weeks(scoring, data_dir).where(F.col("week_start") >= utc_instant(2025, 1, 1))
    newer = newer.dropna(subset=MARKET_FEATURES)
    return model.transform(newer, "prediction").select("week_id", "prediction")


def ridge_regression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ridge weights (alpha 0.8, features as given) of sale on the seven figures, one row per
    feature and one for the intercept; the five-fold learning curve is written beside them."""
    out_dir = out_dir or fresh_dir(spark, "ridge_regression")
    complete = _complete(spark, data_dir)
    model = fit_linear(complete, MARKET_FEATURES, "sale", alpha=RIDGE_ALPHA)
    ridge_learning_curve(
        complete, MARKET_FEATURES, "sale", "week_id", 5, CURVE_FRACTIONS, RIDGE_ALPHA
    ).write.mode("errorifexists").parquet(f"{out_dir}/learning_curve")
    rows = [(f, w) for f, w in zip(model.features, model.weights)] + [("(intercept)", model.intercept)]
    return spark.createDataFrame(rows, "feature string, weight double")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test MAPE (fractions) of the ridge sales model by training size and fold."""
    complete = _complete(spark, data_dir)
    return ridge_learning_curve(complete, MARKET_FEATURES, "sale", "week_id", 5, CURVE_FRACTIONS, RIDGE_ALPHA)


def mape_network_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 900, seed: int = 42
) -> DataFrame:
    """A 7-7-1 tanh network trained on MAPE (rate 1e-4, momentum 0.6, up to 900 epochs, 20% of
    the training weeks held for validation) predicts the sale of weeks from 2025-07-01 on.

    Features are min-max scaled on the training weeks. The model, the scaler and the per-epoch
    loss history are written under ``out_dir``.
    """
    out_dir = out_dir or fresh_dir(spark, "mape_network")
    complete = _complete(spark, data_dir).where(F.col("sale") > 0)
    is_test = F.col("week_start") >= utc_instant(2025, 7, 1)
    train_rows = complete.where(~is_test)
    scaler = fit_scalers(train_rows, {c: "minmax" for c in MARKET_FEATURES}, 0.0, 1.0)
    scaler.save(spark, f"{out_dir}/scaler")
    features = F.array(*[scaler.model_input(c) for c in MARKET_FEATURES]).alias("features")
    train = validation_split(train_rows.select("week_id", "sale"), "week_id", 0.2, seed)
    train = train.join(train_rows.select("week_id", features), "week_id")
    mean_sale = column_moments(train.where(F.col("split") == "train"), ["sale"])["sale"]["mean"]
    net = train_network(
        train, "features", "sale", [len(MARKET_FEATURES), 7, 1], ["tanh", "linear"],
        lr=1e-4, momentum=0.6, epochs=epochs, batch=32, loss="mape", split="split", seed=seed,
        sync_every=50, label_scale=mean_sale, patience=150,
    )
    net.save(spark, f"{out_dir}/model")
    history_frame(spark, net).write.mode("errorifexists").parquet(f"{out_dir}/history")
    test = complete.where(is_test).select("week_id", "sale", *MARKET_FEATURES)
    scaled = [scaler.model_input(c) for c in MARKET_FEATURES]
    return test.select("week_id", "sale", predict_expr(net, scaled).alias("predicted_sale"))


def median_baseline_mape(spark: SparkSession, data_dir: str) -> float:
    """Test MAPE of always predicting the training median sale: the bar the network must clear."""
    complete = _complete(spark, data_dir).where(F.col("sale") > 0)
    is_test = F.col("week_start") >= utc_instant(2025, 7, 1)
    med = quantile_table(complete.where(~is_test), ["sale"], {"m": 0.5}, "median").first()["m"]
    row = complete.where(is_test).agg(F.avg(F.abs(F.lit(med) - F.col("sale")) / F.col("sale")).alias("e")).first()
    return math.nan if row["e"] is None else 100.0 * row["e"]


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
MEDIAN_IMPUTATION_SQL = """
SELECT week_id,
       coalesce(radio, (SELECT median(radio) FROM market_weeks)) AS radio,
       coalesce(online_ads_spending, (SELECT median(online_ads_spending) FROM market_weeks)) AS online_ads_spending,
       coalesce(sale, (SELECT median(sale) FROM market_weeks)) AS sale
FROM market_weeks
"""

MIXED_COLUMN_SCALING_SQL = """
WITH s AS (
  SELECT min(in_store_spending) a0, max(in_store_spending) a1, min(tv_spending) b0, max(tv_spending) b1,
         min(radio) c0, max(radio) c1, min(online_ads_spending) d0, max(online_ads_spending) d1,
         avg(price) pm, stddev_pop(price) ps
  FROM market_weeks)
SELECT week_id,
       (in_store_spending - a0) / nullif(a1 - a0, 0) AS in_store_spending,
       discount,
       (tv_spending - b0) / nullif(b1 - b0, 0) AS tv_spending,
       stock_rate,
       (price - pm) / nullif(ps, 0) AS price,
       (radio - c0) / nullif(c1 - c0, 0) AS radio,
       (online_ads_spending - d0) / nullif(d1 - d0, 0) AS online_ads_spending,
       CASE WHEN sale > 0 THEN ln(sale) END AS sale
FROM market_weeks, s
"""

LINEAR_IQR_OUTLIER_FLAGS_SQL = """
WITH q AS (
  SELECT column_name, quantile_cont(v, 0.25) q1, quantile_cont(v, 0.75) q3
  FROM (UNPIVOT (SELECT in_store_spending, discount, tv_spending, stock_rate, price, radio,
                        online_ads_spending, sale FROM market_weeks)
        ON COLUMNS(*) INTO NAME column_name VALUE v)
  GROUP BY column_name),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) lo, q3 + 1.5 * (q3 - q1) hi FROM q)
SELECT week_id,
  (SELECT in_store_spending < lo OR in_store_spending > hi FROM f WHERE column_name = 'in_store_spending') AS in_store_spending,
  (SELECT discount < lo OR discount > hi FROM f WHERE column_name = 'discount') AS discount,
  (SELECT tv_spending < lo OR tv_spending > hi FROM f WHERE column_name = 'tv_spending') AS tv_spending,
  (SELECT stock_rate < lo OR stock_rate > hi FROM f WHERE column_name = 'stock_rate') AS stock_rate,
  (SELECT price < lo OR price > hi FROM f WHERE column_name = 'price') AS price,
  (SELECT radio < lo OR radio > hi FROM f WHERE column_name = 'radio') AS radio,
  (SELECT online_ads_spending < lo OR online_ads_spending > hi FROM f WHERE column_name = 'online_ads_spending') AS online_ads_spending,
  (SELECT sale < lo OR sale > hi FROM f WHERE column_name = 'sale') AS sale
FROM market_weeks
"""

FEATURE_ASSEMBLY_SQL = """
SELECT week_id,
       [in_store_spending, discount, tv_spending, stock_rate, price, radio, online_ads_spending]::DOUBLE[] AS features,
       sale::DOUBLE AS label
FROM market_weeks
WHERE in_store_spending IS NOT NULL AND discount IS NOT NULL AND tv_spending IS NOT NULL
  AND stock_rate IS NOT NULL AND price IS NOT NULL AND radio IS NOT NULL
  AND online_ads_spending IS NOT NULL AND sale IS NOT NULL
"""

NORMAL_CURVE_SQL = """
WITH v AS (
  UNPIVOT (SELECT in_store_spending, discount, tv_spending, stock_rate, price, radio, online_ads_spending, sale
           FROM market_weeks) ON COLUMNS(*) INTO NAME column_name VALUE x),
s AS (SELECT column_name, min(x) mn, max(x) mx, avg(x) m, stddev_samp(x) sd FROM v GROUP BY column_name)
SELECT column_name, i::INTEGER AS i, mn + i * (mx - mn) / 100 AS x,
       exp(-pow(mn + i * (mx - mn) / 100 - m, 2) / (2 * sd * sd)) / (sd * sqrt(2 * pi())) AS density
FROM s, range(0, 101) r(i)
WHERE mx > mn AND sd > 0
"""
