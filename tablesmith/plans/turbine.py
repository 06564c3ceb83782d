"""Jobs over turbine sensor readings: current table, cleaning, scaling, profiling and checks.

Every job starts from the current readings (one latest version per reading, NaN as NULL) and
takes the folder holding the raw tables. Jobs that publish tables write them under ``out_dir``
(a fresh folder under the session's output root when not given) and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.activations import activation
from tablesmith.operators.linear import fit_linear_per_group
from tablesmith.operators.outliers import (
    drop_outliers,
    iqr_bounds,
    outlier_report as value_report,
    winsorize,
    zscore_flags,
)
from tablesmith.operators.profile import sqrt_histogram
from tablesmith.operators.ranks import _small
from tablesmith.operators.scale import fit_scalers
from tablesmith.operators.splits import validation_split as seeded_validation_split
from tablesmith.operators.stats import column_moments
from tablesmith.operators.versions import clean_nans
from tablesmith.session import cut_lineage, fresh_dir
from tablesmith.sources import store
from tablesmith.sources.delimited import read_delimited, write_delimited
from tablesmith.sources.tables import (
    TURBINE_INPUTS,
    TURBINE_MEASURES,
    current_readings,
    read_table,
    utc_instant,
)

M = TURBINE_MEASURES


def turbine_reading_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the raw readings into a versioned current table, newest ``loaded_at`` per reading."""
    table_dir = table_dir or fresh_dir(spark, "turbine_current")
    raw = clean_nans(read_table(spark, data_dir, "turbine_readings"), M)
    return store.upsert(raw, table_dir, "reading_id", "loaded_at")


def iqr_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor-index IQR fences per measure and the number of values strictly outside them."""
    cur = current_readings(spark, data_dir)
    bounds = iqr_bounds(cur, M)
    fit = {r["column_name"]: r for r in bounds.collect()}
    counts = cur.agg(
        *[
            F.count_if((F.col(c) < F.lit(fit[c]["lower"])) | (F.col(c) > F.lit(fit[c]["upper"]))).alias(c)
            for c in M
            if c in fit
        ]
    ).first()
    rows = [
        (c, int(fit[c]["n"]), fit[c]["q1"], fit[c]["q3"], fit[c]["lower"], fit[c]["upper"], int(counts[c]))
        for c in M
        if c in fit
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, n bigint, q1 double, q3 double, lower double, upper double, outliers bigint",
    )


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL measure value with its IQR outlier flag: the data behind outlier plots."""
    cur = current_readings(spark, data_dir)
    return value_report(cur, ["reading_id"], M, iqr_bounds(cur, M))


def outlier_cleaning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit IQR fences, write the bounds and per-value outlier report, drop rows with any outlier,
    and write the cleaned table; returns the cleaned table as written."""
    out_dir = out_dir or fresh_dir(spark, "outlier_cleaning")
    cur = cut_lineage(current_readings(spark, data_dir))
    bounds = iqr_bounds(cur, M)
    bounds.select("column_name", "lower", "upper").write.mode("errorifexists").parquet(f"{out_dir}/bounds")
    value_report(cur, ["reading_id"], M, bounds).where("is_outlier").write.mode("errorifexists").parquet(
        f"{out_dir}/outliers"
    )
    drop_outliers(cur, M, bounds).write.mode("errorifexists").parquet(f"{out_dir}/cleaned")
    return spark.read.parquet(f"{out_dir}/cleaned")


def winsorize_cleaning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clamp IQR outliers into ``[s[floor(0.05n)], s[floor(0.90n)]]`` per measure, keep every row,
    write the bounds-and-limits table and the cleaned table."""
    out_dir = out_dir or fresh_dir(spark, "winsorize_cleaning")
    cur = cut_lineage(current_readings(spark, data_dir))
    bounds = iqr_bounds(cur, M, limits=(0.05, 0.90))
    bounds.write.mode("errorifexists").parquet(f"{out_dir}/bounds")
    winsorize(cur, M, bounds).write.mode("errorifexists").parquet(f"{out_dir}/cleaned")
    return spark.read.parquet(f"{out_dir}/cleaned")


def scaling_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-max every measure to [0.1, 1], save the fitted min and max, write the scaled table."""
    out_dir = out_dir or fresh_dir(spark, "scaling")
    cur = cut_lineage(current_readings(spark, data_dir))
    scaler = fit_scalers(cur, {c: "minmax" for c in M}, lo=0.1, hi=1.0)
    scaler.save(spark, f"{out_dir}/scaler")
    scaler.transform(cur.select("reading_id", "plant_id", *M)).write.mode("errorifexists").parquet(
        f"{out_dir}/scaled"
    )
    return spark.read.parquet(f"{out_dir}/scaled")


def robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(x - s[floor(n/2)]) / (s[floor(3n/4)] - s[floor(n/4)])`` per measure, rows kept intact."""
    cur = current_readings(spark, data_dir).select("reading_id", *M)
    return fit_scalers(cur, {c: "robust" for c in M}).transform(cur)


def zscore_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each measure with its mean and population sd."""
    cur = current_readings(spark, data_dir).select("reading_id", *M)
    return fit_scalers(cur, {c: "zscore" for c in M}).transform(cur)


INVERSE_METHODS = {
    "height_over_sea_level": "minmax",
    "fall": "minmax",
    "net_fall": "zscore",
    "flow": "zscore",
    "power": "log",
}


def inverse_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each measure by its own method, then restore original units from the fitted state."""
    cur = current_readings(spark, data_dir).select("reading_id", *M)
    scaler = fit_scalers(cur, INVERSE_METHODS, lo=0.1, hi=1.0)
    return scaler.inverse(scaler.transform(cur))


def mean_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each missing measure with the mean of its known values over all current readings."""
    from tablesmith.operators.impute import impute

    cur = current_readings(spark, data_dir).select("reading_id", *M)
    return impute(cur, M, "mean")


def zscore_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag values with population ``|z| > 3``; NULL stays NULL; a zero-sd measure flags nothing."""
    cur = current_readings(spark, data_dir).select("reading_id", *M)
    return zscore_flags(cur, M, 3.0, ddof=0)


def activation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activation and its derivative on z-scored power (population sd)."""
    cur = current_readings(spark, data_dir).where(F.col("power").isNotNull()).select("reading_id", "power")
    m = column_moments(cur, ["power"])["power"]
    v = F.col("v")
    scaled = cur.select(
        "reading_id",
        ((F.col("power") - F.lit(m["mean"])) / F.lit(m["sd_pop"] or float("nan"))).alias("v"),
    )
    return scaled.select(
        "reading_id",
        "v",
        activation(v, "relu").alias("relu"),
        activation(v, "relu", True).alias("relu_d"),
        activation(v, "sigmoid").alias("sigmoid"),
        activation(v, "sigmoid", True).alias("sigmoid_d"),
        activation(v, "tanh").alias("tanh"),
        activation(v, "tanh", True).alias("tanh_d"),
    )


# A fixed, hand-set 4-3-1 network used to check the forward pass: hidden weights per unit,
# hidden thresholds (subtracted), output weights and output threshold.
FORWARD_HIDDEN = [
    (0.2, -0.4, 0.6, 0.5),
    (-0.3, 0.8, 0.1, -0.2),
    (0.5, 0.5, -0.5, 0.9),
]
FORWARD_THRESHOLDS = (0.1, -0.2, 0.3)
FORWARD_OUTPUT = (0.7, -0.4, 0.6)
FORWARD_OUTPUT_THRESHOLD = 0.05


def mlp_forward_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings with the fixed 4-3-1 network on inputs min-max scaled to [0.1, 1]."""
    from tablesmith.operators.mlp import Network, predict_expr

    cur = current_readings(spark, data_dir).dropna(subset=TURBINE_INPUTS)
    scaled = fit_scalers(cur, {c: "minmax" for c in TURBINE_INPUTS}, 0.1, 1.0).transform(cur)
    net = Network(
        weights=[[list(w) for w in FORWARD_HIDDEN], [list(FORWARD_OUTPUT)]],
        thresholds=[list(FORWARD_THRESHOLDS), [FORWARD_OUTPUT_THRESHOLD]],
        activations=["tanh", "linear"],
    )
    return scaled.select("reading_id", predict_expr(net, TURBINE_INPUTS).alias("output"))


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half MSE and MAPE per plant of the fixed formula ``9.81*0.88*flow*net_fall`` against power."""
    from tablesmith.operators.metrics import regression_errors as errors

    cur = current_readings(spark, data_dir).dropna(subset=["flow", "net_fall", "power"])
    pred = cur.withColumn("_z", F.lit(9.81 * 0.88) * F.col("flow") * F.col("net_fall"))
    return errors(pred, "power", "_z", ["plant_id"])


def sqrt_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``floor(sqrt(n))`` equal bins per measure with counts and density."""
    return sqrt_histogram(current_readings(spark, data_dir).select(*M), M)


def plant_power_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: floor-index power quartiles, IQR outlier count, mean power before and after
    winsorizing outliers into ``[s[floor(0.05n)], s[floor(0.90n)]]``."""
    cur = current_readings(spark, data_dir).select("plant_id", "power")
    bounds = iqr_bounds(cur, ["power"], group_cols=["plant_id"], limits=(0.05, 0.90)).drop("column_name")
    plants = read_table(spark, data_dir, "plants").select(
        "plant_id", F.trim(F.col("plant_name")).alias("plant_name")
    )
    joined = cur.where(F.col("power").isNotNull()).join(_small(bounds), on="plant_id")
    flagged = (F.col("power") < F.col("lower")) | (F.col("power") > F.col("upper"))
    after = F.when(flagged, F.least(F.col("hi"), F.greatest(F.col("lo"), F.col("power")))).otherwise(F.col("power"))
    per_plant = joined.groupBy("plant_id").agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("q3").alias("q3"),
        F.count_if(flagged).alias("outliers"),
        F.avg("power").alias("mean_before"),
        F.avg(after).alias("mean_after"),
    )
    return per_plant.join(plants, on="plant_id").select(
        "plant_id", "plant_name", F.col("n").cast("long"), "q1", "q3",
        F.col("outliers").cast("long"), "mean_before", "mean_after",
    )


def approx_power_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per plant power quartiles from one sketch pass (rank error at most ``n/accuracy``) and fences."""
    cur = current_readings(spark, data_dir).where(F.col("power").isNotNull())
    q = cur.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("power", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return q.select(
        "plant_id",
        F.col("n").cast("long"),
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        (q1 - 1.5 * (q3 - q1)).alias("lower_fence"),
        (q3 + 1.5 * (q3 - q1)).alias("upper_fence"),
    )


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant least-squares weights of power on the four inputs, minimum-norm when singular."""
    cur = current_readings(spark, data_dir).dropna(subset=M)
    return fit_linear_per_group(cur, ["plant_id"], TURBINE_INPUTS, "power")


def validation_split(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold out a seeded 20% of the readings measured before 2025-07-01 for validation."""
    cur = current_readings(spark, data_dir).where(F.col("measured_at") < utc_instant(2025, 7, 1))
    return seeded_validation_split(cur.select("reading_id"), "reading_id", fraction, seed)


EXPORT_COLUMNS = ["reading_id", "plant_id", *M]


def delimited_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current readings as tab-separated text with a header and read them back."""
    out_dir = out_dir or fresh_dir(spark, "delimited_export")
    cur = current_readings(spark, data_dir).select(*EXPORT_COLUMNS)
    write_delimited(cur, out_dir, sep="\t")
    back = read_delimited(spark, out_dir, sep="\t", header=True)
    return back.select(
        F.col("reading_id").cast("long"), F.col("plant_id").cast("long"), *[F.col(c) for c in M]
    )



def _network_data(spark: SparkSession, data_dir: str):
    """Complete current readings; test = measured from 2025-07-01; scaler fitted on the rest."""
    cur = cut_lineage(current_readings(spark, data_dir).select("reading_id", "measured_at", *M).dropna(subset=M))
    is_test = F.col("measured_at") >= utc_instant(2025, 7, 1)
    train_rows = cur.where(~is_test)
    scaler = fit_scalers(train_rows, {c: "minmax" for c in M}, 0.1, 1.0)
    return cur, is_test, train_rows, scaler


def _training_rows(train_rows: DataFrame, scaler, seed: int) -> DataFrame:
    """Scaled features and power of the training readings, a seeded fifth of them marked for validation."""
    held = seeded_validation_split(train_rows.select("reading_id"), "reading_id", 0.2, seed)
    inputs = F.array(*[scaler.model_input(c) for c in TURBINE_INPUTS]).alias("features")
    return cut_lineage(held.join(train_rows.select("reading_id", inputs, scaler.column_expr("power").alias("target")), "reading_id"))


def _train_power_network(spark: SparkSession, data_dir: str, epochs: int = 150, seed: int = 42):
    from tablesmith.operators.mlp import train_network

    cur, is_test, train_rows, scaler = _network_data(spark, data_dir)
    data = _training_rows(train_rows, scaler, seed)
    net = train_network(
        data, "features", "target", [4, 9, 5, 1], ["tanh", "tanh", "linear"],
        lr=0.01, momentum=0.8, epochs=epochs, batch=32, split="split", seed=seed, sync_every=50,
        rows_per_shard=16_000,
    )
    return cur, is_test, scaler, net


def mlp_regression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """A 4-9-5-1 network (tanh hidden, linear output, rate 0.01, momentum 0.8, 150 epochs, 20%
    validation) on inputs and power scaled to [0.1, 1] with training limits; predicts power of
    readings measured from 2025-07-01 in kW. Scaler, network, loss history and the prediction
    table are written."""
    from tablesmith.operators.mlp import history_frame, predict_expr

    out_dir = out_dir or fresh_dir(spark, "mlp_regression")
    cur, is_test, scaler, net = _train_power_network(spark, data_dir, seed=seed)
    scaler.save(spark, f"{out_dir}/scaler")
    net.save(spark, f"{out_dir}/model")
    history_frame(spark, net).write.mode("errorifexists").parquet(f"{out_dir}/history")
    scaled_out = predict_expr(net, [scaler.model_input(c) for c in TURBINE_INPUTS])
    predicted = scaler.inverse_expr("power", scaled_out)
    cur.where(is_test).select("reading_id", "power", predicted.alias("predicted_power")).write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def loss_history(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Per epoch and split (train, validation): half MSE and MAPE of the power network, in
    scaled units."""
    from tablesmith.operators.mlp import history_frame

    return history_frame(spark, _train_power_network(spark, data_dir, seed=seed)[3])


#: Units, activation, epochs, learning rate and momentum of each trial; all but the first change one of them.
FIRST_TRIAL = {"units": "4-9-5-1", "activation": "tanh", "epochs": 150, "learning_rate": 0.01, "momentum": 0.8}
TRIAL_CHANGES = {
    "units": ["4-5-1", "4-9-1", "4-13-9-5-1", "4-3-9-5-1"], "epochs": [50, 300], "learning_rate": [0.1, 0.001],
    "momentum": [0.0, 0.4], "activation": ["sigmoid", "linear", "relu"],
}


def network_configuration_trials(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Train the power network under fourteen configurations, all at once on the same rows, and compare their errors on
    the test readings in scaled units. Loss histories and predictions are written per trial."""
    from tablesmith.operators.mlp import NetworkSettings, history_frame, predict_all, train_networks

    out_dir = out_dir or fresh_dir(spark, "network_trials")
    trials = [FIRST_TRIAL] + [FIRST_TRIAL | {name: value} for name, values in TRIAL_CHANGES.items() for value in values]
    cur, is_test, train_rows, scaler = _network_data(spark, data_dir)
    settings = []
    for t in trials:
        units = tuple(map(int, t["units"].split("-")))
        settings.append(NetworkSettings(units, (t["activation"],) * (len(units) - 1), t["learning_rate"], t["momentum"], t["epochs"]))
    networks = train_networks(
        _training_rows(train_rows, scaler, seed), "features", "target", settings, batch=32, split="split", seed=seed, sync_every=50, rows_per_shard=16_000
    )
    histories = [history_frame(spark, net).withColumn("trial", F.lit(k)) for k, net in enumerate(networks, start=1)]
    reduce(DataFrame.unionByName, histories).write.mode("errorifexists").parquet(f"{out_dir}/history")

    test = cur.where(is_test).select(
        "reading_id", scaler.column_expr("power").alias("actual"), F.array(*[scaler.model_input(c) for c in TURBINE_INPUTS]).alias("features")
    )
    predicted = predict_all(networks, test, "features", ["reading_id", "actual"]).withColumn("trial", F.col("network") + 1).drop("network")
    predicted.write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    predicted = spark.read.parquet(f"{out_dir}/predictions")
    miss = F.col("predicted") - F.col("actual")
    errors = predicted.groupBy("trial").agg(
        (F.avg(miss * miss) / 2).alias("half_mse"), (100 * F.avg(F.when(F.col("actual") != 0, F.abs(miss / F.col("actual"))))).alias("mape")
    )
    listed = spark.createDataFrame(
        [(k, *t.values()) for k, t in enumerate(trials, start=1)],
        "trial int, units string, activation string, epochs int, learning_rate double, momentum double",
    )
    finite = F.abs(F.col("half_mse")) < float("inf")
    return listed.join(errors, "trial", "left").select(*listed.columns, *[F.when(finite, F.col(c)).alias(c) for c in ("half_mse", "mape")])


# Reference SQL (DuckDB) for the jobs above, over views named after the tables. CURRENT_READINGS
# is the current table: the newest version per reading with NaN measures as NULL.
CURRENT_READINGS_SQL = """
SELECT reading_id, plant_id, measured_at, loaded_at,
       CASE WHEN isnan(height_over_sea_level) THEN NULL ELSE height_over_sea_level END AS height_over_sea_level,
       CASE WHEN isnan(fall) THEN NULL ELSE fall END AS fall,
       CASE WHEN isnan(net_fall) THEN NULL ELSE net_fall END AS net_fall,
       CASE WHEN isnan(flow) THEN NULL ELSE flow END AS flow,
       CASE WHEN isnan(power) THEN NULL ELSE power END AS power
FROM turbine_readings
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at DESC) = 1
"""

ZSCORE_SCALING_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
s AS (SELECT avg(height_over_sea_level) a, stddev_pop(height_over_sea_level) sa, avg(fall) b, stddev_pop(fall) sb,
             avg(net_fall) c, stddev_pop(net_fall) sc, avg(flow) d, stddev_pop(flow) sd, avg(power) e, stddev_pop(power) se
      FROM cur)
SELECT reading_id,
       (height_over_sea_level - a) / nullif(sa, 0) AS height_over_sea_level,
       (fall - b) / nullif(sb, 0) AS fall,
       (net_fall - c) / nullif(sc, 0) AS net_fall,
       (flow - d) / nullif(sd, 0) AS flow,
       (power - e) / nullif(se, 0) AS power
FROM cur, s
"""

MEAN_IMPUTATION_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL})
SELECT reading_id,
       coalesce(height_over_sea_level, (SELECT avg(height_over_sea_level) FROM cur)) AS height_over_sea_level,
       coalesce(fall, (SELECT avg(fall) FROM cur)) AS fall,
       coalesce(net_fall, (SELECT avg(net_fall) FROM cur)) AS net_fall,
       coalesce(flow, (SELECT avg(flow) FROM cur)) AS flow,
       coalesce(power, (SELECT avg(power) FROM cur)) AS power
FROM cur
"""

ROBUST_SCALING_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
v AS (UNPIVOT (SELECT height_over_sea_level, fall, net_fall, flow, power FROM cur)
      ON COLUMNS(*) INTO NAME column_name VALUE x),
s AS (SELECT column_name, list_sort(list(x)) xs, count(x) n FROM v GROUP BY column_name),
q AS (SELECT column_name, xs[floor(0.5 * n)::BIGINT + 1] med,
             xs[floor(0.75 * n)::BIGINT + 1] - xs[floor(0.25 * n)::BIGINT + 1] iqr FROM s)
SELECT reading_id,
  (height_over_sea_level - (SELECT med FROM q WHERE column_name = 'height_over_sea_level'))
    / nullif((SELECT iqr FROM q WHERE column_name = 'height_over_sea_level'), 0) AS height_over_sea_level,
  (fall - (SELECT med FROM q WHERE column_name = 'fall')) / nullif((SELECT iqr FROM q WHERE column_name = 'fall'), 0) AS fall,
  (net_fall - (SELECT med FROM q WHERE column_name = 'net_fall')) / nullif((SELECT iqr FROM q WHERE column_name = 'net_fall'), 0) AS net_fall,
  (flow - (SELECT med FROM q WHERE column_name = 'flow')) / nullif((SELECT iqr FROM q WHERE column_name = 'flow'), 0) AS flow,
  (power - (SELECT med FROM q WHERE column_name = 'power')) / nullif((SELECT iqr FROM q WHERE column_name = 'power'), 0) AS power
FROM cur
"""

ZSCORE_OUTLIER_FLAGS_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
s AS (SELECT avg(height_over_sea_level) a, stddev_pop(height_over_sea_level) sa, avg(fall) b, stddev_pop(fall) sb,
             avg(net_fall) c, stddev_pop(net_fall) sc, avg(flow) d, stddev_pop(flow) sd, avg(power) e, stddev_pop(power) se
      FROM cur)
SELECT reading_id,
       CASE WHEN height_over_sea_level IS NULL THEN NULL WHEN sa = 0 THEN false
            ELSE abs(height_over_sea_level - a) / sa > 3 END AS height_over_sea_level,
       CASE WHEN fall IS NULL THEN NULL WHEN sb = 0 THEN false ELSE abs(fall - b) / sb > 3 END AS fall,
       CASE WHEN net_fall IS NULL THEN NULL WHEN sc = 0 THEN false ELSE abs(net_fall - c) / sc > 3 END AS net_fall,
       CASE WHEN flow IS NULL THEN NULL WHEN sd = 0 THEN false ELSE abs(flow - d) / sd > 3 END AS flow,
       CASE WHEN power IS NULL THEN NULL WHEN se = 0 THEN false ELSE abs(power - e) / se > 3 END AS power
FROM cur, s
"""

IQR_OUTLIER_BOUNDS_SQL = f"""
WITH cur AS ({CURRENT_READINGS_SQL}),
v AS (UNPIVOT (SELECT height_over_sea_level, fall, net_fall, flow, power FROM cur)
      ON COLUMNS(*) INTO NAME column_name VALUE x),
s AS (SELECT column_name, list_sort(list(x)) xs, count(x) n FROM v GROUP BY column_name),
q AS (SELECT column_name, n, xs[floor(0.25 * n)::BIGINT + 1] q1, xs[floor(0.75 * n)::BIGINT + 1] q3 FROM s),
f AS (SELECT column_name, n, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, f.n::BIGINT AS n, q1, q3, lower, upper,
       count(*) FILTER (WHERE v.x < lower OR v.x > upper)::BIGINT AS outliers
FROM f JOIN v USING (column_name)
GROUP BY ALL
"""

TURBINE_READING_UPSERT_SQL = CURRENT_READINGS_SQL
