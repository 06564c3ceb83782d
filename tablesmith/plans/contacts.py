"""Jobs over bank marketing contacts: current table, encoding, splits, scoring and evaluation.

Contacts receive corrections (same ``contact_id``, later ``loaded_at``); the current view keeps the
newest version. Ordered splits follow ``(contacted_at, contact_id)``; random splits and folds follow
the seeded hash of ``contact_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.encode import EncodingTable, detect_categorical, fit_label_encoding
from tablesmith.operators.impute import impute
from tablesmith.operators.linear import LinearModel, fit_linear, grouped_moment_sums, solve_moment_sums
from tablesmith.operators.metrics import auc, confusion_metrics, f1_score, roc_points as roc_table, threshold
from tablesmith.operators.mlp import predict_all, predict_expr, train_network
from tablesmith.operators.scale import fit_scalers
from tablesmith.operators.svm import SvcSettings, f1_scores, fit_svc, fit_svcs, grid_values
from tablesmith.operators.profile import summary_stats as column_summary
from tablesmith.operators.splits import kfold, ordered_split as time_split, position_folds, random_split as seeded_split
from tablesmith.session import cut_lineage, fresh_dir
from tablesmith.sources import store
from tablesmith.sources.tables import (
    CONTACT_CATEGORIES,
    CONTACT_NUMERIC,
    current_contacts,
    labelled_contacts,
    normalised_label,
    read_table,
    utc_instant,
)

ORDER = ["contacted_at", "contact_id"]
UPSERT_COLUMNS = [
    "contact_id", "client_id", "branch_id", "contacted_at", "loaded_at", "age", "job", "marital",
    "education", "duration", "campaign", "pdays", "previous", "poutcome", "y",
]
NORMALISED_TEXT = ["job", "marital", "education", "y"]


def contact_score() -> Column:
    """The fixed linear contact score used for monitoring and stream scoring."""
    success = F.when(F.lower(F.trim(F.col("poutcome"))) == "success", F.lit(1.0)).otherwise(F.lit(0.0))
    return (
        F.lit(-0.3)
        + F.lit(0.0011) * F.col("duration")
        - F.lit(0.04) * F.col("euribor3m")
        + F.lit(0.25) * success
        - F.lit(0.01) * F.col("campaign")
    )


def contact_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge raw contacts into a versioned current table: newest version per contact, with
    ``job``, ``marital``, ``education`` and ``y`` trimmed and lower-cased."""
    table_dir = table_dir or fresh_dir(spark, "contacts_current")
    raw = read_table(spark, data_dir, "bank_contacts").select(*UPSERT_COLUMNS)
    normal = raw.withColumns({c: F.lower(F.trim(F.col(c))) for c in NORMALISED_TEXT})
    return store.upsert(normal, table_dir, "contact_id", "loaded_at")


DETECT_EXCLUDE = {"contact_id", "client_id", "contacted_at", "loaded_at"}


def categorical_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of all raw contacts: numeric, missing (NULL or 'unknown') and text cell counts."""
    raw = read_table(spark, data_dir, "bank_contacts")
    cols = [c for c in raw.columns if c not in DETECT_EXCLUDE]
    return detect_categorical(raw, cols, ("unknown",))


def _encoding(spark: SparkSession, data_dir: str, others: Sequence[str] = ()):
    """Current contacts with their categories and the ``others``, and the codes of the categories."""
    cur = cut_lineage(current_contacts(spark, data_dir).select(*ORDER, *CONTACT_CATEGORIES, *others))
    return cur, fit_label_encoding(cur, CONTACT_CATEGORIES, ORDER, ("unknown",))


#: Codes of a contact column are broadcast up to this size, whatever the number of contacts.
BROADCAST_CODES = 4_000_000


def label_encoding_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Detect categorical columns, fit first-seen codes, write the mapping and the encoded table."""
    out_dir = out_dir or fresh_dir(spark, "label_encoding")
    cur, enc = _encoding(spark, data_dir, CONTACT_NUMERIC)
    detect_categorical(cur, CONTACT_CATEGORIES + CONTACT_NUMERIC).write.mode("errorifexists").parquet(
        f"{out_dir}/detection"
    )
    enc.mapping().write.mode("errorifexists").parquet(f"{out_dir}/mapping")
    encoded = enc.transform(cur.select("contact_id", *CONTACT_CATEGORIES), BROADCAST_CODES)
    encoded.select("contact_id", *CONTACT_CATEGORIES).write.mode("errorifexists").parquet(f"{out_dir}/encoded")
    return spark.read.parquet(f"{out_dir}/encoded")


def encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token-to-code mapping of the contact encoding, with the imputed code of 'unknown'."""
    return _encoding(spark, data_dir)[1].mapping()


REUSED_CATEGORIES = [c for c in CONTACT_CATEGORIES if c != "y"]


def encoding_reuse_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the codes of contacts before July 2025, load them in a new session and encode the contacts since
    then. Tokens that the earlier contacts never held become NULL and are reported with their counts."""
    out_dir = out_dir or fresh_dir(spark, "encoding_reuse")
    start = utc_instant(2025, 7, 1)
    earlier = current_contacts(spark, data_dir).where(F.col("contacted_at") < start)
    fit_label_encoding(earlier, REUSED_CATEGORIES, ORDER).save(f"{out_dir}/encoding")

    later_session = spark.newSession()
    encoding = EncodingTable.load(later_session, f"{out_dir}/encoding")
    later = current_contacts(later_session, data_dir).where(F.col("contacted_at") >= start).select("contact_id", *REUSED_CATEGORIES)
    later = cut_lineage(later)
    encoding.unseen(later).write.mode("errorifexists").parquet(f"{out_dir}/unseen_tokens")
    encoding.transform(later).write.mode("errorifexists").parquet(f"{out_dir}/encoded")
    return spark.read.parquet(f"{out_dir}/encoded")


MODE_COLUMNS = ["job", "marital", "education", "housing", "loan", "age"]


def mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories (NULL or 'unknown') with the most frequent known value, ties smallest."""
    cur = current_contacts(spark, data_dir).select("contact_id", *MODE_COLUMNS)
    return impute(cur, MODE_COLUMNS, "mode", ("unknown",))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min, max, mean and sample sd of each numeric contact column."""
    return column_summary(current_contacts(spark, data_dir), CONTACT_NUMERIC)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 80% of current contacts by (contacted_at, contact_id) train, the rest test."""
    cur = current_contacts(spark, data_dir).select("contact_id", "contacted_at")
    return time_split(cur, ORDER, 0.8)


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exactly floor(0.8n) current contacts train, chosen by the seeded hash of contact_id."""
    cur = current_contacts(spark, data_dir).select("contact_id")
    return seeded_split(cur, "contact_id", 0.8, seed)


def kfold_assign(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Five seeded folds of floor(n/5) contacts each; leftovers get fold -1 (always train)."""
    cur = current_contacts(spark, data_dir).select("contact_id")
    return kfold(cur, "contact_id", 5, seed)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_contacts(spark, data_dir).withColumn("label", normalised_label())
    return cur.where(F.col("label").isNotNull()).withColumn("score", contact_score())


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch confusion counts and ratios of the fixed score thresholded at 0.5."""
    scored = _scored(spark, data_dir).withColumn("prediction", threshold("score", 0.5))
    return confusion_metrics(scored, "label", "prediction", ["branch_id"])


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the fixed score: one per distinct score plus (0, 0)."""
    return roc_table(_scored(spark, data_dir), "label", "score")


def utc_month_start(col: str) -> Column:
    """First instant of the UTC calendar month of a timestamp, independent of the session zone."""
    local = F.to_utc_timestamp(F.col(col), F.current_timezone())
    return F.from_utc_timestamp(F.date_trunc("month", local), F.current_timezone())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid ROC area of the fixed score per UTC month of contact."""
    scored = _scored(spark, data_dir).withColumn("month_start", utc_month_start("contacted_at"))
    return auc(scored, "label", "score", ["month_start"])


def _ordered_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["contact_id", "contacted_at", "label", *CONTACT_NUMERIC]
    return cut_lineage(time_split(cut_lineage(labelled_contacts(spark, data_dir).select(*cols)), ORDER, 0.8))


def linear_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least squares on the first 80% by time, thresholded at 0.5 on the rest: confusion counts,
    ratios and ROC area in one row; the model and the test ROC points are written."""
    out_dir = out_dir or fresh_dir(spark, "linear_classifier")
    data = _ordered_labelled(spark, data_dir)
    model = fit_linear(data.where(F.col("split") == "train"), CONTACT_NUMERIC, "label")
    model.save(spark, f"{out_dir}/model")
    test = model.transform(data.where(F.col("split") == "test"), "score").withColumn(
        "prediction", threshold("score", 0.5)
    )
    roc_table(test, "label", "score").write.mode("errorifexists").parquet(f"{out_dir}/roc")
    metrics = confusion_metrics(test, "label", "prediction")
    area = auc(test, "label", "score").select("auc")
    return metrics.withColumn("auc", F.lit(area.first()["auc"]).cast("double"))


def cross_val_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Out-of-fold least-squares scores: fold = position mod 5 along (contacted_at, contact_id);
    each fold is scored by the model fitted on the other folds."""
    cols = ["contact_id", "contacted_at", "label", *CONTACT_NUMERIC]
    data = position_folds(labelled_contacts(spark, data_dir).select(*cols), ORDER, k)
    sums, sx, sy = grouped_moment_sums(data, CONTACT_NUMERIC, "label", ["fold"])
    models: dict[int, LinearModel] = {}
    for f in range(k):
        others = [m for (g,), m in sums.items() if g != f]
        if not others:
            continue
        total = others[0]
        for m in others[1:]:
            total = total + m
        models[f] = solve_moment_sums(total, CONTACT_NUMERIC, sx, sy)
    score = F.lit(None).cast("double")
    for f, model in models.items():
        score = F.when(F.col("fold") == f, model.predict_expr()).otherwise(score)
    out = data.withColumn("score", score)
    return out.select("contact_id", "fold", "score", threshold("score", 0.5).alias("prediction"))



SVM_GRID_C = (0.1, 1.0, 10.0)
SVM_GRID_GAMMA = (0.1, 1.0)
SVM_GRID_DEGREE = (2, 3)
F1_TARGET = 0.8


def _svm_data(spark: SparkSession, data_dir: str):
    """Labelled contacts split 80/20 in time order, features z-scored on the training part."""
    data = _ordered_labelled(spark, data_dir)
    train = data.where(F.col("split") == "train")
    scaler = fit_scalers(train, {c: "zscore" for c in CONTACT_NUMERIC})
    scaled = data.withColumns({c: scaler.model_input(c) for c in CONTACT_NUMERIC})
    return scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test")


def linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-margin linear SVC (C = 1, intercept) on z-scored features; labels +1/-1; decision
    value and 0/1 class per held-out contact."""
    train, test = _svm_data(spark, data_dir)
    model = fit_svc(train, CONTACT_NUMERIC, "label", c=1.0)
    scored = model.predict(test, ["contact_id", "label"])
    return scored.select(
        "contact_id",
        F.when(F.col("label") == 1, F.lit(1)).otherwise(F.lit(-1)).alias("label"),
        "decision",
        F.col("prediction").cast("int"),
    )


def nu_svc(spark: SparkSession, data_dir: str, nu: float = 0.7, seed: int = 42) -> DataFrame:
    """nu-SVC (nu = 0.7, kernel ``(u.v)^3``, both classes weighing the same) scored on held-out contacts."""
    train, test = _svm_data(spark, data_dir)
    model = fit_svc(train, CONTACT_NUMERIC, "label", nu=nu, kernel="poly", degree=3, class_weight="balanced", seed=seed)
    scored = model.predict(test, ["contact_id", "label"])
    return scored.select("contact_id", F.col("label").cast("int"), "decision", F.col("prediction").cast("int"))


def _run_trials(train: DataFrame, test: DataFrame, settings, seed: int):
    """Fit one balanced polynomial-kernel SVC per setting, all in the same passes, and score them by test F1.
    Trials behind the first that reaches the target are left out; returns (trial rows, models by trial, best trial)."""
    wanted = [SvcSettings(c=c, kernel="poly", gamma=gamma, degree=degree, class_weight="balanced") for c, gamma, degree in settings]
    fitted = fit_svcs(train, CONTACT_NUMERIC, "label", wanted, landmarks=100, seed=seed)
    rows = []
    for trial, ((c, gamma, degree), f1) in enumerate(zip(settings, f1_scores(fitted, test, "label"), strict=True), start=1):
        rows.append((trial, float(c), float(gamma), int(degree), f1))
        if f1 is not None and f1 >= F1_TARGET:
            break
    best = max(rows, key=lambda r: (-1.0 if r[4] is None else r[4], -r[0]))[0]
    return [(*r, r[0] == best) for r in rows], dict(enumerate(fitted, start=1)), best


TRIALS_SCHEMA = "trial int, c double, gamma double, degree int, f1 double, chosen boolean"


def grid_search_trials(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Every grid point (C outermost, then gamma, then degree) until one reaches F1 0.8; the
    chosen (first best) model is saved."""
    out_dir = out_dir or fresh_dir(spark, "svm_grid_search")
    train, test = _svm_data(spark, data_dir)
    grid = [(c, g, d) for c in SVM_GRID_C for g in SVM_GRID_GAMMA for d in SVM_GRID_DEGREE]
    rows, models, best = _run_trials(train, test, grid, seed)
    models[best].save(spark, f"{out_dir}/model")
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def random_settings(seed: int, count: int = 10):
    """Seeded uniform draws of C and gamma from 0.1..100 by 0.1 and degree from 2..5."""
    rng = np.random.default_rng(seed)
    steps = grid_values(0.1, 100.0, 0.1)
    return [(steps[int(rng.integers(len(steps)))], steps[int(rng.integers(len(steps)))], int(rng.integers(2, 6)))
            for _ in range(count)]


def random_search_trials(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Up to ten seeded random settings, stopping at the first with test F1 >= 0.8."""
    train, test = _svm_data(spark, data_dir)
    rows, _, _ = _run_trials(train, test, random_settings(seed), seed)
    return spark.createDataFrame(rows, TRIALS_SCHEMA)


def svm_tuning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Random search to the F1 target; the chosen model is saved, the trials, test metrics and
    ROC points are written; returns label and predicted class per test contact."""
    out_dir = out_dir or fresh_dir(spark, "svm_tuning")
    train, test = _svm_data(spark, data_dir)
    rows, models, best = _run_trials(train, test, random_settings(seed), seed)
    spark.createDataFrame(rows, TRIALS_SCHEMA).write.mode("errorifexists").parquet(f"{out_dir}/trials")
    model = models[best]
    model.save(spark, f"{out_dir}/model")
    scored = model.predict(test, ["contact_id", "label"])
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    confusion_metrics(scored, "label", "prediction").write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    roc_table(scored, "label", "decision").write.mode("errorifexists").parquet(f"{out_dir}/roc")
    return scored.select("contact_id", F.col("label").cast("int"), F.col("prediction").cast("int"))


def mlp_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """A 10-13-9-5-1 tanh network (squared error, rate 0.1, momentum 0.5, batch 32, 10 epochs) on
    features min-max scaled on the training part; output above 0.5 is class 1. The model and the
    test confusion table are written."""
    out_dir = out_dir or fresh_dir(spark, "mlp_classifier")
    data = _ordered_labelled(spark, data_dir)
    train = data.where(F.col("split") == "train")
    scaler = fit_scalers(train, {c: "minmax" for c in CONTACT_NUMERIC}, 0.0, 1.0)
    features = F.array(*[scaler.model_input(c) for c in CONTACT_NUMERIC]).alias("features")
    net = train_network(
        train.select(features, "label"), "features", "label", [len(CONTACT_NUMERIC), 13, 9, 5, 1],
        ["tanh"] * 4, lr=0.1, momentum=0.5, epochs=10, batch=32, seed=seed,
    )
    net.save(spark, f"{out_dir}/model")
    scaler.save(spark, f"{out_dir}/scaler")
    test = data.where(F.col("split") == "test")
    score = predict_expr(net, [scaler.model_input(c) for c in CONTACT_NUMERIC])
    scored = test.select("contact_id", F.col("label").cast("int"), score.alias("score")).withColumn(
        "prediction", threshold("score", 0.5)
    )
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    confusion_metrics(scored, "label", "prediction").write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    return scored


def classifier_comparison_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Least squares, a support vector classifier and a tanh network on the same contacts, one row of test metrics each.

    Numbers and category codes are min-max scaled on the first 80% by time, which train all three models. The models,
    their ROC points and a table with every test contact's class under each model are written."""
    out_dir = out_dir or fresh_dir(spark, "classifier_comparison")
    features = [*CONTACT_NUMERIC, *REUSED_CATEGORIES]
    current = cut_lineage(current_contacts(spark, data_dir).select("contact_id", "contacted_at", *REUSED_CATEGORIES))
    codes = fit_label_encoding(current, REUSED_CATEGORIES, ORDER).transform(current.select("contact_id", *REUSED_CATEGORIES))
    data = cut_lineage(_ordered_labelled(spark, data_dir).join(codes, "contact_id"))
    scaler = fit_scalers(data.where("split = 'train'"), {c: "minmax" for c in features}, 0.0, 1.0)
    data = cut_lineage(data.select("contact_id", F.col("label").cast("int").alias("label"), "split", *[scaler.model_input(c).alias(c) for c in features]))
    train, test = data.where("split = 'train'"), data.where("split = 'test'")

    line = fit_linear(train, features, "label")
    machine = fit_svc(train, features, "label", c=1.0, kernel="poly", gamma=1.0, degree=2, seed=seed)
    network = train_network(
        train.select("contact_id", F.array(*features).alias("features"), "label"), "features", "label", [len(features), 13, 9, 5, 1],
        ["tanh"] * 4, lr=0.1, momentum=0.5, epochs=10, batch=32, seed=seed,
    )
    for name, model in (("least_squares", line), ("svc", machine), ("network", network)):
        model.save(spark, f"{out_dir}/models/{name}")
    scaler.save(spark, f"{out_dir}/scaler")

    test = machine.decisions(test, ["contact_id", "label", *features], "svc").withColumn("features", F.array(*features))
    # As one column expression, a network of this size would repeat its inputs more than 10,000 times.
    test = predict_all([network], test, "features", ["contact_id", "label", "svc", *features])
    scores = {"least_squares": (line.predict_expr(), 0.5), "svc": (F.col("svc"), 0.0), "network": (F.col("predicted"), 0.5)}
    each = F.array(*[F.struct(F.lit(m).alias("model"), x.alias("score"), threshold(x, t).alias("prediction")) for m, (x, t) in scores.items()])
    scored = cut_lineage(test.select("contact_id", "label", F.inline(each)))
    classes = [F.max(F.when(F.col("model") == m, F.col("prediction"))).alias(m) for m in scores]
    scored.groupBy("contact_id", "label").agg(*classes).write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    roc_table(scored, "label", "score", ["model"]).write.mode("errorifexists").parquet(f"{out_dir}/roc")
    return confusion_metrics(scored, "label", "prediction", ["model"]).join(auc(scored, "label", "score", ["model"]).drop("n"), "model")


# Reference SQL (DuckDB) for the jobs above, over views named after the tables. CURRENT_CONTACTS
# is the newest version per contact.
CURRENT_CONTACTS_SQL = """
SELECT * FROM bank_contacts
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
"""

SUMMARY_STATS_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
v AS (UNPIVOT (SELECT age::DOUBLE age, duration::DOUBLE duration, campaign::DOUBLE campaign, pdays::DOUBLE pdays,
                      previous::DOUBLE previous, emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed
               FROM cur) ON COLUMNS(*) INTO NAME column_name VALUE x)
SELECT column_name, count(x)::BIGINT AS n, min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev
FROM v GROUP BY column_name
"""

ORDERED_SPLIT_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
r AS (SELECT contact_id, contacted_at, row_number() OVER (ORDER BY contacted_at, contact_id) - 1 AS pos,
             count(*) OVER () AS n FROM cur)
SELECT contact_id, contacted_at, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""

RANDOM_SPLIT_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
r AS (SELECT contact_id, row_number() OVER (ORDER BY md5('42:' || contact_id::VARCHAR), contact_id) - 1 AS pos,
             count(*) OVER () AS n FROM cur)
SELECT contact_id, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""

KFOLD_ASSIGN_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
r AS (SELECT contact_id, row_number() OVER (ORDER BY md5('42:' || contact_id::VARCHAR), contact_id) - 1 AS pos,
             count(*) OVER () // 5 AS size FROM cur)
SELECT contact_id, (CASE WHEN size > 0 AND pos < size * 5 THEN pos // size ELSE -1 END)::INTEGER AS fold FROM r
"""

CONFUSION_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
s AS (SELECT branch_id,
             CASE lower(trim(y)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
             CASE WHEN -0.3 + 0.0011 * duration - 0.04 * euribor3m
                       + 0.25 * (CASE WHEN lower(trim(poutcome)) = 'success' THEN 1 ELSE 0 END)
                       - 0.01 * campaign > 0.5 THEN 1 ELSE 0 END AS prediction
      FROM cur),
c AS (SELECT branch_id,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) tn
      FROM s WHERE label IS NOT NULL GROUP BY branch_id)
SELECT branch_id, tp::BIGINT tp, fp::BIGINT fp, fn::BIGINT fn, tn::BIGINT tn,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS sensitivity, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       100 * (fp + fn) / nullif(tp + fp + fn + tn, 0) AS error_pct
FROM c
"""

CONTACT_STREAM_SCORING_SQL = """
SELECT contact_id, loaded_at,
       -0.3 + 0.0011 * duration - 0.04 * euribor3m
         + 0.25 * (CASE WHEN lower(trim(poutcome)) = 'success' THEN 1 ELSE 0 END) - 0.01 * campaign AS score,
       (CASE WHEN -0.3 + 0.0011 * duration - 0.04 * euribor3m
              + 0.25 * (CASE WHEN lower(trim(poutcome)) = 'success' THEN 1 ELSE 0 END) - 0.01 * campaign > 0.5
             THEN 1 ELSE 0 END)::INTEGER AS prediction
FROM bank_contacts
"""
