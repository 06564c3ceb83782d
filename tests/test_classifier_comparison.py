"""Three classifiers on the same contacts: least squares against NumPy, and what must hold for every model."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from tablesmith.plans import contacts

FEATURES = [*contacts.CONTACT_NUMERIC, *contacts.REUSED_CATEGORIES]


def test_models_are_compared_on_the_same_held_out_contacts(spark, sf_mid, scratch_dir):
    found = {r["model"]: r for r in contacts.classifier_comparison_job(spark, sf_mid, f"{scratch_dir}/comparison").collect()}
    assert set(found) == {"least_squares", "svc", "network"}

    current = duckdb.sql(contacts.CURRENT_CONTACTS_SQL.replace("bank_contacts", f"'{sf_mid}/bank_contacts.parquet'")).df()
    current = current.sort_values(["contacted_at", "contact_id"])
    for column in contacts.REUSED_CATEGORIES:
        tokens = current[column].where(current[column] != "unknown")
        codes = tokens.map({t: k for k, t in enumerate(tokens.dropna().unique())})
        current[column] = codes.fillna(np.floor(codes.mean()))
    label = current["y"].str.strip().str.lower().map({"yes": 1, "no": 0})
    usable = current["age"].notna() & label.notna()
    x, y = current.loc[usable, FEATURES].to_numpy(float), label[usable].to_numpy(int)
    cut = int(0.8 * len(y))
    low, high = x[:cut].min(0), x[:cut].max(0)
    x = np.c_[np.ones(len(x)), np.where(high > low, (x - low) / np.where(high > low, high - low, 1), 0)]
    score, truth = x[cut:] @ np.linalg.lstsq(x[:cut], y[:cut], rcond=None)[0], y[cut:]
    line = found["least_squares"]
    assert (line["tp"], line["fp"]) == (((score > 0.5) & (truth == 1)).sum(), ((score > 0.5) & (truth == 0)).sum())
    assert line["auc"] == pytest.approx((score[truth == 1][:, None] > score[truth == 0]).mean(), abs=1e-6)

    majority = max(truth.mean(), 1 - truth.mean())
    for row in found.values():
        assert row["tp"] + row["fn"] == truth.sum() and row["tp"] + row["fp"] + row["fn"] + row["tn"] == len(truth)
        assert row["accuracy"] >= majority - 0.03
    classes = spark.read.parquet(f"{scratch_dir}/comparison/predictions").toPandas()
    assert len(classes) == len(truth) and all(classes[m].sum() == r["tp"] + r["fp"] for m, r in found.items())
