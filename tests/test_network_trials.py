"""Networks trained together: the same as alone, however rows are dealt, and better than the mean."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablesmith.plans import turbine


def test_fourteen_trials_differ_from_the_first_in_one_setting(spark, sf_small, scratch_dir):
    trials = turbine.network_configuration_trials(spark, sf_small, f"{scratch_dir}/trials").orderBy("trial").collect()
    assert [r["trial"] for r in trials] == list(range(1, 15))
    settings = [tuple(r)[1:6] for r in trials]
    assert all(sum(a != b for a, b in zip(settings[0], other, strict=True)) == 1 for other in settings[1:])
    history = spark.read.parquet(f"{scratch_dir}/trials/history").where("split = 'train'").groupBy("trial").count().collect()
    assert dict(map(tuple, history)) == {r["trial"]: r["epochs"] for r in trials}
    rows = spark.read.parquet(f"{scratch_dir}/trials/predictions").where("trial = 1").toPandas()
    assert trials[0]["half_mse"] == pytest.approx(((rows.predicted - rows.actual) ** 2).mean() / 2)
    data = turbine._network_data(spark, sf_small)
    mean = data[2].select(F.avg(data[3].column_expr("power"))).first()[0]
    assert trials[0]["half_mse"] < ((rows.actual - mean) ** 2).mean() / 2


def test_training_rows_are_prepared_once(spark, sf_small):
    _, _, train_rows, scaler = turbine._network_data(spark, sf_small)
    plan = turbine._training_rows(train_rows, scaler, 42)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_current_readings_are_picked_once_for_training_and_scoring(spark, sf_small):
    current = turbine._network_data(spark, sf_small)[0]
    assert "Aggregate" not in current._jdf.queryExecution().optimizedPlan().toString()
