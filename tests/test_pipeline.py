"""Scaler and least-squares estimators compose in a saved and reloaded ML pipeline."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tablesmith.operators.pipeline import ColumnScaler, LeastSquares


def test_pipeline_fits_saves_and_loads(spark, scratch_dir):
    rng = np.random.default_rng(13)
    x = rng.uniform(0, 10, size=(120, 2))
    y = 1.0 + 3.0 * x[:, 0] - 2.0 * x[:, 1]
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    pipe = Pipeline(stages=[
        ColumnScaler(methods=json.dumps({"a": "minmax", "b": "zscore"})),
        LeastSquares(features=["a", "b"], label="y"),
    ])
    fitted = pipe.fit(df)
    before = [r["prediction"] for r in fitted.transform(df).orderBy("a").collect()]
    expected = [r["y"] for r in df.orderBy("a").collect()]
    assert before == pytest.approx(expected)
    fitted.save(f"{scratch_dir}/pipeline")
    loaded = PipelineModel.load(f"{scratch_dir}/pipeline")
    after = [r["prediction"] for r in loaded.transform(df).orderBy("a").collect()]
    assert after == pytest.approx(before)
