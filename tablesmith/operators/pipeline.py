"""``pyspark.ml`` estimators for the fitted scalers and least-squares models.

They wrap the same fitting code as the job functions, so a scaler and a linear model compose in a
``Pipeline``, fit in one call, and save and load with Spark's ML persistence. Fitted state is kept
as JSON in a parameter, which is model-sized.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tablesmith.operators.linear import LinearModel, fit_linear
from tablesmith.operators.scale import FittedScaler, fit_scalers


class _ScalerParams(Params):
    methods = Param(Params._dummy(), "methods", "JSON object: column -> scaling method",
                    typeConverter=TypeConverters.toString)
    low = Param(Params._dummy(), "low", "lower end of the min-max range", typeConverter=TypeConverters.toFloat)
    high = Param(Params._dummy(), "high", "upper end of the min-max range", typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(methods="{}", low=0.0, high=1.0)


class ColumnScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits one scaling method per column (``minmax``, ``zscore``, ``robust``, ``log``)."""

    @keyword_only
    def __init__(self, *, methods: str = "{}", low: float = 0.0, high: float = 1.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ColumnScalerModel:
        fitted = fit_scalers(dataset, json.loads(self.getOrDefault("methods")),
                             self.getOrDefault("low"), self.getOrDefault("high"))
        return ColumnScalerModel(state=json.dumps(fitted.state))


class ColumnScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "JSON fitted state per column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state: str = "{}"):
        super().__init__()
        self._setDefault(state="{}")
        self._set(**self._input_kwargs)

    def scaler(self) -> FittedScaler:
        return FittedScaler(json.loads(self.getOrDefault("state")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scaler().transform(dataset)


class LeastSquares(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares with intercept (``alpha`` 0) or ridge ``(X'X/n + alpha I) w = X'y/n``."""

    features = Param(Params._dummy(), "features", "feature columns", typeConverter=TypeConverters.toListString)
    label = Param(Params._dummy(), "label", "label column", typeConverter=TypeConverters.toString)
    alpha = Param(Params._dummy(), "alpha", "ridge penalty", typeConverter=TypeConverters.toFloat)
    output = Param(Params._dummy(), "output", "prediction column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, features: list[str] | None = None, label: str = "label", alpha: float = 0.0,
                 output: str = "prediction"):
        super().__init__()
        self._setDefault(features=[], label="label", alpha=0.0, output="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        model = fit_linear(dataset, self.getOrDefault("features"), self.getOrDefault("label"),
                           self.getOrDefault("alpha"))
        return LeastSquaresModel(model=model.to_json(), output=self.getOrDefault("output"))


class LeastSquaresModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    model = Param(Params._dummy(), "model", "JSON weights and intercept", typeConverter=TypeConverters.toString)
    output = Param(Params._dummy(), "output", "prediction column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, model: str = "{}", output: str = "prediction"):
        super().__init__()
        self._setDefault(model="{}", output="prediction")
        self._set(**self._input_kwargs)

    def linear(self) -> LinearModel:
        d = json.loads(self.getOrDefault("model"))
        return LinearModel(d["features"], d["weights"], d["intercept"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.linear().transform(dataset, self.getOrDefault("output"))
