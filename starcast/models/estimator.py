"""Spark ML wrapper for the additive model, for use in pipelines and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.models.additive import DEFAULT_LAMBDAS, AdditiveModel, Effect, fit_effects


class AdditiveRegressor(Estimator, HasLabelCol, HasPredictionCol):
    """Estimator that fits a global mean and an ordered list of effects, keyed by any columns, to a numeric label."""

    effects = Param(Params._dummy(), "effects", "the effects, in fitting order")

    def __init__(
        self,
        effects: Sequence[Effect] = DEFAULT_LAMBDAS.effects(),
        label: str = "rating",
        prediction: str = "prediction",
    ):
        super().__init__()
        self._set(effects=tuple(effects), labelCol=label, predictionCol=prediction)

    def _fit(self, dataset: DataFrame) -> AdditiveRegressionModel:
        train_df = dataset.withColumn("rating", col(self.getLabelCol()).cast("double"))
        return self._copyValues(
            AdditiveRegressionModel(
                fit_effects(train_df, self.getOrDefault(self.effects))
            )
        )


class AdditiveRegressionModel(Model, HasPredictionCol):
    """Model that adds the prediction column. `fitted` holds the coefficient tables and can be saved."""

    def __init__(self, fitted: AdditiveModel):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = col("fcast_rating").alias(self.getPredictionCol())
        return self.fitted.forecast(dataset).select(*dataset.columns, prediction)
