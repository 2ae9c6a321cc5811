"""Shared helpers for fitting, saving and evaluating linear models.

The solvers use sums over all rows. Unlike tree models, which sample, they produce the same model regardless of
partitioning, so predictions are reproducible across runs.
"""

import logging
import uuid
from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from shelfwatch.functions.columns import fill_null
from shelfwatch.sources.stored import SnapshotTable
from shelfwatch.sources.workspace import cached, materialize

log = logging.getLogger(__name__)

# A small ridge penalty keeps the fit well-defined when a feature is constant or perfectly separates the classes.
RIDGE_PENALTY = 1e-3


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a ``features`` vector column. Nulls become 0, and booleans become 0 or 1."""
    values = [fill_null(value.cast("double"), 0.0) for value in features.values()]
    return df.withColumn("features", array_to_vector(array(*values)))


def fit_regression(examples: DataFrame, label: str) -> LinearRegressionModel:
    """Fit a least-squares regression of ``label`` on ``features`` in a single pass over the examples."""
    return LinearRegression(
        labelCol=label, regParam=RIDGE_PENALTY, solver="normal"
    ).fit(examples)


class RiskModel:
    """A logistic regression of the boolean ``label`` on ``features``, persisted in a folder.

    Each fit is saved as a new version. The ``training`` table records the current version and its example counts.
    """

    def __init__(self, spark: SparkSession, folder: str, label: str) -> None:
        self._folder = folder
        self._label = label
        self._training = SnapshotTable(spark, f"{folder}/training")
        self._predictions = SnapshotTable(spark, f"{folder}/predictions")

    def fit(self, examples: DataFrame) -> None:
        """Train the model on the examples and save it."""
        model_name = None
        if examples.isEmpty():
            log.warning(
                "There are no examples to learn %s from, so every risk will be an even chance",
                self._label,
            )
        else:
            model_name = f"model-{uuid.uuid4().hex}"
            estimator = GeneralizedLinearRegression(
                family="binomial", regParam=RIDGE_PENALTY, tol=1e-4
            )
            with cached(examples.select("features", self._outcome())) as train_df:
                estimator.fit(train_df).save(f"{self._folder}/{model_name}")
        self._training.replace(examples.groupBy(self._label).count(), model=model_name)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``risk`` predicted by the saved model."""
        model_name = self._training.notes()["model"]
        if model_name is None:
            return df.drop("features").withColumn("risk", lit(0.5))
        model = GeneralizedLinearRegressionModel.load(f"{self._folder}/{model_name}")
        return model.setPredictionCol("risk").transform(df).drop("features")

    def evaluate(self, scored_df: DataFrame) -> DataFrame:
        """Write scored held-out rows to the ``predictions`` table, with their ROC AUC in the table metadata."""
        scored_df = materialize(scored_df)
        auc = _area_under_roc(scored_df.select("risk", self._outcome()))
        log.info(
            "The model of %s has an area under the ROC curve of %s on the held-out rows",
            self._label,
            auc,
        )
        return self._predictions.replace(scored_df, auc=auc, **self._training.notes())

    def _outcome(self) -> Column:
        return col(self._label).cast("double").alias("label")


def _area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC, or None if fewer than two classes are present."""
    if scored_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored_df)
