"""Fit and persist the Spark ML regressions used by the pooled models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.feature import VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from demandcast.sources.sinks import write_json

log = logging.getLogger(__name__)

# Just enough L2 regularisation to keep the solution unique with constant or collinear features.
RIDGE = 1e-6


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that predicts a constant when there are no examples or all labels match."""

    value: float


Regression = Model | ConstantModel


def fit_regression(
    estimator: Estimator, examples: DataFrame, features: Sequence[str], if_empty: float
) -> Regression:
    """Regress ``label`` on the features, using ``weight`` as a frequency weight.

    Falls back to a constant model that predicts the label if all labels are equal, or ``if_empty``
    if there are no examples. Both cases log a warning.
    """
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        log.warning(
            "There are no examples to train on; every prediction is %s", if_empty
        )
        return ConstantModel(if_empty)
    if min_label == max_label:
        log.warning(
            "All examples have the label %s, and so has every prediction", min_label
        )
        return ConstantModel(min_label)
    return (
        estimator.setWeightCol("weight")
        .setRegParam(RIDGE)
        .fit(_with_feature_vector(examples, features))
    )


def predict(model: Regression, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the label's expected value as ``prediction``. ``df`` must have the model's features."""
    if isinstance(model, ConstantModel):
        return df.withColumn("prediction", lit(model.value))
    predictions = model.transform(_with_feature_vector(df, features))
    if isinstance(model, ProbabilisticClassificationModel):
        return predictions.withColumn(
            "prediction", vector_to_array(col("probability"))[1]
        )
    return predictions


def save_and_load(spark: SparkSession, model: Regression, path: str) -> Regression:
    """Save a model and reload it, so that predictions come from the persisted model."""
    if isinstance(model, ConstantModel):
        constant_df = spark.range(1, numPartitions=1).select(
            lit(model.value).alias("constant")
        )
        return ConstantModel(*write_json(constant_df, path).first())
    model.write().overwrite().save(path)
    return type(model).load(path)


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the feature columns into a ``features`` vector.

    The size hint stops Spark ML from running the plan again just to infer the size from one row.
    """
    vectors = df.withColumn("features", array_to_vector(array(*features)))
    size_hint = VectorSizeHint(
        inputCol="features", size=len(features), handleInvalid="optimistic"
    )
    return size_hint.transform(vectors)
