"""Logistic regression with reproducible scores.

Distributed floating-point sums vary slightly with task completion order. Features and fitted
weights are therefore rounded to a fixed precision, and scoring is a plain column expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    lit,
    transform,
)

MAX_LABELS = 1000
DECIMALS = 6


@dataclass(frozen=True)
class Classifier:
    """A multinomial model with an intercept and feature weights for each of the sorted `labels`."""

    features: Sequence[str]
    labels: Sequence[Any]
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label_col: str,
        max_labels: int = MAX_LABELS,
    ) -> "Classifier":
        """Fit a model to predict the non-null column `label_col`, treating null features as zero.

        The model stores a weight vector per label, so exceeding `max_labels` raises a ValueError.
        """
        label_rows = (
            train_df.select(label_col).distinct().limit(max_labels + 1).collect()
        )
        if len(label_rows) > max_labels:
            raise ValueError(
                f"{label_col} has more than {max_labels} values, too many to learn"
            )
        labels = sorted(value for (value,) in label_rows)
        if len(labels) < 2:
            return cls(
                features,
                labels,
                [0.0] * len(labels),
                [[0.0] * len(features)] * len(labels),
            )
        examples = train_df.select(
            array_to_vector(_inputs(features)).alias("features"),
            (array_position(lit(labels), col(label_col)) - 1).alias("label"),
        )
        model = LogisticRegression(
            family="multinomial", regParam=0.003, maxIter=25
        ).fit(examples)
        intercepts = model.interceptVector.toArray().round(DECIMALS).tolist()
        weights = model.coefficientMatrix.toArray().round(DECIMALS).tolist()
        return cls(features, labels, intercepts, weights)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of per-label probabilities, or null if the training set was empty."""
        if not self.labels:
            return df.withColumn(output_col, lit(None).cast("array<double>"))
        inputs = col("_inputs")
        margins = [
            sum(
                (inputs[i] * weight for i, weight in enumerate(weights)), lit(intercept)
            )
            for intercept, weights in zip(self.intercepts, self.weights)
        ]
        exp_margins = transform(
            "_margins", lambda margin: exp(margin - array_max("_margins"))
        )
        softmax_denominator = aggregate("_odds", lit(0.0), lambda acc, x: acc + x)
        return (
            df.withColumn("_inputs", _inputs(self.features))
            .withColumn("_margins", array(*margins))
            .withColumn("_odds", exp_margins)
            .select(
                *df.columns,
                transform("_odds", lambda x: x / softmax_denominator).alias(output_col),
            )
        )


def _inputs(features: Sequence[str]) -> Column:
    values = [coalesce(col(name).cast("double"), lit(0.0)) for name in features]
    return array(*[F.round(value, DECIMALS) for value in values])
