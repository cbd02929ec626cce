"""Logistic regression models, stored as a coefficient table and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.numbers import total
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize_with_metric

INTERCEPT = "INTERCEPT"

_ROUNDING_DIGITS = 3


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one coefficient per feature. Features are SQL expressions and must never be null."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        penalty: float,
        tolerance: float = 1e-9,
        merge: bool = True,
    ) -> LogisticModel:
        """Fit by minimizing the mean log loss on ``label`` plus ``penalty`` times the sum of squared coefficients.

        With ``merge``, duplicate examples are aggregated into weighted rows, which is faster for low-cardinality features.
        If either class is absent, return an intercept-only model with the smoothed base rate.
        """
        feature_cols = [f"feature_{index}" for index in range(len(features))]
        feature_exprs = [
            expr(f"double({feature}) AS {column}")
            for feature, column in zip(features, feature_cols)
        ]
        weighted = examples.select("label", *feature_exprs, lit(1).alias("weight"))
        if merge:
            weighted = weighted.groupBy("label", *feature_cols).agg(
                count("*").alias("weight")
            )
        class_counts = array(
            total(expr("weight * label")), total(expr("weight * (1 - label)"))
        )
        weighted, (positives, negatives) = materialize_with_metric(
            weighted, "examples", class_counts
        )
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {})
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=2 * penalty,
            standardization=False,
            tol=tolerance,
            maxIter=300,
        )
        model = estimator.fit(
            VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
                weighted
            )
        )
        # Round for reproducibility: the trailing digits depend on task completion order.
        intercept, *coefficients = (
            round(float(value), _ROUNDING_DIGITS)
            for value in (model.intercept, *model.coefficients)
        )
        return cls(intercept, dict(zip(features, coefficients)))

    def probability(self) -> Column:
        terms = "".join(
            f" + {coefficient!r}D * ({feature})"
            for feature, coefficient in self.coefficients.items()
        )
        return expr(f"1 / (1 + exp(-({self.intercept!r}D{terms})))")

    def save(self, output: Output, name: str) -> None:
        terms = [(INTERCEPT, self.intercept), *self.coefficients.items()]
        output.publish(
            name,
            create_literal_df(output.spark, terms, "term string, coefficient double"),
        )

    @classmethod
    def load(cls, output: Output, name: str) -> LogisticModel:
        terms = dict(sorted(output.read(name).collect()))
        return cls(terms.pop(INTERCEPT), terms)


def evaluate_predictions(
    predictions: DataFrame, label_col: str, predictor_cols: Sequence[str]
) -> DataFrame:
    """Compute each predictor's ROC AUC, mean prediction and mean label over the labelled rows.

    Predictors are probabilities or scores. They are binned to four decimals to bound the number of rows to sort.
    """
    unpivot_expr = stack_rows(
        ["predictor", "value"],
        [(lit(name), col(name).cast("double")) for name in predictor_cols],
    )
    cumulative_window = Window.partitionBy("predictor").orderBy("level")
    return (
        predictions.where(f"{label_col} IS NOT NULL")
        .select(label_col, unpivot_expr)
        .groupBy("predictor", expr("rint(value * 10000) AS level"))
        .agg(
            expr(f"sum({label_col}) AS positives"),
            expr(f"sum(1 - {label_col}) AS negatives"),
            expr("sum(value) value"),
        )
        .withColumn(
            "negatives_beaten",
            F.sum("negatives").over(cumulative_window) - col("negatives") / 2,
        )
        .groupBy("predictor")
        .agg(
            expr("sum(positives + negatives)").alias("orders"),
            expr("sum(positives) / sum(positives + negatives)").alias("mean_label"),
            expr("sum(value) / sum(positives + negatives)").alias("mean_prediction"),
            expr(
                "try_divide(sum(positives * negatives_beaten), 1D * sum(positives) * sum(negatives))"
            ).alias("auc"),
        )
    )
