"""Unsupervised anomaly detection for orders using Mahalanobis distance."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, covar_pop, expr

from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.output import Output

MEASURES = (
    "net_amount",
    "total_qty",
    "discount_pct",
    "failed_attempts",
    "device_orders_count",
    "days_since_signup",
)

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46

# Principal component variances below this, in standardised units, are rounding error and treated as zero.
_VARIANCE_EPSILON = 1e-10


def _with_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            f"log_{name}": expr(f"log1p(greatest(double({name}), 0D))")
            for name in MEASURES
        }
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a matrix with one column per principal component with non-zero variance, scaled to unit variance."""
    stddevs = np.sqrt(np.diag(covariance))
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    has_variance = eigenvalues > _VARIANCE_EPSILON
    return (
        scale[:, None]
        * eigenvectors[:, has_variance]
        / np.sqrt(eigenvalues[has_variance])
    )


def train(orders: DataFrame, output: Output) -> None:
    """Compute the feature means and covariance matrix in one pass, and publish them as ``anomaly_model``."""
    features = [f"log_{name}" for name in MEASURES]
    upper = np.triu_indices(len(features))
    means, covariances = (
        _with_features(orders)
        .agg(
            array(*map(avg, features)),
            array(*(covar_pop(features[i], features[j]) for i, j in zip(*upper))),
        )
        .first()
    )
    covariance = np.zeros((len(features), len(features)))
    covariance[upper] = covariance.T[upper] = [value or 0.0 for value in covariances]
    rows = zip(
        features,
        (mean or 0.0 for mean in means),
        covariance.tolist(),
        _compute_whitening_matrix(covariance).tolist(),
    )
    schema = (
        "feature string, mean double, covariances array<double>, loadings array<double>"
    )
    output.publish("anomaly_model", create_literal_df(output.spark, rows, schema))


def with_anomaly_score(orders: DataFrame, output: Output) -> DataFrame:
    """Add ``anomaly_score``, the squared Mahalanobis distance under the published model, and ``anomaly_flag``."""
    model = sorted(output.read("anomaly_model").collect())
    projections = [
        " + ".join(
            f"{loading!r}D * ({row.feature} - {row.mean!r}D)"
            for row, loading in zip(model, loadings)
        )
        for loadings in zip(*(row.loadings for row in model))
    ]
    distance_sql = " + ".join(
        ["0D", *(f"pow({projection}, 2)" for projection in projections)]
    )
    scored = _with_features(orders).select(
        *orders.columns, expr(distance_sql).alias("anomaly_score")
    )
    return scored.withColumn(
        "anomaly_flag", expr(f"int(anomaly_score > {ANOMALY_THRESHOLD})")
    )
