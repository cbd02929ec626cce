"""Estimate the sampling error of ratio metrics with a single-pass Poisson bootstrap.

A standard bootstrap samples n units out of n, which requires the full dataset. Assigning each unit an independent
Poisson(1) weight needs no coordination: each task resamples locally and only sums are shuffled (Chamandy et al.,
"Estimating Uncertainty for Massive Data Streams", 2012). Weights are derived from a hash and sums are exact, so results
do not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    lit,
    nullif,
    percentile,
    rank,
    when,
    xxhash64,
)

from tillwatch.functions.columns import stack_rows
from tillwatch.functions.numbers import safe_divide

# Poisson(1) CDF for weights 0 through 11. Larger weights are vanishingly rare and are capped at 12.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def poisson_weight(hash_col: str) -> Column:
    """Map a column of uniform 64-bit hashes to Poisson(1) weights."""
    cases = (
        f"WHEN {hash_col} < {int((cdf - 0.5) * 2**64)} THEN {weight}"
        for weight, cdf in enumerate(_POISSON_CDF)
    )
    return expr(f"CASE {' '.join(cases)} ELSE {len(_POISSON_CDF)} END")


def bootstrap_ratio_errors(
    units_df: DataFrame,
    unit_col: str,
    group_cols: Sequence[str],
    ratios: Mapping[str, tuple[str, str]],
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the point estimate ``value`` and resampling ``error`` per group, ``metric`` and ``replicate``.

    ``units_df`` has one row per group and ``unit_col``. ``ratios`` maps each metric to its numerator and denominator
    columns, which must be integer or decimal. A zero denominator yields null. Replicate 0 is the original sample and
    has a null error.

    The error is a first-order approximation: the resample's change in ``numerator - value * denominator``, divided by
    the original denominator. Unlike the resampled ratio, it is defined for every resample and stays stable when a unit
    that dominates the denominator is left out. It preserves the skewness caused by rare events and large amounts.
    """
    measure_cols = sorted({name for pair in ratios.values() for name in pair})
    all_zero = " AND ".join(f"{name} = 0" for name in measure_cols)
    # Rows are small but expensive to process, so fix the partition count to stop Spark from coalescing.
    repartitioned_df = units_df.repartition(
        int(units_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), unit_col
    )
    deltas_df = (
        repartitioned_df.withColumn(
            "replicate",
            expr(f"explode(if({all_zero}, array(0), sequence(0, {replicates})))"),
        )
        .withColumn("_draw", xxhash64(lit(seed), unit_col, "replicate"))
        .withColumn(
            "_extra",
            when(col("replicate") == 0, 1).otherwise(poisson_weight("_draw") - 1),
        )
        .groupBy(*group_cols, "replicate")
        .agg(*(F.sum(col("_extra") * col(name)).alias(name) for name in measure_cols))
    )
    terms = [
        (lit(metric), *(col(name).cast("double") for name in pair))
        for metric, pair in ratios.items()
    ]
    metric_window = Window.partitionBy(*group_cols, "metric").orderBy("replicate")
    numerator, denominator = (
        first(name).over(metric_window) for name in ("above", "below")
    )
    error = safe_divide(
        expr("if(replicate > 0, above - value * below, NULL)"), denominator
    )
    return (
        deltas_df.select(
            *group_cols, "replicate", stack_rows(["metric", "above", "below"], terms)
        )
        .withColumn("value", safe_divide(numerator, denominator))
        .select(*group_cols, "metric", "replicate", "value", error.alias("error"))
    )


def compute_percentile_intervals(
    errors_df: DataFrame, keys: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Return each key's ``value`` and its percentile bootstrap confidence interval, ``ci_low`` to ``ci_high``."""
    tail = (1 - confidence) / 2
    return errors_df.groupBy(*keys).agg(
        expr("max(value) AS value"),
        expr(f"max(value) + least(percentile(error, {tail}D), 0) AS ci_low"),
        expr(f"max(value) + greatest(percentile(error, {1 - tail}D), 0) AS ci_high"),
    )


def compute_simultaneous_intervals(
    errors_df: DataFrame,
    family_cols: Sequence[str],
    member_col: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Return replicate 0 of each member with a family-wise confidence interval, ``ci_low`` to ``ci_high``.

    Six independent 95% intervals have a family-wise error rate of about 25%. To correct for this, absolute errors are
    ranked within each member, and all intervals use one critical rank: the ``confidence`` quantile of the maximum rank
    per replicate (Beran, "Balanced Simultaneous Confidence Sets", 1988). Perfectly correlated members therefore add no
    width, and a rare event's long tail widens only its own interval. A member with no resampling variation, such as
    one without events, provides no error estimate and gets null bounds.
    """
    member_window = Window.partitionBy(*family_cols, member_col)
    abs_error = F.abs("error")
    half_width = F.max(when(col("_rank") <= col("_covered"), abs_error)).over(
        member_window
    )
    return (
        errors_df.repartition(*family_cols)
        .withColumn(
            "_rank",
            when(abs_error.isNotNull(), rank().over(member_window.orderBy(abs_error))),
        )
        .withColumn(
            "_worst", F.max("_rank").over(Window.partitionBy(*family_cols, "replicate"))
        )
        .withColumn("_covered", percentile("_worst", confidence).over(member_window))
        .withColumn("_reach", nullif(half_width, lit(0.0)))
        .where("replicate = 0")
        .withColumns(
            {"ci_low": expr("value - _reach"), "ci_high": expr("value + _reach")}
        )
        .drop("replicate", "error", "_rank", "_worst", "_covered", "_reach")
    )
