"""CUPED variance reduction for randomized experiments, using each unit's pre-experiment value as a covariate.

A few high-volume units dominate an arm's total, and their assignment is random. Their volume was also high before the
experiment, so subtracting a multiple of the covariate removes that noise and preserves the effect (Deng et al.,
"Improving the Sensitivity of Online Controlled Experiments by Utilizing Pre-Experiment Data", 2013).

All results derive from six moments per arm, computed in a single pass with map-side aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwatch.functions.numbers import coalesce_zero, safe_divide

_MOMENTS = (
    "count(*) AS units",
    "avg(earlier) AS earlier",
    "avg(outcome) AS outcome",
    "regr_sxx(outcome, earlier) AS earlier_squares",
    "regr_sxy(outcome, earlier) AS products",
    "regr_syy(outcome, earlier) AS outcome_squares",
)


def _treatment_difference(mean_expr: str) -> Column:
    return expr(
        f"max({mean_expr}) FILTER (WHERE treatment) - max({mean_expr}) FILTER (WHERE NOT treatment)"
    )


def _std_error(sum_squares_expr: str) -> Column:
    variance_expr = f"try_divide(greatest({sum_squares_expr}, 0), units * (units - 1D))"
    return expr(f"if(count({variance_expr}) = 2, sqrt(sum({variance_expr})), NULL)")


def adjusted_effects(units: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute each group's raw and adjusted difference in means (treatment minus control), with standard errors.

    Each row is one unit, with a boolean ``treatment``, an ``outcome``, and a pre-experiment covariate ``earlier`` that
    the treatment cannot have affected. All three must be non-null.

    ``effect`` is ``raw_effect - slope * earlier_gap``. The slope is fitted within arms, and is 0 if the covariate has
    no within-arm variance. ``variance_removed`` is also the fraction by which adjustment cuts the required sample size.
    An ``earlier_gap`` many times its ``earlier_error`` indicates that assignment was not random.

    Differences are null if an arm is empty, and standard errors are null if an arm has fewer than two units.
    """
    group_window = Window.partitionBy(*groups)
    slope = coalesce_zero(
        safe_divide(
            F.sum("products").over(group_window),
            F.sum("earlier_squares").over(group_window),
        )
    )
    return (
        units.groupBy(*groups, "treatment")
        .agg(*map(expr, _MOMENTS))
        .withColumn("slope", slope)
        .groupBy(*groups)
        .agg(
            expr("sum(if(treatment, 0, units)) AS control_units"),
            expr("sum(if(treatment, units, 0)) AS treatment_units"),
            _treatment_difference("earlier").alias("earlier_gap"),
            _std_error("earlier_squares").alias("earlier_error"),
            _treatment_difference("outcome").alias("raw_effect"),
            _std_error("outcome_squares").alias("raw_error"),
            expr("max(slope) AS slope"),
            _treatment_difference("outcome - slope * earlier").alias("effect"),
            _std_error(
                "outcome_squares - 2 * slope * products + slope * slope * earlier_squares"
            ).alias("std_error"),
        )
        .withColumn("variance_removed", 1 - safe_divide("std_error", "raw_error") ** 2)
    )
