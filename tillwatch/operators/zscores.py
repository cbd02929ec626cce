"""Z-scores of amounts, computed from sums that can be merged, persisted or accumulated incrementally.

The sums are in cents and exact over the full range of the money type. Z-scores are therefore independent of row order,
lose no precision for large amounts, and a constant group has a variance of exactly 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

MIN_GROUP_SIZE = 5

# A sum of squares can overflow Spark's 38-digit decimals, so split at this base and sum high and low parts separately.
_SPLIT_BASE = 10**18


def _split_square(cents: str) -> list[str]:
    return [
        f"CAST(({cents} * {cents}) {operator} {_SPLIT_BASE} AS decimal(28,0))"
        for operator in ("div", "%")
    ]


def moment_terms(amount_col: str) -> dict[str, Column]:
    """Return the expressions for a row's contribution to the count, sum and sum of squares."""
    cents = f"CAST(coalesce({amount_col}, 0) * 100 AS decimal(18,0))"
    high, low = map(expr, _split_square(cents))
    return {
        "group_size": lit(1),
        "cents_sum": expr(cents),
        "squares_high": high,
        "squares_low": low,
    }


def scaled_stddev() -> Column:
    """Return the group size times the population standard deviation in cents, from the summed ``moment_terms``.

    The sum of squares is first centred on the rounded mean in exact arithmetic to avoid floating-point cancellation.
    """
    mean = "CAST(try_divide(cents_sum, group_size) AS decimal(18,0))"
    remainder = f"(cents_sum - group_size * {mean})"
    mean_high, mean_low = _split_square(mean)
    low = f"(squares_low - group_size * {mean_low} - 2 * {mean} * {remainder})"
    high = f"(squares_high - group_size * {mean_high} + ({low} - pmod({low}, {_SPLIT_BASE})) div {_SPLIT_BASE})"
    sum_of_squares = (
        f"(double({high}) * {_SPLIT_BASE} + double(pmod({low}, {_SPLIT_BASE})))"
    )
    return expr(f"sqrt(group_size * {sum_of_squares} - pow({remainder}, 2))")


def compute_group_moments(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Compute the per-group ``group_size``, ``cents_sum`` and ``spread`` required by ``with_z_score``."""
    sums = [F.sum(term).alias(name) for name, term in moment_terms(amount_col).items()]
    return (
        df.groupBy(key)
        .agg(*sums)
        .select(key, "group_size", "cents_sum", scaled_stddev().alias("spread"))
    )


def with_z_score(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Replace the moment columns with the amount's z-score, or 0 if the group is unknown, too small or constant."""
    z_score = f"""
        if(group_size >= {MIN_GROUP_SIZE} AND spread > 0,
           double(group_size * CAST(coalesce({amount_col}, 0) * 100 AS decimal(18,0)) - cents_sum) / spread,
           0)"""
    return df.withColumn(output_col, expr(z_score)).drop(
        "group_size", "cents_sum", "spread"
    )
