"""Column expressions for exact monetary amounts, flags and ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from tillwatch.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

_DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)\z"


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def parse_money(text: ColumnOrName) -> Column:
    """Parse a plain, optionally signed decimal, rounding half up to cents. Return null if invalid or on overflow."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(MONEY_TYPE))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce_zero(F.sum(value))


def money_total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an amount exactly, optionally only over rows matching ``where``. Return 0 if there are none."""
    return total(amount if where is None else when(where, as_column(amount))).cast(
        MONEY_TOTAL_TYPE
    )


def multiply_by_share(amount: ColumnOrName, share: Decimal) -> Column:
    """Multiply an amount by ``share`` using exact decimal arithmetic."""
    return as_column(amount) * lit(share)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Divide two integers and round half to even to ``digits`` decimal places.

    Scaling before dividing makes ties end in .5, which a double represents exactly.
    """
    return (
        rint(safe_divide(as_column(numerator) * 10**digits, denominator)) / 10**digits
    )
