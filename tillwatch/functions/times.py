"""Arithmetic on ``timestamp_ntz`` columns. All functions are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, to_date, trunc, when

from tillwatch.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)

_ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d++)?)?\z"


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse an ISO date with an optional time and no time zone. Return null for invalid input, such as 30 February."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(to_date(timestamp), "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds. Unlike ``timestampdiff``, this ignores DST gaps in the session time zone."""
    return call_function("div", as_column(end) - as_column(start), lit(MICROSECOND))


def periods_between(
    start: ColumnOrName, end: ColumnOrName, period: timedelta
) -> Column:
    """Return the number of elapsed periods using floor division, so an hour before ``start`` is -1 day."""
    elapsed_micros = micros_between(start, end)
    period_micros = lit(period // MICROSECOND)
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, period_micros), period_micros
    )


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return periods_between(timestamp_literal(date(1970, 1, 1)), timestamp, width)
