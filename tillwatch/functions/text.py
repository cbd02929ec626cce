"""Text cleaning and normalization helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    lit,
    lower,
    nullif,
    translate,
)

from tillwatch.functions.columns import ColumnOrName

# The characters with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that export tools write for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null", "None")


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Blank strings become '' and nulls stay null."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: ColumnOrName, default: str | None = None) -> Column:
    """Trim and lowercase text, replacing null with ``default``."""
    normalized = lower(strip(text))
    return normalized if default is None else coalesce(normalized, lit(default))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim text, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether text contains ``substring``, which must be lowercase, ignoring case. Return false for null."""
    return coalesce(contains(lower(text), lit(substring)), lit(False))


def snake_case(name: str) -> str:
    """Normalize a header name: trim it, lowercase it, and replace each space or hyphen with an underscore."""
    return name.strip(WHITESPACE).lower().translate(str.maketrans(" -", "__"))


def snake_case_column(name: ColumnOrName) -> Column:
    """Apply ``snake_case`` normalization to header names stored as column values."""
    return translate(normalize_text(name), " -", "__")
