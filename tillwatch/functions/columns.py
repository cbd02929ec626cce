"""Helpers for building column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def stack_rows(names: Sequence[str], rows: Iterable[Sequence[ColumnOrName]]) -> Column:
    """Build a generator that expands each input row into ``rows``, so that one scan can serve several groupings."""
    aliased_rows = (
        [as_column(value).alias(name) for name, value in zip(names, row, strict=True)]
        for row in rows
    )
    return inline(array(*map(struct, aliased_rows)))
