"""Deduplication and upsert selection for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, desc_nulls_first, expr, row_number

from tillwatch.functions.columns import ColumnOrName

# Columns that determine the arrival order of a record's versions.
ARRIVAL_COLUMNS = ("ingested_at", "file_position")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so no task receives an entire skewed group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(f"{rank_col} <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def keep_latest_version(
    df: DataFrame, key: str, ts_col: str, *tie_breakers: Column
) -> DataFrame:
    """Deduplicate to the latest row per key. Null timestamps count as latest, and ties go to the last arrival."""
    arrival_order = [desc(name) for name in ARRIVAL_COLUMNS if name in df.columns]
    return first_per_group(
        df, [key], [desc_nulls_first(ts_col), *arrival_order, *tie_breakers]
    )


def select_upserts(
    source: DataFrame,
    target: DataFrame,
    key: str,
    ts_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``source`` rows that are new or supersede the ``target`` row, ordered as in ``keep_latest_version``.

    Both sides must have at most one row per key. The ``keep`` columns come from ``target`` and are null for new keys.
    """
    recency = expr(f"struct({ts_col} IS NULL, {ts_col}, ingested_at)")
    joined = source.join(
        target.select(key, *keep, recency.alias("_stored")), key, "left"
    )
    return joined.where(col("_stored").isNull() | (recency > col("_stored"))).drop(
        "_stored"
    )
