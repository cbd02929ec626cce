"""Join helpers that tolerate skewed keys."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

_NUM_BUCKETS = 256


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large table to a dimension so that Spark can split skewed partitions. Join key types must match.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if both sides come directly from a shuffle and nothing downstream relies on the join's output
    partitioning. Aggregating the dimension by the join key just beforehand prevents this, as does a second join on the
    same key. Adding a hash of the key, seeded by the dimension's column names, gives each join its own partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_partner_{key}" for key in keys}
    seed = crc32(",".join(dimension.columns).encode())
    conditions = [
        f"xxhash64({seed}, {', '.join(keys)}) = xxhash64({seed}, {', '.join(key_aliases.values())})"
    ]
    conditions += [f"{key} = {key_alias}" for key, key_alias in key_aliases.items()]
    return rows.join(
        dimension.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def lookup_even(
    rows: DataFrame, dimension: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join on a non-skewed key. Unlike ``lookup``, this avoids reshuffling a dimension just grouped by the key.

    Null keys are salted with a hash of ``row_id``, so they do not cause skew.
    """
    key_alias = f"_partner_{key}"
    null_salt = F.hash(row_id).cast(rows.schema[key].dataType)
    condition = (coalesce(key, null_salt) == col(key_alias)) & col(key).isNotNull()
    return rows.join(
        dimension.withColumnRenamed(key, key_alias), condition, "left"
    ).drop(key_alias)


def lookup_with_suffix(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    suffix: str,
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Join to a dimension, appending ``suffix`` to its non-key columns whose names collide with those of ``rows``."""
    conflicting_cols = (set(rows.columns) & set(dimension.columns)) - {key}
    return join_fn(
        rows,
        dimension.withColumnsRenamed(
            {name: name + suffix for name in conflicting_cols}
        ),
        key,
    )


def hash_bucket(column: str) -> Column:
    """Return a hash bucket that lets ``semi_join_with_pushdown`` skip data where a min/max range is not selective."""
    return pmod(xxhash64(column), lit(_NUM_BUCKETS)).cast("smallint")


def _build_range_predicate(
    column: str, dtype: str, values: Sequence[date | int]
) -> Column:
    """Build a filter on sorted dates or buckets as ranges, since Spark pushes down only a long IN list's min/max."""
    to_ordinal = date.toordinal if dtype == "date" else int
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(values), lambda pair: to_ordinal(pair[1]) - pair[0]
        )
    )
    predicates = (
        f"{column} >= {dtype}('{run[0][1]}') AND {column} <= {dtype}('{run[-1][1]}')"
        for run in runs
    )
    return expr(" OR ".join(["false", *predicates]))


def semi_join_with_pushdown(table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a stored table to a small ``keys_df``, using every column of ``keys_df`` as a join key.

    The requested dates and buckets, and the min/max range of other columns, are pushed down to the scan to skip files
    and pages.
    """
    discrete_cols = {
        name for name, dtype in keys_df.dtypes if dtype in ("date", "smallint")
    }
    filter_aggs = (
        (
            sort_array(collect_set(name))
            if name in discrete_cols
            else array(F.min(name), F.max(name))
        )
        for name in keys_df.columns
    )
    for (name, dtype), values in zip(keys_df.dtypes, keys_df.agg(*filter_aggs).first()):
        # Spark does not push down filters on timestamp_ntz columns.
        if dtype != "timestamp_ntz":
            table_df = table_df.where(
                _build_range_predicate(name, dtype, values)
                if name in discrete_cols
                else col(name).between(*values)
            )
    return lookup(table_df, keys_df.distinct(), keys_df.columns, "left_semi")
