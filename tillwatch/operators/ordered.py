"""Distributed ranks and running totals for data too large to sort in one task.

Spark processes each window partition in a single task. These operators instead range-partition the data into slices of
similar size, compute within each slice, and apply offsets from the preceding slices. The slices are materialized once,
so both steps see the same partition boundaries even if tasks are retried.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tillwatch.functions.columns import ColumnOrName
from tillwatch.operators.joins import lookup
from tillwatch.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    materialize_with_metric,
)

_TIE_SALT_BUCKETS = 4096


def with_rank(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Prepend a consecutive, 1-based ``rank`` column. ``order`` must end in a unique key."""
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned_df = materialize(
        df.orderBy(*order).withColumns(position_cols),
        "ranked",
        **COMPACT_PARQUET_OPTIONS,
    )
    # One row per sort partition, so this is small enough for an unpartitioned window and a broadcast.
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .agg(expr("count(*) AS size"), expr("max(_row) AS last_row"))
        .selectExpr("_slice", "sum(size) OVER (ORDER BY _slice) - last_row AS _offset")
    )
    ranked_df = partitioned_df.join(broadcast(offsets_df), "_slice")
    return ranked_df.selectExpr(
        "_row + _offset AS rank", "* EXCEPT (_slice, _row, _offset)"
    )


def top_k_ranked(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows of ``with_rank`` without a full sort."""
    rank = row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace the ``sums`` and ``maxima`` columns with their running sum or maximum per key, including the current row.

    Keys must not be null. Ties in ``order`` are broken arbitrarily.
    """
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    # Sort by a hash first so most comparisons need only one number, regardless of key length.
    partition_cols = [xxhash64(*keys), *keys] if keys else []
    partitioned_df = df.repartitionByRange(*partition_cols, *order).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned_df, max_partition_id = materialize_with_metric(
        partitioned_df, "sliced", F.max("_slice")
    )

    # Only a partition's first key can have rows in earlier partitions, so this yields at most one row per partition.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        partitioned_df.groupBy("_slice", *keys)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            "_slice",
            *keys,
            count("*").over(preceding_window).alias("_earlier_slices"),
            *(
                agg_fn(name).over(preceding_window).alias(f"_carried_{name}")
                for name, agg_fn in agg_fns.items()
            ),
        )
        .where("_earlier_slices > 0")
    )

    running_window = (
        Window.partitionBy(*partition_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.repartitionById((max_partition_id or 0) + 1, "_slice")
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in agg_fns.items()
            }
        )
        .join(broadcast(carryover_df), ["_slice", *keys], "left")
        .withColumns(
            {
                name: expr(
                    f"coalesce({name} + _carried_{name}, {name}, _carried_{name})"
                )
                for name in sums
            }
            | {name: expr(f"greatest({name}, _carried_{name})") for name in maxima}
        )
        .select(*df.columns)
    )


def with_totals_as_of(
    probes_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add point-in-time sums and maxima to each probe row, over events with the same key at or before its timestamp.

    Both inputs hold their timestamp in ``at``. They are unioned and sorted rather than joined, so the cost stays linear
    in the number of probes and events per key. Other event columns, such as an ID, are used only as a salt to
    distribute events with the same timestamp across partitions.
    """

    def tag_and_salt(df: DataFrame, is_probe: bool) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{is_probe} AS _is_probe",
            f"pmod(hash(*), {_TIE_SALT_BUCKETS}) AS _split",
        )

    timeline_df = tag_and_salt(probes_df, True).unionByName(
        tag_and_salt(events_df, False).select(
            *keys, "at", "_is_probe", "_split", *sums, *maxima
        ),
        allowMissingColumns=True,
    )
    totals_df = with_running_totals(
        timeline_df, keys, ["at", "_is_probe", "_split"], sums, maxima
    ).where("_is_probe")
    return totals_df.selectExpr(
        *probes_df.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in sums),
        *maxima,
    )


def exact_median(
    counts_df: DataFrame, key: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact ``median`` per key from a frequency table, ignoring null values.

    Avoids Spark's built-in exact median, which collects all values for a key in one task.
    """
    counts_df = counts_df.where(f"{value_col} IS NOT NULL").selectExpr(
        key, value_col, f"{count_col} AS own", f"{count_col} AS through"
    )
    sizes_df = counts_df.groupBy(key).agg(F.sum("own").alias("size"))
    # A middle value has an exclusive cumulative count of at most half the total, and an inclusive one of at least half.
    candidates_df = lookup(
        with_running_totals(counts_df, [key], [value_col], ["through"]), sizes_df, key
    )
    candidates_df = candidates_df.where(
        "size BETWEEN 2 * (through - own) AND 2 * through"
    )
    return candidates_df.groupBy(key).agg(avg(value_col).alias("median"))
