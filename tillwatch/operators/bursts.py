"""Sessionize events into bursts: maximal runs per key in which consecutive events are at most a given gap apart.

Time is divided into buckets (cells) as wide as the gap, so all events in a cell belong to the same burst. Events are
aggregated by cell before sorting, which limits even a hot key to one row per cell.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit

from tillwatch.functions.times import time_bucket
from tillwatch.operators.joins import lookup


def find_burst_boundaries(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return each key's non-empty cells with their ``first`` and ``last`` event times and burst boundary flags.

    Event times must not be null.
    """
    cell_window = Window.partitionBy(*keys).orderBy("cell")
    within_gap_of_prev = col("first") <= lag("last").over(cell_window) + lit(gap)
    within_gap_of_next = lead("first").over(cell_window) <= col("last") + lit(gap)
    return (
        events_df.groupBy(*keys, time_bucket(time_col, gap).alias("cell"))
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            count("*").alias("events"),
        )
        .withColumns(
            {
                "opens_burst": ~within_gap_of_prev.eqNullSafe(True),
                "closes_burst": ~within_gap_of_next.eqNullSafe(True),
            }
        )
    )


def assign_cells_to_bursts(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Label each cell from ``find_burst_boundaries`` with its ``burst_start``, ``burst_end`` and ``burst_events``."""
    burst_start = expr("max(if(opens_burst, first, NULL))").over(
        Window.partitionBy(*keys).orderBy("cell")
    )
    burst_window = Window.partitionBy(*keys, "burst_start")
    return (
        find_burst_boundaries(events_df, keys, time_col, gap)
        .withColumn("burst_start", burst_start)
        .withColumns(
            {
                "burst_end": F.max("last").over(burst_window),
                "burst_events": F.sum("events").over(burst_window),
            }
        )
        .drop("first", "last", "events", "closes_burst")
    )


def filter_burst_events(
    events_df: DataFrame,
    cells_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
) -> DataFrame:
    """Keep events in the given cells from ``assign_cells_to_bursts``, adding ``burst_start`` and ``burst_end``."""
    bounds_df = cells_df.select(*keys, "cell", "burst_start", "burst_end")
    return lookup(
        events_df.withColumn("cell", time_bucket(time_col, gap)),
        bounds_df,
        [*keys, "cell"],
        "inner",
    ).drop("cell")
