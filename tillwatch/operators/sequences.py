"""Frequent sequential pattern mining using PrefixSpan with pseudo-projection (Pei et al., 2004).

A sequence contains a pattern if the pattern's items appear in order, with gaps allowed. For each frequent pattern and
each sequence containing it, one row records the end position of the earliest match. Each iteration extends all matches
by the next occurrence of every item, so there is one iteration per item of the longest pattern.

Most sequences are short and repetitive, so they are deduplicated and weighted by their count. A single sequence may
also hold a third of all events. To handle this skew, sequences are split into bounded chunks, each indexed with the
next position of every item. Extending a match reads one chunk, regardless of sequence length.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit

from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import with_running_totals
from tillwatch.operators.unions import union_all
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_result,
)

ITEMS_PER_CHUNK = 1024


def _build_distinct_sequence_chunks(
    events_df: DataFrame,
    entities_df: DataFrame,
    key: str,
    order: Sequence[str],
    chunk_size: int,
) -> DataFrame:
    """Return the ``items`` per ``sequence`` and chunk (``piece``), deduplicating sequences shorter than one chunk.

    Duplicates are counted in ``copies`` and their measures are summed.
    """
    numbered_df = with_running_totals(
        events_df.select(key, *order, "item", lit(1).alias("place")),
        [key],
        order,
        ["place"],
    )
    chunks_df = numbered_df.groupBy(
        key, expr(f"(place - 1) div {chunk_size} AS piece")
    ).agg(expr("sort_array(collect_list(struct(place, item))).item AS items"))
    long_sequence_key = expr(
        f"if(piece = 0 AND size(items) < {chunk_size}, NULL, {key}) AS _part_of"
    )
    sums = (F.sum(name).alias(name) for name in entities_df.columns if name != key)
    return (
        lookup(chunks_df, entities_df, key, "inner")
        .groupBy("piece", "items", long_sequence_key)
        .agg(F.min(key).alias("sequence"), count("*").alias("copies"), *sums)
        .drop("_part_of")
    )


def _index_item_positions(occurrences_df: DataFrame) -> DataFrame:
    """Return ``places`` per sequence, chunk and item: the item's positions in the chunk, then its next one after it."""
    item_window = Window.partitionBy("sequence", "item").orderBy("own_piece")
    return (
        occurrences_df.groupBy("sequence", "item", col("piece").alias("own_piece"))
        .agg(expr("sort_array(collect_list(place)) AS own"))
        .withColumn("after", lead(col("own")[0]).over(item_window))
        .withColumn("since", lag("own_piece", default=-1).over(item_window) + 1)
        .selectExpr("*", "explode(sequence(since, own_piece)) AS piece")
        .selectExpr(
            "sequence",
            "piece",
            "item",
            "if(piece = own_piece, own || array(after), array(own[0])) AS places",
        )
    )


def mine_frequent_patterns(
    events_df: DataFrame,
    entities_df: DataFrame,
    key: str,
    order: Sequence[str],
    min_sequences: int,
    min_support: Fraction = Fraction(0),
    piece_items: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Return every ``pattern``, of any length, that meets the ``min_sequences`` count and ``min_support`` fraction.

    A sequence is one ``key``'s ``item`` values in ``events_df``, sorted by ``order``, which must have no ties.
    ``entities_df`` has one row per key; keys missing from it are ignored. Its other columns are summed over the
    ``sequences`` that contain a pattern. ``support`` is their fraction of the entities with at least one event. Items
    must not be null.
    """
    weight_cols = ["copies", *(name for name in entities_df.columns if name != key)]

    def run_prefix_span() -> DataFrame:
        chunks_df = _build_distinct_sequence_chunks(
            events_df.dropna(subset=key), entities_df, key, order, piece_items
        )
        chunks_df, total_sequences = materialize_with_metric(
            chunks_df, "pieces", expr("coalesce(sum(if(piece = 0, copies, 0)), 0)")
        )
        min_count = max(min_sequences, math.ceil(min_support * total_sequences))

        def get_frequent_patterns(matches_df: DataFrame) -> DataFrame:
            totals_df = matches_df.groupBy("pattern").agg(
                *(F.sum(name).alias(name) for name in weight_cols)
            )
            return totals_df.where(col("copies") >= min_count)

        occurrences_df = chunks_df.selectExpr(
            "*", "posexplode(items) AS (offset, item)"
        )
        occurrences_df = occurrences_df.withColumn(
            "place", expr(f"piece * {piece_items} + offset")
        )
        first_occurrences_df = occurrences_df.groupBy(
            "sequence", *weight_cols, "item"
        ).agg(F.min("place").alias("end"))
        levels = [
            materialize(
                first_occurrences_df.selectExpr(
                    "array(item) AS pattern", "sequence", "end", *weight_cols
                ),
                "matches",
            )
        ]
        frequent_items_df = get_frequent_patterns(levels[0]).selectExpr(
            "pattern[0] AS item"
        )
        position_index_df = materialize(
            _index_item_positions(
                lookup(occurrences_df, frequent_items_df, "item", "left_semi")
            ),
            "next-places",
        )
        has_matches = True
        while has_matches:
            prefixes_df = lookup(
                levels[-1],
                get_frequent_patterns(levels[-1]).select("pattern"),
                "pattern",
                "left_semi",
            )
            prefixes_df = prefixes_df.withColumn(
                "piece", expr(f"end div {piece_items}")
            )
            extended_df = lookup(
                prefixes_df, position_index_df, ["sequence", "piece"], "inner"
            ).selectExpr(
                "pattern || array(item) AS pattern",
                "sequence",
                "get(filter(places, place -> place > end), 0) AS end",
                *weight_cols,
            )
            matches_df, has_matches = materialize_with_metric(
                extended_df.where("end IS NOT NULL"), "matches", count("*")
            )
            levels.append(matches_df)
        patterns_df = get_frequent_patterns(union_all(levels)).withColumnRenamed(
            "copies", "sequences"
        )
        return patterns_df.withColumn(
            "support", col("sequences") / max(total_sequences, 1)
        )

    return materialize_result(events_df.sparkSession, run_prefix_span, "patterns")
