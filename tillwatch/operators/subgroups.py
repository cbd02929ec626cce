"""Subgroup discovery: find the combinations of attribute values in which an amount is most concentrated.

A segment's *quality* is (segment mean - overall mean) * sqrt(segment size), which ranks segments like a z-test does.
The search adds one condition per pass and only expands segments that could still yield a top-k result. The quality of
any subset of a segment is bounded by the segment's above-mean rows, so pruning never changes the result.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    concat,
    desc,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from tillwatch.functions.numbers import money_total, safe_divide
from tillwatch.operators.joins import lookup
from tillwatch.operators.ordered import top_k_ranked
from tillwatch.operators.unions import union_all
from tillwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    drop_scratch_tables,
)

# Upper bounds are sums of doubles, so scale them by this factor to keep rounding error from pruning a top-k segment.
_ROUNDING_MARGIN = 1 + 1e-6


@dataclass(frozen=True)
class SearchConfig:
    """Search for the top ``count`` segments with at least ``min_rows`` rows and up to ``max_conditions`` conditions."""

    count: int = 50
    min_rows: int = 30
    max_conditions: int = 3

    def __post_init__(self) -> None:
        if min(self.count, self.min_rows, self.max_conditions) < 1:
            raise ValueError("count, min_rows and max_conditions must be positive")


def _expand_segments(
    df: DataFrame, parents: DataFrame | None, depth: int, num_attributes: int
) -> DataFrame:
    """Explode each row into every matching ``segment`` that extends one of the ``parents`` with a later attribute."""
    if parents is None:
        return df.selectExpr("*", "explode(conditions) AS added").withColumn(
            "segment", array("added")
        )
    prefix_exprs = (
        f"struct(array({', '.join(f'conditions[{i}]' for i in indices)}) AS parent, {indices[-1] + 2} AS next)"
        for indices in combinations(range(num_attributes - 1), depth - 1)
    )
    prefixes = df.selectExpr("*", f"inline(array({', '.join(prefix_exprs)}))")
    return (
        lookup(prefixes, parents.select("parent"), "parent", "left_semi")
        .selectExpr("*", f"explode(slice(conditions, next, {num_attributes})) AS added")
        .withColumn("segment", array_append("parent", col("added")))
    )


def _score_segments(members: DataFrame, mean: Decimal, min_rows: int) -> DataFrame:
    """Compute the size, amount, ``quality`` and upper ``bound`` of each segment with at least ``min_rows`` rows.

    The bound applies to the quality of any subset, which for n rows is sum(excess) / sqrt(n). That is at most the L2
    norm of the positive excesses, by Cauchy-Schwarz, and at most their sum divided by sqrt(min_rows).
    """
    excess = greatest(col("amount").cast("double") - float(mean), lit(0.0))
    bound = (
        least(sqrt(F.sum(excess * excess)), F.sum(excess) / min_rows**0.5)
        * _ROUNDING_MARGIN
    )
    # Subtract the means as decimals so that equal means differ by exactly 0.
    quality = (col("amount") / col("rows") - lit(mean)).cast("double") * sqrt("rows")
    segments = members.groupBy("segment").agg(
        F.count("*").alias("rows"),
        money_total("amount").alias("amount"),
        bound.alias("bound"),
    )
    return segments.where(col("rows") >= min_rows).withColumn("quality", quality)


def _with_quality_threshold(
    segments: DataFrame, parents: DataFrame | None
) -> DataFrame:
    """Add the threshold ``bar``, the best quality of any ancestor segment. Drop segments with a pruned parent."""
    if parents is None:
        return segments.withColumn("bar", lit(0.0))
    exploded = segments.selectExpr(
        "*", "explode(transform(segment, one -> array_remove(segment, one))) AS parent"
    )
    return (
        lookup(exploded, parents, "parent", "inner")
        .groupBy(*segments.columns)
        .agg(expr("if(count(*) = size(segment), max(bar), NULL) AS bar"))
        .where("bar IS NOT NULL")
    )


def search_segments_by_depth(
    df: DataFrame, num_attributes: int, mean: Decimal, config: SearchConfig
) -> Iterator[DataFrame]:
    """Yield the materialized candidate segments evaluated at each depth (number of conditions).

    ``df`` is materialized, and each row has an ``amount`` and a ``conditions`` array of length ``num_attributes``.
    """
    parents = None
    top_scores = []
    max_depth = min(config.max_conditions, num_attributes)
    for depth in range(1, max_depth + 1):
        scored = _score_segments(
            _expand_segments(df, parents, depth, num_attributes), mean, config.min_rows
        )
        segments = materialize(_with_quality_threshold(scored, parents), "segments")
        if parents is not None:
            drop_scratch_tables(parents)
        yield segments
        if depth < max_depth:
            top_rows = (
                segments.where("quality > bar")
                .select("quality")
                .orderBy(desc("quality"))
                .take(config.count)
            )
            top_scores = sorted(
                [*top_scores, *(row.quality for row in top_rows)], reverse=True
            )[: config.count]
            cutoff = top_scores[-1] if len(top_scores) == config.count else 0.0
            frontier = segments.where(
                (col("bound") >= cutoff) & (col("bound") > greatest("quality", "bar"))
            )
            parents = materialize(
                frontier.selectExpr(
                    "segment AS parent", "greatest(quality, bar) AS bar"
                ),
                "parents",
            )


def find_best_segments(
    df: DataFrame,
    attributes: Mapping[str, Column],
    amount_col: str,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the top segments by ``rank``, with their ``definition``, ``rows``, ``amount``, ``share`` and ``quality``.

    ``attributes`` maps each attribute name to a string column. Neither these nor the monetary ``amount_col`` may be
    null. A segment qualifies only if its quality is positive and exceeds that of every segment defined by a proper
    subset of its conditions, so a pattern isn't repeated with redundant conditions. Ties are broken by ``definition``.
    """
    conditions = array(
        *(concat(lit(f"{name}="), value) for name, value in attributes.items())
    )
    df = df.select(conditions.alias("conditions"), col(amount_col).alias("amount"))
    global_stats = struct(
        money_total("amount"), money_total("amount") / greatest(F.count("*"), lit(1))
    )
    df, (total_amount, mean) = materialize_with_metric(df, "attributes", global_stats)
    segments = union_all(
        list(search_segments_by_depth(df, len(attributes), mean, config))
    )
    drop_scratch_tables(df)
    candidates = segments.where("quality > bar").select(
        array_join("segment", " & ").alias("definition"),
        "rows",
        "amount",
        safe_divide("amount", lit(total_amount)).alias("share"),
        "quality",
    )
    return top_k_ranked(candidates, [desc("quality"), "definition"], config.count)
