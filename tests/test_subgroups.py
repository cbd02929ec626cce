"""Tests for the pruned segment search, checked against a brute-force reference implementation."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array, col, concat, lit

from tests.support import make_df, collect_sorted_rows
from tillwatch.operators.subgroups import (
    SearchConfig,
    find_best_segments,
    search_segments_by_depth,
)

ATTRIBUTE_NAMES = "abcde"
SCHEMA = ", ".join(f"{name} string" for name in ATTRIBUTE_NAMES) + ", loss decimal"


def enumerate_segments(rows: list[tuple], max_depth: int) -> dict[tuple, list[int]]:
    segments = defaultdict(list)
    for *values, loss in rows:
        for depth in range(max_depth + 1):
            for segment in combinations(
                map("{}={}".format, ATTRIBUTE_NAMES, values), depth
            ):
                segments[segment].append(loss)
    return segments


def brute_force_best_segments(rows: list[tuple], config: SearchConfig) -> list[tuple]:
    segments = enumerate_segments(rows, config.max_conditions)
    global_mean = Fraction(sum(segments[()]), len(rows))
    lifts = {
        key: Fraction(sum(losses), len(losses)) - global_mean
        for key, losses in segments.items()
    }
    signed_squared_scores = {
        key: lift * abs(lift) * len(segments[key]) for key, lift in lifts.items()
    }
    ranked = sorted(
        (-signed_squared_scores[key], " & ".join(key), len(losses), sum(losses))
        for key, losses in segments.items()
        if key and len(losses) >= config.min_rows
        if all(
            signed_squared_scores[key] > signed_squared_scores[ancestor]
            for depth in range(len(key))
            for ancestor in combinations(key, depth)
        )
    )
    return [
        (
            rank,
            name,
            size,
            loss,
            pytest.approx(loss / sum(segments[()])),
            pytest.approx((-neg_squared_score) ** 0.5),
        )
        for rank, (neg_squared_score, name, size, loss) in enumerate(
            ranked[: config.count], 1
        )
    ]


def found(spark, rows: list[tuple], config: SearchConfig) -> list[tuple]:
    return collect_sorted_rows(
        find_best_segments(
            make_df(spark, SCHEMA, rows),
            {name: col(name) for name in ATTRIBUTE_NAMES},
            "loss",
            config,
        )
    )


def make_rows_with_planted_pattern(strength: int) -> list[tuple]:
    rng, rows = Random(strength), []
    for _ in range(6000):
        values = [rng.choice(["", "x", "y", "x & b=y"]) for _ in range(4)] + [
            str(int(rng.paretovariate(0.7)))
        ]
        noise = rng.choice([0, 0, 0, 0, -3, 11, 40])
        rows.append(
            (
                *values,
                noise
                + strength
                * (values[0] == "x" and values[2] == "" and values[3] == "y"),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("strength", "search"),
    [(0, SearchConfig()), (25, SearchConfig(5)), (300, SearchConfig(3, 5, 4))],
)
def test_best_segments_match_brute_force_search(sharded, strength, search):
    rows = make_rows_with_planted_pattern(strength)
    best_segments = found(sharded, rows, search)
    assert best_segments == brute_force_best_segments(rows, search)
    assert (best_segments[0][1] == "a=x & c= & d=y") == (strength > 0)


def test_bounds_prune_most_candidates_once_high_scoring_segments_are_found(spark):
    rows = make_rows_with_planted_pattern(3000)
    config = SearchConfig(count=2)
    conditions = array(
        *(concat(lit(f"{name}="), name) for name in ATTRIBUTE_NAMES)
    ).alias("conditions")
    conditions_df = make_df(spark, SCHEMA, rows).select(
        conditions, col("loss").alias("amount")
    )
    *_, deepest_level_df = search_segments_by_depth(
        conditions_df,
        len(ATTRIBUTE_NAMES),
        Decimal(sum(row[-1] for row in rows)) / len(rows),
        config,
    )
    unpruned_count = sum(
        len(key) == 3 and len(losses) >= 30
        for key, losses in enumerate_segments(rows, 3).items()
    )
    assert 0 < deepest_level_df.count() < unpruned_count / 10


def test_handles_redundant_conditions_small_segments_and_zero_total(spark):
    rows = [(*"xx---", 9)] * 4 + [(*"yy---", -12)] * 4 + [(*"zz---", 4)] * 3
    assert found(spark, rows, SearchConfig(min_rows=4)) == [
        (1, "a=x", 4, 36, None, 18),
        (2, "b=x", 4, 36, None, 18),
    ]


def test_equal_amounts_return_no_segments(spark):
    rows = [(*row[:-1], "0.07") for row in make_rows_with_planted_pattern(0)[:997]]
    assert found(spark, rows, SearchConfig()) == []
