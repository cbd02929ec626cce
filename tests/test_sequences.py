"""Test sequential pattern mining against brute-force enumeration of all subsequences."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.support import at, make_df, make_shop, collect_sorted_rows
from tillwatch.detectors.retries import mine_retry_patterns
from tillwatch.operators.sequences import mine_frequent_patterns


def mine_patterns(
    spark, sequences: list[str], *thresholds, **options
) -> dict[str, tuple]:
    """Map each pattern to (sequence count, sum of sequence keys, support). Event pairs share a timestamp."""
    events = [
        (key, n // 2, n, item)
        for key, items in enumerate(sequences)
        for n, item in enumerate(items)
    ]
    events = make_df(
        spark,
        "key bigint, time int, id int, item string",
        Random(0).sample(events, len(events)),
    )
    weights_df = make_df(
        spark,
        "key bigint, weight bigint",
        [(key, key) for key in range(len(sequences))],
    )
    rows = mine_frequent_patterns(
        events, weights_df, "key", ["time", "id"], *thresholds, **options
    ).collect()
    return {"".join(row.pattern): row[1:] for row in rows}


@pytest.mark.parametrize("piece_items", [2, 1024])
def test_support_matches_brute_force_regardless_of_chunk_size(sharded, piece_items):
    rng = Random(piece_items)
    keys_by_pattern = defaultdict(set)
    sequences = [
        "".join(rng.choices("fffsptx", k=rng.randrange(9))) for _ in range(300)
    ] + ["q"]
    for key, items in enumerate(sequences):
        for pattern in {
            "".join(subsequence)
            for size in range(1, 9)
            for subsequence in combinations(items, size)
        }:
            keys_by_pattern[pattern].add(key)
    non_empty_count = sum(map(bool, sequences))
    assert mine_patterns(
        sharded, sequences, 3, Fraction(1, 25), piece_items=piece_items
    ) == {
        pattern: (len(keys), sum(keys), len(keys) / non_empty_count)
        for pattern, keys in keys_by_pattern.items()
        if 25 * len(keys) >= non_empty_count
    }


def test_hot_key_sequence_is_fully_scanned_and_counted_once(spark):
    patterns = mine_patterns(spark, ["p" + "ft" * 30_000 + "s", "pfs", "sp", "ttt"], 2)
    assert {pattern: row[0] for pattern, row in patterns.items()} == {
        **dict.fromkeys(["p", "s"], 3),
        **dict.fromkeys(["f", "pf", "ps", "fs", "pfs", "t", "tt", "ttt"], 2),
    }


def test_retry_patterns_deduplicate_payments_and_order_by_timestamp_and_id(spark):
    attempts = [
        (1, 2, 0, "SUCCESS"),
        (1, 1, 0, " Failed"),
        (1, 1, 0, " Failed"),
        (2, 9, 0, "failed"),
    ]
    attempts += [
        (2, 9, 0, "failed"),
        (2, 8, 1, "\t"),
        (2, 7, 2, "success"),
        (3, 10, 0, "success"),
        (4, 11, 0, None),
    ]
    attempts += [
        (order_id, 20 + n, n, status)
        for order_id in (None, 99)
        for n, status in enumerate(["failed", "success"])
    ]
    payments = [
        {
            "order_id": order_id,
            "payment_id": payment_id,
            "payment_ts": at(minutes=minutes),
            "payment_status": status,
        }
        for order_id, payment_id, minutes, status in attempts
    ]
    shop = make_shop(
        spark,
        payments=[
            *payments,
            {"order_id": 3, "payment_id": 3, "payment_status": "failed"},
        ],
    )
    outcomes = [(1, 1, "12.50"), (2, 0, 0), (3, 1, 99), (4, 0, 0)]
    orders_df = make_df(
        spark, "order_id bigint, bad_outcome_flag int, loss_amount decimal", outcomes
    )
    patterns_df = mine_retry_patterns(orders_df, shop.payments, 2, Fraction(2, 3))
    assert collect_sorted_rows(patterns_df) == [
        ("failed>success", 2, 2, 2 / 3, 0.5, 12.5)
    ]
