"""Test the generic operators against brute-force results on skewed data, where one key holds a third of the rows."""

import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support import at, make_df, collect_sorted_rows
from tillwatch.operators.bursts import assign_cells_to_bursts, filter_burst_events
from tillwatch.operators.joins import lookup, lookup_with_suffix
from tillwatch.operators.ordered import (
    exact_median,
    with_running_totals,
    top_k_ranked,
    with_totals_as_of,
    with_rank,
)
from tillwatch.operators.zscores import compute_group_moments, with_z_score


@pytest.fixture
def random():
    return Random(3)


def random_skewed_key(rng):
    return "hot" if rng.random() < 1 / 3 else f"key-{rng.randrange(30)}"


def test_ranks_are_consecutive_in_sort_order(sharded, random):
    rows = [
        (row_id, random.choice([0, 0, 0, 1, 2, 9]))
        for row_id in random.sample(range(900), 900)
    ]
    df = make_df(sharded, "id int, level int", rows)
    order_by = [desc("level"), "id"]
    expected = [
        (rank, *row)
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[1], row[0])), 1)
    ]
    assert collect_sorted_rows(with_rank(df, order_by)) == expected
    assert collect_sorted_rows(top_k_ranked(df, order_by, 7)) == expected[:7]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_partitions(sharded, random, keys):
    rows = [
        (
            random_skewed_key(random),
            i,
            random.choice([None, -4, 1, 7]),
            random.randrange(9999),
        )
        for i in range(900)
    ]
    history_by_key, expected = defaultdict(list), []
    for key, row_id, amount, level in rows:
        history = history_by_key[key if keys else None]
        history.append((amount, level))
        amounts = [amount for amount, _ in history if amount is not None]
        expected.append(
            (
                key,
                row_id,
                sum(amounts) if amounts else None,
                max(level for _, level in history),
            )
        )
    df = make_df(sharded, "key string, id int, amount int, level int", rows)
    assert collect_sorted_rows(
        with_running_totals(df, keys, ["id"], ["amount"], ["level"])
    ) == sorted(expected)


def test_totals_as_of_include_all_events_with_equal_timestamp(sharded, random):
    def random_timestamp():
        return at(minutes=random.choice([5, 5, 5, random.randrange(10)]))

    events = [
        (random_skewed_key(random), random_timestamp(), event_id, random.randrange(5))
        for event_id in range(900)
    ]
    probes = [
        (
            probe_id,
            random.choice([random_skewed_key(random), "unseen"]),
            random_timestamp(),
        )
        for probe_id in range(300)
    ]
    totals_df = with_totals_as_of(
        make_df(sharded, "probe int, key string, at timestamp_ntz", probes),
        make_df(sharded, "key string, at timestamp_ntz, id int, amount int", events),
        ["key"],
        ["amount"],
    )
    expected = [
        (
            probe_id,
            probe_key,
            as_of,
            sum(
                amount
                for key, ts, _, amount in events
                if key == probe_key and ts <= as_of
            ),
        )
        for probe_id, probe_key, as_of in probes
    ]
    assert collect_sorted_rows(totals_df) == expected


def test_exact_median(sharded, random):
    counts = {
        (random_skewed_key(random), random.randrange(-50, 50)): random.randint(1, 3)
        for _ in range(200)
    }
    values_by_key = defaultdict(list)
    for (key, value), count in counts.items():
        values_by_key[key] += [value] * count
    rows = [(*pair, count) for pair, count in counts.items()] + [
        ("hot", None, 99),
        ("unknown", None, 1),
    ]
    medians_df = exact_median(
        make_df(sharded, "key string, value int, times int", rows),
        "key",
        "value",
        "times",
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_bursts_split_only_when_gap_is_exceeded(sharded, random):
    gap = timedelta(minutes=10)
    timestamps = [
        at(
            days=random.choice([0, -30000]),
            minutes=5 * random.randrange(150),
            microseconds=random.randrange(2),
        )
        for _ in range(900)
    ]
    events = sorted((random_skewed_key(random), ts) for ts in timestamps)
    expected = []
    for key, group in groupby(events, key=lambda event: event[0]):
        bursts = []
        for _, ts in group:
            if not bursts or ts - bursts[-1][-1] > gap:
                bursts.append([])
            bursts[-1].append(ts)
        expected += [(key, ts, burst[0], burst[-1]) for burst in bursts for ts in burst]
    df = make_df(sharded, "key string, time timestamp_ntz", events)
    assert (
        collect_sorted_rows(
            filter_burst_events(
                df,
                assign_cells_to_bursts(df, ["key"], "time", gap),
                ["key"],
                "time",
                gap,
            )
        )
        == expected
    )


def test_lookup_keeps_unmatched_rows_and_suffixes_conflicting_columns(sharded):
    fact_df = make_df(
        sharded, "name string, key int", [("a", 1), ("b", None), ("c", 3)]
    )
    dimension_df = make_df(
        sharded, "key int, name string", [(1, "one"), (None, "none")]
    )
    joined_df = lookup_with_suffix(fact_df, dimension_df, "key", "_other")
    assert joined_df.columns == ["name", "key", "name_other"]
    assert collect_sorted_rows(joined_df) == [
        ("a", 1, "one"),
        ("b", None, None),
        ("c", 3, None),
    ]


def test_z_scores(spark):
    groups = {
        "too few": [0, 0, 0, 100],
        "constant": ["0.10"] * 7,
        "on the memo threshold": [0, 0, 0, None, "33.33"],
        "on the standard threshold": ["0.07"] * 25 + ["1234.56"] * 4,
        "outlier": [0] * 7 + [100],
        "far from zero": [10**11] * 7 + [10**11 + 100],
        "at the limit": ["-9999999999999999.99"] * 4 + ["-9999999999999999.98"],
        "across a carry": ["9999999.99"] * 4 + ["10000000.00"],
        "a cent apart": ["9000000000.00"] * 4 + ["9000000000.01"],
        "absurd": [0] * 999 + ["9999999999999999.99"] * 111,
        None: [0] * 7 + [100],
    }
    amounts = [(name, amount) for name, values in groups.items() for amount in values]
    df = make_df(spark, "name string, amount decimal(18,2)", amounts)
    scores_df = with_z_score(
        lookup(df, compute_group_moments(df, "name", "amount"), "name"), "amount", "z"
    )
    assert dict(collect_sorted_rows(scores_df.groupBy("name").agg(F.max("z")))) == {
        "too few": 0,
        "constant": 0,
        "on the memo threshold": 2,
        "on the standard threshold": 2.5,
        "outlier": pytest.approx(7**0.5),
        "far from zero": pytest.approx(7**0.5),
        "at the limit": 2,
        "across a carry": 2,
        "a cent apart": 2,
        "absurd": pytest.approx(3),
        None: 0,
    }
