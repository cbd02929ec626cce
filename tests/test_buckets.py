"""Tests for the tables bucketed by order ID: query plans, incremental loads and file layout."""

import shutil
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stopped,
    assert_results_equal,
    at,
    make_shop,
    stopping_before,
    collect_sorted_rows,
)
from tillwatch.incremental.buckets import BucketedOrders, _merged
from tillwatch.risk.fact import order_facts
from tillwatch.sources.output import Output
from tillwatch.sources.shop import Shop

CUT_OFF = date(2025, 1, 8)


@pytest.fixture(scope="module")
def folder(sharded, unruly_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("buckets") / "it's a store")
    shop = Shop.from_parquet(sharded, unruly_dir)
    store = BucketedOrders(Output(sharded, store_dir), buckets=3)
    store.load("recent", shop.landed(since=CUT_OFF))
    store.load("history", shop.landed(before=CUT_OFF))
    return store_dir


def test_reopened_store_matches_facts_from_raw_tables(spark, unruly_dir, folder):
    shop = Shop.from_parquet(spark, unruly_dir)
    expected_df = order_facts(shop)
    assert_results_equal(
        BucketedOrders(Output(spark, folder))
        .order_facts(shop)
        .select(expected_df.columns),
        expected_df.toArrow(),
    )


def test_deduplication_aggregation_and_joins_avoid_shuffle(sharded, folder, capsys):
    orders_df = BucketedOrders(Output(sharded, folder)).orders()
    orders_df.collect()
    orders_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and "SortMergeJoin" in plan
        and plan.count("Bucketed: true") == 4
    )


def test_order_lookup_prunes_to_one_bucket_per_table(sharded, folder, capsys):
    BucketedOrders(Output(sharded, folder)).orders().where("order_id = 7").explain(
        "formatted"
    )
    assert capsys.readouterr().out.count("SelectedBucketsCount: 1 out of 3") == 4


def test_merging_loads_avoids_shuffle(sharded, folder, capsys):
    store = BucketedOrders(Output(sharded, folder))
    for table, df in store._tables(store._attempts().values()).items():
        _merged(table, df).explain("formatted")
    plans = capsys.readouterr().out
    assert "Exchange" not in plans and plans.count("Bucketed: true") == 4


def test_compaction_leaves_one_file_per_bucket_and_preserves_data_when_interrupted(
    spark, unruly_dir, output
):
    shop = Shop.from_parquet(spark, unruly_dir)
    store = BucketedOrders(output, buckets=2)
    for load_name, period in zip(
        ("first", "second", "open"), pairwise([None, CUT_OFF, date(2025, 1, 15), None])
    ):
        store.load(load_name, shop.landed(*period))
    expected = store.orders().toArrow()
    with stopping_before(output.path("loads/3")), pytest.raises(Stopped):
        store.compact()
    assert_results_equal(store.orders(), expected)

    store.compact(except_loads=["open"])
    store.load("open", shop.landed(since=date(2025, 1, 15)))
    with pytest.raises(ValueError, match="'first' was compacted"):
        store.load("first", shop)
    store.compact(except_loads=["first"])
    for unused_dir in store.unused_folders():
        shutil.rmtree(unused_dir)
    assert len(list(Path(output.folder).glob("*/attempt=*/*.parquet"))) == 4 * 2
    assert_results_equal(store.orders(), expected)


def test_rejects_mismatched_bucket_count(spark, folder):
    with pytest.raises(ValueError, match="has 3 buckets, not 5"):
        BucketedOrders(Output(spark, folder), buckets=5)


def test_retried_loads_are_not_double_counted_and_hot_key_is_preaggregated(
    spark, output
):
    def make_batch(num_failures: int) -> Shop:
        versions = [
            {"order_id": 1, "ingested_at": at(seconds=n)} for n in range(num_failures)
        ]
        return make_shop(
            spark,
            shop_orders=versions,
            payments=[{"order_id": 1, "payment_status": "FAILED"}] * num_failures,
        )

    store = BucketedOrders(output, buckets=2)
    store.load("monday", make_batch(1000))
    with stopping_before(output.path("loads/1")), pytest.raises(Stopped):
        store.load("tuesday", make_batch(30))
    assert collect_sorted_rows(store.orders().select("failed_attempts")) == [(1000,)]
    store.load("tuesday", make_batch(30))
    store.load("monday", make_batch(2000))
    assert collect_sorted_rows(store.orders().select("failed_attempts")) == [(2030,)]
    assert [
        pq.read_table(output.path(table)).num_rows
        for table in ("shop_orders", "payments")
    ] == [4, 4]
