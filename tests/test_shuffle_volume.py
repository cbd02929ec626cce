"""Tests for the monitoring run's shuffle volume and the optimizations that keep it low."""

import re
from collections import defaultdict
from collections.abc import Sequence

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    assert_results_equal,
    at,
    make_df,
    make_shop,
    make_rows,
    collect_sorted_rows,
    written_plans,
)
from tests.test_raw_folder import write_export
from tillwatch import monitoring
from tillwatch.monitoring import run_monitoring
from tillwatch.operators.joins import lookup_even
from tillwatch.operators.sieve import apply_bloom_filter
from tillwatch.reports import patterns
from tillwatch.reports.publishing import compute_curated_totals
from tillwatch.risk import enrichment
from tillwatch.risk.fact import build_detailed_facts, materialize_detailed_facts
from tillwatch.risk.validation import ValidationError
from tillwatch.sources.raw_folder import (
    FILE_NAMES,
    Dialect,
    read_raw_folder,
    write_raw_folder,
)
from tillwatch.sources.shop import Shop


def count_column_shuffles(column: str, plans: Sequence[str]) -> int:
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "".join(plans)))


def test_monitoring_run_shuffles_order_columns_once(sharded, tmp_path):
    with written_plans(sharded) as plans:
        published = run_monitoring(
            sharded,
            write_export(tmp_path / "raw"),
            str(tmp_path),
            dialect=Dialect(text_ids=True),
        )
    assert count_column_shuffles("delivery_note", plans) == 1
    fact_df = published.curated["fact_orders_enriched"].select(
        "order_id", "device_id", "channel", "`utm.source`"
    )
    assert collect_sorted_rows(fact_df) == [
        ("O1", "D1", "Ads", "second"),
        ("O2", "unknown", None, None),
    ]
    assert sharded.catalog.listTables(pattern="tillwatch_*") == []


def test_materialized_facts_match_unmaterialized_facts(sharded, unruly_dir):
    shop = Shop.from_parquet(sharded, unruly_dir)
    assert_results_equal(
        materialize_detailed_facts(shop), build_detailed_facts(shop).toArrow()
    )


def test_null_order_id_fails_validation(spark, tmp_path):
    raw_dir = write_export(tmp_path / "raw", orders="order_id,user_id\nO1,U1\n,U1\n")
    with pytest.raises(ValidationError, match="1 rows without an order id"):
        run_monitoring(spark, raw_dir, str(tmp_path), dialect=Dialect(text_ids=True))


def test_invalid_id_raises_even_in_session_without_orders(spark, tmp_path):
    raw_shop = read_raw_folder(
        spark,
        write_export(tmp_path / "raw", sessions="session_id,user_id\n1,1\n2,U2\n"),
    )
    shop = make_shop(
        spark, shop_orders=make_rows("order_id session_id", (1, 1))
    ).replacing(shop_sessions=raw_shop.sessions)
    with pytest.raises(Exception, match="sessions.csv needs text ids"):
        materialize_detailed_facts(shop)


@pytest.mark.parametrize(("max_blocks", "most_others"), [(1 << 20, 800), (3, 40_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_blocks, most_others
):
    filtered_ids = [
        row.id
        for row in apply_bloom_filter(
            spark.range(50_000), spark.range(0, 50_000, 5), 10_000, max_blocks
        ).collect()
    ]
    assert sorted(key for key in filtered_ids if key % 5 == 0) == list(
        range(0, 50_000, 5)
    )
    assert len(filtered_ids) <= 10_000 + most_others


@pytest.mark.parametrize("hot_from", [1, 100])
def test_session_join_filters_before_shuffle_and_splits_hot_keys(
    sharded, monkeypatch, capsys, hot_from
):
    monkeypatch.setattr(enrichment, "_HOT_SESSION_ORDERS", hot_from)
    shop = make_shop(
        sharded,
        shop_orders=make_rows("order_id session_id", (1, 7), (2, 7), (3, None), (4, 9)),
        shop_sessions=make_rows(
            "session_id session_ts channel",
            (7, at(), "old"),
            (7, at(days=1), "new"),
            (8, at(), "ads"),
        ),
    )
    enriched_df = enrichment.with_sessions(shop.orders, shop.sessions).select(
        "order_id", "channel"
    )
    enriched_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(session_id") < plan.index(
        "BroadcastHashJoin"
    )
    assert ("Exchange hashpartitioning(xxhash64" in plan) == (hot_from == 1)
    assert collect_sorted_rows(enriched_df) == [
        (1, "new"),
        (2, "new"),
        (3, None),
        (4, None),
    ]


def test_null_join_keys_are_spread_across_partitions_and_unmatched(sharded):
    left_df = sharded.range(400).withColumn("key", lit(None).cast("long"))
    left_df = left_df.union(
        sharded.range(400, 401).withColumn("key", F.hash("id").cast("long"))
    )
    dimension_df = sharded.range(401).selectExpr(
        "bigint(hash(id)) AS key", "id AS found"
    )
    joined_rows = (
        lookup_even(left_df, dimension_df, "key", "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert [row.found for row in joined_rows if row.found is not None] == [400]
    assert len(joined_rows) == 401 and len({row.task for row in joined_rows}) == 4


def test_compressed_raw_folder_matches_uncompressed(spark, unruly_dir, tmp_path):
    for folder, compression in (("plain", None), ("packed", "gzip")):
        write_raw_folder(
            spark,
            Shop.from_parquet(spark, unruly_dir),
            str(tmp_path / folder),
            compression,
        )
    assert {path.suffix for path in (tmp_path / "packed").glob("*/part-*")} == {".gz"}
    uncompressed, compressed = (
        read_raw_folder(spark, str(tmp_path / folder)) for folder in ("plain", "packed")
    )
    for table in FILE_NAMES:
        assert_results_equal(
            compressed.table(table), uncompressed.table(table).toArrow()
        )


def test_memo_does_not_reshuffle_order_columns(sharded, tmp_path):
    raw_dir = write_export(tmp_path / "raw")
    with written_plans(sharded) as plans:
        memo_df = run_monitoring(
            sharded, raw_dir, str(tmp_path), dialect=Dialect(text_ids=True), memo=True
        ).memo
    assert count_column_shuffles("delivery_note", plans) == 1
    assert collect_sorted_rows(
        memo_df.where("table_name = 'queue_examples'").select("position", "label")
    ) == [(1, "O1"), (2, "O2")]


def test_orders_with_missing_devices_and_fractional_quantities_are_shuffled_once(
    sharded, tmp_path
):
    raw_dir = write_export(
        tmp_path / "raw",
        users="user_id\nU1\n",
        order_items="order_id,product_id,qty\nO1,P1,0.25\n",
    )
    with written_plans(sharded) as plans:
        curated = run_monitoring(
            sharded,
            raw_dir,
            str(tmp_path),
            dialect=Dialect(True, fractional_quantities=True),
        ).curated
    assert count_column_shuffles("delivery_note", plans) == 1
    columns = (
        "order_id",
        "total_qty",
        "device_orders_count",
        "coupon_users_per_device",
    )
    assert collect_sorted_rows(curated["fact_orders_enriched"].select(*columns)) == [
        ("O1", 0.25, 1, 0),
        ("O2", 0, 1, 0),
    ]


def test_shuffle_partitions_scale_with_order_count_and_are_restored_after_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monitoring, "_ORDERS_PER_TASK", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    with written_plans(session) as plans:
        published = run_monitoring(
            session,
            write_export(tmp_path / "raw"),
            str(tmp_path),
            dialect=Dialect(text_ids=True),
        )
    assert set(
        re.findall(r"hashpartitioning\(order_id#\d+, (\d+)\)", "".join(plans))
    ) == {"4"}
    assert session.conf.get("spark.sql.shuffle.partitions") == "2"
    assert collect_sorted_rows(
        published.curated["investigation_queue"].select("rank", "order_id")
    ) == [(1, "O1"), (2, "O2")]


def test_order_timestamp_is_not_shuffled_for_user_join(sharded):
    shop = make_shop(
        sharded,
        shop_orders=make_rows(
            "order_id user_id order_ts", (1, 7, at(days=3)), (2, None, at())
        ),
        shop_users=make_rows("user_id signup_ts", (7, at())),
    )
    with written_plans(sharded) as plans:
        facts_df = materialize_detailed_facts(shop)
    assert count_column_shuffles("order_ts", plans) == 1
    assert collect_sorted_rows(facts_df.select("order_id", "days_since_signup")) == [
        (1, 3),
        (2, enrichment.UNKNOWN_AGE_DAYS),
    ]


def test_totals_aggregate_amounts_separately_from_ids_and_detect_duplicate_orders(
    sharded, capsys
):
    curated_df = make_df(
        sharded,
        "order_id bigint, net_amount decimal",
        [(1, 10), (1, 10), (2, None), (None, 5)],
    )
    placeholder_columns = dict.fromkeys(
        ("orders", "orders_count", "net_revenue", "refund_amount"), lit(0)
    )
    totals_df = compute_curated_totals(
        defaultdict(lambda: curated_df.withColumns(placeholder_columns))
    )
    totals_df.explain()
    assert capsys.readouterr().out.count("Expand") == 2
    assert collect_sorted_rows(totals_df.where("orders > 0")) == [
        ("fact_orders_enriched", 4, 2, 25),
        ("investigation_queue", 4, 2, 25),
    ]


def test_memo_run_fully_profiles_only_top_devices(sharded, tmp_path, monkeypatch):
    users_csv = "user_id,device_id\n" + "".join(
        f"U{user},D{min(user, 21)}\n" for user in range(10, 23)
    )
    orders_csv = "order_id,user_id\n" + "".join(
        f"O{user},U{user}\n" for user in range(10, 23)
    )
    raw_dir = write_export(tmp_path / "raw", users=users_csv, orders=orders_csv)
    device_counts = []
    original_most_suspicious = patterns.most_suspicious

    def spy_most_suspicious(entities, count):
        device_counts.append(entities.where("kind = 'device'").count())
        return original_most_suspicious(entities, count)

    monkeypatch.setattr(patterns, "most_suspicious", spy_most_suspicious)
    memo_df = run_monitoring(
        sharded, raw_dir, str(tmp_path), dialect=Dialect(text_ids=True), memo=True
    ).memo
    assert device_counts == [10]
    assert collect_sorted_rows(
        memo_df.where("table_name = 'top_pattern_per_type' AND position = 3").select(
            "label"
        )
    ) == [("D21",)]


@pytest.mark.parametrize("count", [1, 2, 3, 10])
def test_preranking_devices_preserves_patterns_including_ties(sharded, count):
    orders = [
        ("d", 1, 5),
        ("d", 2, 5),
        ("c", 3, 40),
        ("b", 4, 20),
        ("b", 4, 20),
        ("a", 5, 20),
        ("", None, 90),
    ]
    scored_df = make_df(
        sharded,
        "device_id string, user_id bigint, risk_score int",
        [*orders, (None, 6, 99)],
    ).selectExpr(
        "*",
        "'x' coupon_id",
        "string(user_id) shipping_pincode",
        "1.5 refund_amount",
        "1 rto_flag",
        "5D discount_pct",
    )
    expected = patterns.patterns_summary(scored_df, count).toArrow()
    assert_results_equal(
        patterns.patterns_summary(scored_df, count, stored=True), expected
    )


@pytest.mark.parametrize(("hot_from", "shuffles"), [(3, 1), (2, 2)])
def test_line_items_are_shuffled_once_unless_an_order_is_a_hot_key(
    sharded, tmp_path, monkeypatch, hot_from, shuffles
):
    monkeypatch.setattr(enrichment, "_HOT_ORDER_LINES", hot_from)
    raw_dir = write_export(
        tmp_path / "raw",
        order_items="order_id,product_id,qty\nO1,P1,0.25\nO1,P1,0.5\nO1,P2,0.5\nO2,,\n",
    )
    shop = read_raw_folder(sharded, raw_dir, Dialect(True, fractional_quantities=True))
    with written_plans(sharded) as plans:
        facts_df = materialize_detailed_facts(shop)
    assert count_column_shuffles("category", plans) == shuffles
    baskets_df = facts_df.select("order_id", "item_count", "total_qty", "top_category")
    assert collect_sorted_rows(baskets_df) == [
        ("O1", 2, 1.25, "toys"),
        ("O2", 0, 1, "unknown"),
    ]
