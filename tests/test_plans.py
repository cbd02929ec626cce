"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.support import at
from tillwatch.functions.times import timestamp_literal
from tillwatch.operators.joins import hash_bucket, lookup
from tillwatch.operators.ordered import with_totals_as_of
from tillwatch.plans import orders, reports
from tillwatch.risk.fact import order_facts, scored_orders, select_scoring_inputs
from tillwatch.sources.shop import Shop
from tillwatch.sources.upsert_table import UpsertTable


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def crowded(spark):
    """Return a DataFrame with one hot key, in a session with 20 shuffle partitions and a 1 KB skew threshold."""
    session = spark.newSession()
    for name, value in {
        "shuffle.partitions": "20",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session.range(0, 60_000, 1, 20).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def test_lookup_splits_skewed_partition_unlike_plain_join(crowded):
    counts_df = crowded.groupBy("key").agg(count("*").alias("rows"))
    both_sides_predicate = "concat(text, coalesce(rows, 0)) != ''"
    assert (
        largest_partition_share(
            crowded.join(counts_df, "key", "left").where(both_sides_predicate)
        )
        > 1 / 3
    )
    assert (
        largest_partition_share(
            lookup(crowded, counts_df, "key").where(both_sides_predicate)
        )
        < 0.1
    )


def test_consecutive_lookups_on_hot_key_both_use_skew_join(crowded, executed_plan):
    counts_df = crowded.groupBy("key").count()
    max_ids_df = crowded.groupBy("key").agg(F.max("id").alias("last_id"))
    plan = executed_plan(lookup(lookup(crowded, counts_df, "key"), max_ids_df, "key"))
    assert len(re.findall(r"\* SortMergeJoin\(skew=true\)", plan)) == 2


def test_totals_as_of_split_hot_key_with_identical_timestamps(crowded):
    events_df = crowded.withColumns({"at": timestamp_literal(at()), "one": lit(1)})
    totals_df = with_totals_as_of(events_df.drop("one"), events_df, ["key"], ["one"])
    assert largest_partition_share(totals_df.where("one > 0")) < 0.15
    assert totals_df.where("key = 0").select("one").distinct().collect() == [(20_000,)]


def test_versions_are_partially_deduplicated_before_shuffle(
    spark, small_dir, executed_plan
):
    assert re.search(
        r"row_number\(\), 1, Partial",
        executed_plan(orders.current_sessions(spark, small_dir)),
    )


def test_scoring_prunes_columns_and_avoids_unscalable_operators(
    sharded, small_dir, executed_plan
):
    shop = Shop.from_parquet(sharded, small_dir)
    plans = executed_plan(select_scoring_inputs(order_facts(shop))) + executed_plan(
        scored_orders(shop)
    )
    assert "payment_status" in plans
    for forbidden in (
        "delivery_note",
        "unit_price",
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Broadcast",
    ):
        assert forbidden not in plans


def test_ingestion_cutoff_is_pushed_down_to_scan(spark, small_dir, executed_plan):
    assert "LessThan(ingested_at" in executed_plan(
        Shop.from_parquet(spark, small_dir).landed(before=at()).payments
    )


def test_batch_key_range_is_pushed_down_to_state_scan(spark, output, executed_plan):
    table = UpsertTable(output, "table", ["id"], "id bigint")
    table.commit(0, spark.range(100))
    plan = executed_plan(table.read(matching=spark.range(40, 45)))
    assert "GreaterThanOrEqual(id,40)" in plan and "LessThanOrEqual(id,44)" in plan


def test_batch_spanning_full_id_range_scans_only_matching_bucket_pages(spark, output):
    table = UpsertTable(output, "table", ["bucket", "id"], "bucket smallint, id bigint")
    bucket = hash_bucket("id")
    table.commit(0, spark.range(0, 2_000_000, 1, 1).withColumn("bucket", bucket))
    matched_df = table.read(
        matching=spark.range(0, 2_000_000, 999_999).withColumn("bucket", bucket)
    )
    assert sorted(row.id for row in matched_df.collect()) == [0, 999_999, 1_999_998]
    scan = matched_df._jdf.queryExecution().executedPlan().executedPlan()
    while scan.nodeName().endswith("QueryStage"):
        scan = scan.plan().collectLeaves().head()
    assert (
        scan.nodeName().startswith("Scan")
        and scan.metrics().apply("numOutputRows").value() <= 2_000_000 / 10
    )


def test_shortlist_avoids_global_sort(sharded, medium_dir, executed_plan):
    plan = executed_plan(reports.review_shortlist(sharded, medium_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
