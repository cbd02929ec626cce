"""Tests that streaming jobs match the batch result regardless of arrival order, micro-batch boundaries or restarts."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path
from random import Random
from threading import current_thread, main_thread
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support import (
    make_arrow_table,
    assert_results_equal,
    at,
    make_shop,
    select,
    stopping_before,
    collect_sorted_rows,
)
from tillwatch.sources.output import Output
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.scratch import materialize
from tillwatch.sources.shop import Shop
from tillwatch.streaming.devices import CouponDeviceAlerts, DeviceBursts
from tillwatch.streaming.job import StreamJob, read_stream
from tillwatch.streaming.orders import (
    OrderScoring,
    WeeklyOrderKpis,
    get_or_create_snapshot,
)
from tillwatch.streaming.payments import (
    PaymentFailureAlerts,
    UnpaidOrders,
    union_checkouts_and_payments,
)

# SQL definition name -> (job factory, source tables, table that the job writes last).
JOBS = {
    "stream_order_scoring": (
        lambda output, shop: OrderScoring(
            output, shop, get_or_create_snapshot(shop, date(2025, 2, 1), output)
        ),
        ["shop_orders"],
        "decisions",
    ),
    "stream_weekly_order_kpis": (
        lambda output, _: WeeklyOrderKpis(output),
        ["shop_orders"],
        "weekly_order_kpis",
    ),
    "stream_payment_failure_alerts": (
        lambda output, _: PaymentFailureAlerts(output),
        ["payments"],
        "payment_failure_alerts",
    ),
    "stream_unpaid_orders": (
        lambda output, _: UnpaidOrders(output),
        ["shop_orders", "payments"],
        "held_checkouts",
    ),
    "stream_coupon_device_alerts": (
        lambda output, shop: CouponDeviceAlerts(output, shop.users),
        ["shop_orders"],
        "coupon_device_alerts",
    ),
    "stream_device_bursts": (
        lambda output, _: DeviceBursts(output),
        ["shop_sessions"],
        "device_bursts",
    ),
}


def write_to_inbox(base_dir: Path, table: str, rows: pa.Table | list[dict]) -> None:
    inbox = base_dir / f"{table}.parquet"
    inbox.mkdir(parents=True, exist_ok=True)
    rows = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(SCHEMAS[table], rows)
    )
    pq.write_table(rows, inbox / f"{len(list(inbox.iterdir()))}.parquet")


def read_input_streams(spark, base_dir: Path, tables: list[str]):
    streams = [
        read_stream(spark, str(base_dir), table, files_per_batch=1) for table in tables
    ]
    return union_checkouts_and_payments(*streams) if len(streams) > 1 else streams[0]


@pytest.fixture(scope="module")
def interrupted_runs(spark, unruly_dir, tmp_path_factory) -> dict[str, Future]:
    """Run each job on three micro-batches of out-of-order, partly duplicated rows, restarting midway through the second."""

    def run_with_restart(name: str, base_dir: Path) -> pa.Table:
        build_job, tables, _ = JOBS[name]
        for table in tables:
            rows = pq.read_table(f"{unruly_dir}/{table}.parquet")
            permutation = Random(8).sample(range(rows.num_rows), rows.num_rows)
            for batch_indices in (
                permutation[::3],
                permutation[1::3],
                permutation[2::3] + permutation[:100],
            ):
                write_to_inbox(base_dir, table, rows.take(batch_indices))
        output = Output(spark, str(base_dir / "out"))
        shop = Shop.from_parquet(spark, unruly_dir)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            build_job(output, shop).catch_up(
                read_input_streams(spark, base_dir, tables)
            )
        return (
            build_job(output, shop)
            .catch_up(read_input_streams(spark, base_dir, tables))
            .toArrow()
        )

    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    last_commit_paths = [
        f"{job_dirs[name]}/out/{last_table}/1"
        for name, (*_, last_table) in JOBS.items()
    ]
    with stopping_before(*last_commit_paths), ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(run_with_restart, name, base_dir)
            for name, base_dir in job_dirs.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_batch_result(interrupted_runs, unruly_dir, name):
    expected = select(unruly_dir, f"FROM {name}")
    assert expected.num_rows
    assert_results_equal(interrupted_runs[name].result(), expected)


def test_late_session_merges_two_bursts(spark, output, tmp_path):
    def ingest_sessions(*minutes):
        rows = [
            {"session_id": minute, "device_id": "bot", "session_ts": at(minutes=minute)}
            for minute in minutes
        ]
        write_to_inbox(tmp_path, "shop_sessions", rows)
        bursts_df = DeviceBursts(output).catch_up(
            read_input_streams(spark, tmp_path, ["shop_sessions"])
        )
        return collect_sorted_rows(bursts_df.select("burst_start", "sessions"))

    assert ingest_sessions(*range(5), *range(64, 69), *range(500, 505)) == [
        (at(), 5),
        (at(minutes=64), 5),
        (at(minutes=500), 5),
    ]
    assert ingest_sessions(34) == [(at(), 11), (at(minutes=500), 5)]


def test_continuously_active_device_writes_only_new_sessions_per_batch(spark, output):
    job = DeviceBursts(output)
    for batch_id in range(4):
        session_ids = range(100 * batch_id - 10, 100 * batch_id + 100)
        rows = [
            {
                "session_id": i,
                "user_id": i % 7,
                "device_id": "bot",
                "session_ts": at(minutes=i),
            }
            for i in session_ids
        ]
        job.process(make_shop(spark, shop_sessions=rows).sessions, batch_id)
    assert [
        output.read(f"run_sessions/{batch_id}").count() for batch_id in range(4)
    ] == [110, 100, 100, 100]
    assert collect_sorted_rows(job.result()) == [
        ("bot", at(minutes=-10), at(minutes=399), 410, 7)
    ]


@pytest.mark.parametrize(
    "name", ["stream_order_scoring", "stream_coupon_device_alerts"]
)
def test_later_batches_do_not_rescan_static_tables(spark, small_dir, output, name):
    shop = Shop.from_parquet(spark, small_dir)
    job = JOBS[name][0](output, shop)
    scanned_files = []
    original_parquet = DataFrameWriter.parquet
    orders_df = materialize(shop.orders, "arrived")
    job.process(orders_df.where("order_id % 2 = 0"), 0)

    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        if current_thread() is main_thread():
            scanned_files.extend(writer._df.inputFiles())
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_parquet):
        job.process(orders_df.where("order_id % 2 = 1"), 1)
    assert scanned_files and not [path for path in scanned_files if small_dir in path]


def test_late_arriving_payment_releases_held_checkout(spark, output, tmp_path):
    def get_held_checkouts():
        return UnpaidOrders(output).catch_up(
            read_input_streams(spark, tmp_path, ["shop_orders", "payments"])
        )

    successful_payment = {"order_id": 1, "payment_status": "SUCCESS"}
    write_to_inbox(tmp_path, "shop_orders", [{"order_id": 1, "order_ts": at()}])
    write_to_inbox(
        tmp_path,
        "payments",
        [{**successful_payment, "payment_id": 1, "payment_ts": at(minutes=31)}],
    )
    assert collect_sorted_rows(get_held_checkouts()) == [(1, at(), 0, 0, None)]
    write_to_inbox(
        tmp_path,
        "payments",
        [{**successful_payment, "payment_id": 2, "payment_ts": at(minutes=-5)}],
    )
    assert get_held_checkouts().isEmpty()


def test_timestamp_correction_retracts_order_from_previous_week(
    spark, output, tmp_path
):
    def ingest_order(order_ts):
        write_to_inbox(tmp_path, "shop_orders", [{"order_id": 1, "order_ts": order_ts}])
        weekly_kpis_df = WeeklyOrderKpis(output).catch_up(
            read_input_streams(spark, tmp_path, ["shop_orders"])
        )
        return collect_sorted_rows(weekly_kpis_df.select("week_start", "orders"))

    assert ingest_order(at()) == [(at().date(), 1)]
    assert ingest_order(at(weeks=1)) == [(at(weeks=1).date(), 1)]
    assert ingest_order(None) == []


def test_micro_batches_run_with_adaptive_query_execution(spark, output, tmp_path):
    class Probe(StreamJob):
        def process(self, batch_df, batch_id):
            self.adaptive = batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")

        def result(self):
            return self.adaptive

    write_to_inbox(tmp_path, "payments", [{"payment_id": 1}])
    assert (
        Probe(output).catch_up(read_input_streams(spark, tmp_path, ["payments"]))
        == "true"
    )
