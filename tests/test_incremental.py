"""Stored tables reach the same state however often their jobs stop or repeat."""

from functools import partial

import pytest

from tests.support import (
    Stopped,
    assert_results_equal,
    at,
    make_shop,
    select,
    stopping_before,
    collect_sorted_rows,
    write_shop,
)
from tillwatch.incremental.orders import OrderStore
from tillwatch.incremental.scores import ScoreStore
from tillwatch.incremental.weeks import WeeklyMetricsStore
from tillwatch.plans import updates
from tillwatch.sources.concurrency import run_concurrently
from tillwatch.sources.shop import Shop


def test_order_loads_resume_after_a_stop_and_repeats_change_nothing(
    spark, unruly_dir, output
):
    with stopping_before(output.path("current_orders/2")), pytest.raises(Stopped):
        updates.orders_upsert(spark, unruly_dir, output.folder)
    store = OrderStore(output)
    assert store.loads_done() == 2

    expected = select(unruly_dir, "FROM orders_upsert")
    assert_results_equal(
        updates.orders_upsert(spark, unruly_dir, output.folder), expected
    )
    store.merge(5, Shop.from_parquet(spark, unruly_dir).orders)
    assert output.read("current_orders/4").isEmpty()
    assert_results_equal(store.read(), expected)


@pytest.mark.parametrize("data", ["unruly_dir", "medium_dir"])
def test_a_refresh_equals_scoring_from_scratch_even_after_a_stop(
    request, spark, output, data
):
    data_dir = request.getfixturevalue(data)
    with stopping_before(output.path("order_scores/1")), pytest.raises(Stopped):
        updates.incremental_rescore(spark, data_dir, output.folder)

    query = "SELECT order_id, risk_score, recommended_action FROM scored_orders"
    first_run = {
        order: decision
        for order, *decision in collect_sorted_rows(
            select(data_dir, query, landed_before="2025-02-24")
        )
    }
    expected = []
    for order, score, action in collect_sorted_rows(select(data_dir, query)):
        old_score, old_action = first_run.get(order, (None, None))
        if (old_score, old_action) != (score, action):
            expected.append(
                (
                    order,
                    "update" if order in first_run else "insert",
                    old_score,
                    score,
                    old_action,
                    action,
                )
            )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                updates.incremental_rescore(spark, data_dir, output.folder)
            )
            == expected
        )
    assert_results_equal(
        ScoreStore(output).read(),
        select(data_dir, "FROM order_risk_scores NATURAL JOIN order_actions"),
    )


def test_a_refresh_without_new_rows_changes_nothing(spark, small_dir, output):
    shop = Shop.from_parquet(spark, small_dir)
    store = ScoreStore(output)
    store.refresh(0, shop)
    store.refresh(1, shop, since=at(days=999))
    assert store.publish_changes(1).isEmpty()
    assert store.publish_changes(0).count() == store.read().count() > 0


def test_restating_writes_only_the_weeks_that_changed(spark, output):
    versions = [
        (1, 0, 10, 0),
        (2, 1, 10, 0),
        (3, 2, 10, 0),
        (2, 1, 25, 9),
        (3, 3, 10, 9),
    ]
    rows = [
        {
            "order_id": order,
            "user_id": 1,
            "order_ts": at(weeks=week),
            "net_amount": net,
            "ingested_at": at(weeks=late),
        }
        for order, week, net, late in versions
    ]
    shop = make_shop(spark, shop_orders=rows)
    ledger = WeeklyMetricsStore(output)
    ledger.publish(0, shop.landed(before=at(weeks=9)))
    statuses = [
        status
        for _, status in collect_sorted_rows(
            ledger.publish(1, shop).select("week_start", "status")
        )
    ]
    assert statuses == ["unchanged", "restated", "removed", "added"]
    assert output.read("weekly_figures/1").count() == 3

    assert collect_sorted_rows(ledger.publish(2, shop).select("status").distinct()) == [
        ("unchanged",)
    ]
    assert collect_sorted_rows(ledger.read().select("net_revenue")) == [
        (10,),
        (10,),
        (25,),
    ]


def test_later_runs_take_in_new_rows_and_equal_a_run_from_scratch(spark, tmp_path):
    def order(number: int, landed_week: int, amount: int = 10) -> dict:
        times = {"order_ts": at(weeks=number), "ingested_at": at(weeks=landed_week)}
        return {"order_id": number, "user_id": 1, "net_amount": amount, **times}

    # Order 4 turns up with an arrival time before that of rows already seen, and order 1 is corrected.
    arrivals = [
        [order(1, 0), order(2, 10)],
        [order(3, 12)],
        [order(4, 9), order(1, 12, amount=25)],
    ]

    def run_repeatedly(job) -> None:
        folder, orders = tmp_path / job.__name__, []
        for new_orders in arrivals:
            orders += new_orders
            data_dir = write_shop(folder / str(len(orders)), shop_orders=orders)
            result = collect_sorted_rows(job(spark, data_dir, str(folder / "out")))
        stored = sorted((folder / "out").rglob("*"))
        assert len(result) == 4
        assert (
            result
            == collect_sorted_rows(job(spark, data_dir))
            == collect_sorted_rows(job(spark, data_dir, str(folder / "out")))
        )
        assert sorted((folder / "out").rglob("*")) == stored

    jobs = updates.orders_upsert, updates.incremental_rescore, updates.kpi_restatement
    run_concurrently(spark, *(partial(run_repeatedly, job) for job in jobs))
