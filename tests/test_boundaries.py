"""Hand-computed boundary cases, at and just beyond each job's time, count and amount thresholds."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from tests.support import (
    at,
    monday_of_week,
    make_numbered_rows,
    make_rows,
    collect_sorted_rows,
    write_shop,
)
from tillwatch.plans import get_jobs

FAILED, PAID = "FAILED", "SUCCESS"

# Job name -> (input tables, output columns to check, expected rows).
CASES = {
    "card_testing_bursts": (
        {
            "shop_orders": make_numbered_rows("order_id user_id", (1,), (2,)),
            "payments": make_numbered_rows(
                "payment_id order_id payment_ts payment_status",
                *((1, ts, FAILED) for ts in (at(), at(), at(minutes=10))),
                (1, at(minutes=20), PAID),
                *(
                    (2, ts, FAILED)
                    for ts in (at(), at(), at(minutes=10, microseconds=1))
                ),
            ),
        },
        "user_id failures got_through",
        [(1, 3, True)],
    ),
    "pre_order_activity": (
        {
            "shop_orders": make_rows(
                "order_id user_id session_id order_ts", (1, 1, 3, at(hours=24))
            ),
            "shop_sessions": make_numbered_rows(
                "session_id user_id device_id session_ts",
                (1, "phone", at(microseconds=-1)),
                (1, "tablet", at()),
                (1, "phone", at(hours=24)),
                (2, "phone", at(hours=24)),
                (3, "phone", at(hours=24, microseconds=1)),
            ),
        },
        "user_sessions user_devices device_sessions device_users",
        [(2, 2, 2, 2)],
    ),
    "point_in_time_signals": (
        {
            "shop_orders": make_numbered_rows(
                "order_id user_id order_ts", (1, at()), (1, at()), (1, at(days=1))
            ),
            "refunds": make_numbered_rows(
                "refund_id order_id refund_amount refund_ts",
                (1, 5, at(days=1)),
                (2, 5, at(days=1, microseconds=1)),
            ),
            "shipments": make_numbered_rows(
                "shipment_id order_id shipment_status shipment_ts",
                (2, "RTO", at(days=1)),
            ),
        },
        "order_id pincode_orders_count prior_refunds_count pincode_rto_rate",
        [(1, 2, 0, 0), (2, 2, 0, 0), (3, 3, 1, 1 / 3)],
    ),
    # Each order sharing the device and pincode adds 1.3 points. The RTO adds 14, but only once it is known.
    "point_in_time_scores": (
        {
            "shop_orders": make_numbered_rows(
                "order_id order_ts", (at(),), (at(days=1),)
            ),
            "shipments": make_numbered_rows(
                "shipment_id order_id shipment_status shipment_ts",
                (1, "RTO", at(days=1)),
            ),
        },
        "order_id risk_score hindsight_score",
        [(1, 1, 17), (2, 17, 17)],
    ),
    "pilot_readout": (
        {
            "pilot_assignments": make_numbered_rows(
                "user_id pilot arm assigned_ts",
                ("p", "control", at()),
                ("p", "treatment", at()),
            ),
            "shop_orders": make_numbered_rows(
                "order_id user_id order_ts",
                (1, at()),
                (1, at(days=28, microseconds=-1)),
                (1, at(days=28)),
            ),
            "refunds": make_numbered_rows(
                "refund_id order_id refund_amount", (1, 1), (2, 10), (3, 100)
            ),
        },
        "control_orders treatment_orders loss_prevented std_error",
        [(2, 0, 11, None)],
    ),
    # Sample size per arm: 7.85 * (0.5 * 0.5 + 0.45 * 0.55) / 0.05^2 = 1562.15, rounded up.
    "pilot_sample_sizes": (
        {
            "shop_orders": make_numbered_rows(
                "order_id payment_method order_ts", ("COD", at()), ("COD", at())
            ),
            "shipments": make_numbered_rows(
                "shipment_id order_id shipment_status", (1, "RTO")
            ),
        },
        "target_orders orders_per_arm weeks_needed",
        [(0, None, None)] * 3 + [(2, 1563, 1563)],
    ),
    # The control user's window ends exactly at the end of February. Half a day of the treated user's is in January.
    "monthly_loss_prevented": (
        {
            "pilot_assignments": make_numbered_rows(
                "user_id pilot arm assigned_ts",
                ("p", "control", datetime(2025, 2, 1)),
                ("p", "treatment", datetime(2025, 1, 31, 12)),
            ),
            "shop_orders": make_numbered_rows(
                "order_id user_id order_ts",
                (1, at(weeks=5)),
                (2, at(weeks=5)),
                (1, datetime(2025, 3, 1)),
            ),
            "refunds": make_numbered_rows(
                "refund_id order_id refund_amount", (1, 56), (2, 5), (3, 999)
            ),
        },
        "month_start control_days treatment_days loss_prevented",
        [(date(2025, 1, 1), 0, 0.5, None)] * 2 + [(date(2025, 2, 1), 28, 27.5, 50)] * 2,
    ),
    # The success ties with the second failure, so a call is triggered at a threshold of 2.
    # It precedes the third failure, so none is triggered at a threshold of 3.
    "payment_control_sizing": (
        {
            "shop_orders": make_numbered_rows(
                "order_id order_ts net_amount", (at(), 40)
            ),
            "payments": 2
            * make_numbered_rows(
                "payment_id order_id payment_ts payment_status",
                *((1, ts, FAILED) for ts in (at(), at(), at(seconds=1), None)),
                (1, at(), PAID),
            ),
        },
        "min_failures target_orders peak_daily_calls failures_stopped revenue_at_risk",
        [(2, 1, 1, 1, 40), (3, 0, 0, 0, 0)],
    ),
    # The first week's loss doubled at lag 1, so the second week's loss is projected to double too.
    "loss_maturation": (
        {
            "shop_orders": make_numbered_rows(
                "order_id order_ts", (at(),), (at(weeks=1),)
            ),
            "refunds": make_numbered_rows(
                "refund_id order_id refund_amount refund_ts",
                (1, 10, at(days=7, microseconds=-1)),
                (1, 10, at(days=7)),
                (2, 3, None),
                (2, 50, at(weeks=2)),
            ),
        },
        "age_weeks known_loss projected_loss hindsight_loss",
        [(0, 3, 6, 53), (1, 20, 20, 20)],
    ),
    "bulk_quantity_anomalies": (
        {
            "shop_orders": make_numbered_rows("order_id", *[()] * 6),
            "order_items": make_numbered_rows(
                "order_id product_id qty",
                *(("P", qty) for qty in (1, None, 1, 2, 14, 7)),
            )
            + make_rows("order_id product_id qty", (6, " P", 8), (9, "P", 500)),
        },
        "order_id units usual_units unit_share",
        [(6, 15, 1.5, 15 / 34)],
    ),
    "case_timelines": (
        {
            "shop_users": make_rows("user_id signup_ts", (1, at()), (2, at())),
            "shop_orders": make_numbered_rows(
                "order_id user_id order_ts coupon_id gross_amount discount_amount",
                (1, at(), "HALF", 10, 5),
            ),
            "payments": 2
            * make_numbered_rows(
                "payment_id order_id payment_ts payment_status",
                (1, None, " Failed "),
                (1, at(), FAILED),
            ),
        },
        "step event_type event_id detail",
        [
            (1, "signup", 1, None),
            (2, "order", 1, "CALL_VERIFICATION"),
            (3, "payment", 2, FAILED),
            (4, "payment", 1, "Failed"),
        ],
    ),
    "coupon_rule_violations": (
        {
            "coupons": make_rows(
                "coupon_id end_date min_cart_value max_discount",
                ("C", monday_of_week(0), 100, 10),
            ),
            "shop_orders": make_numbered_rows(
                "order_id coupon_id order_ts gross_amount discount_amount",
                ("c", at(days=1, microseconds=-1), 100, 10),
                ("c", at(days=1), "99.99", "10.01"),
            ),
        },
        "order_id violation",
        [(2, "BELOW_MIN_CART"), (2, "OUT_OF_DATES"), (2, "OVER_MAX_DISCOUNT")],
    ),
    # Timestamp ties are broken by ID and nulls sort last, so refunded orders 4 and 1 are consecutive.
    "serial_refunders": (
        {
            "shop_orders": make_numbered_rows(
                "order_id user_id order_ts", (1, None), *[(1, at())] * 3, (2, at())
            ),
            "refunds": make_numbered_rows(
                "refund_id order_id refund_amount refund_reason",
                *(
                    (order_id, 5, reason)
                    for order_id, reason in (
                        (1, "late"),
                        (2, "Broken"),
                        (4, " "),
                        (5, ""),
                    )
                ),
            ),
        },
        "user_id refunded_orders longest_streak top_reason",
        [(1, 3, 2, "broken")],
    ),
    # The pincode enters the watchlist at an RTO rate of 1/3, stays on it at 1/5 and exits at 1/6.
    "pincode_watchlist_history": (
        {
            "shop_orders": make_numbered_rows(
                "order_id shipping_pincode order_ts",
                *(("7", at(weeks=week)) for week in (0, 0, 1, 2, 2, 5)),
            ),
            "shipments": make_numbered_rows(
                "shipment_id order_id shipment_status", (1, "RTO")
            ),
        },
        "valid_from valid_to orders_at_entry",
        [(monday_of_week(1), monday_of_week(5), 3)],
    ),
    "money_exceptions": (
        {
            "shop_orders": make_numbered_rows(
                "order_id payment_method net_amount", ("UPI", None), *[("UPI", 10)] * 5
            ),
            "payments": make_numbered_rows(
                "payment_id order_id payment_status amount",
                *(
                    (order_id, PAID, amount)
                    for order_id, amount in (
                        (1, 10),
                        (2, None),
                        (3, 4),
                        (5, "10.01"),
                        (6, 10),
                    )
                ),
            ),
            "shipments": make_numbered_rows("shipment_id order_id", *zip(range(1, 7))),
            "refunds": make_numbered_rows(
                "refund_id order_id refund_status refund_amount",
                (2, "PAID_OUT", 11),
                (6, "PAID_OUT", 11),
            ),
        },
        "order_id exception amount",
        [
            (1, "UNKNOWN_ORDER_VALUE", None),
            (2, "UNKNOWN_PAYMENT_AMOUNT", None),
            (3, "SHIPPED_UNDERPAID", 6),
            (4, "SHIPPED_UNPAID", 10),
            (5, "OVERCHARGED", Decimal("0.01")),
            (6, "REFUND_ABOVE_VALUE", 1),
        ],
    ),
    # Hindsight scores would rank order 1 first in the day's queue, but only through leakage from its own later RTO.
    "review_capacity_scenarios": (
        {
            "shop_orders": make_numbered_rows(
                "order_id order_ts shipping_pincode net_amount",
                (at(), "1", 5),
                (at(), "2", 9),
            ),
            "shipments": make_numbered_rows(
                "shipment_id order_id shipment_status shipment_ts",
                (1, "RTO", at(days=5)),
            ),
        },
        "reviews bad_orders_caught",
        [(1, 0)] * 5,
    ),
    # Weeks 1, 4 and 5 have high discounts, but week 1's baseline is too short and week 5 has only one order.
    "score_drift": (
        {
            "shop_orders": make_numbered_rows(
                "order_id order_ts gross_amount discount_amount",
                *(
                    (at(weeks=week), 10, 9 * (week in (1, 4, 5)))
                    for week in [*range(5)] * 100 + [5]
                ),
            )
        },
        "week_start baseline_weeks drifted",
        [(monday_of_week(week), min(week, 4), week == 4) for week in range(6)],
    ),
    # Each week's two orders differ only in RTOs that occur after all verdicts, so no signal can separate them.
    "feedback_rule_tuning": (
        {
            "shop_orders": make_numbered_rows(
                "order_id order_ts shipping_pincode payment_method gross_amount discount_amount",
                *((at(), str(pincode), "COD", 10, 5) for pincode in range(4)),
            ),
            "shipments": make_numbered_rows(
                "shipment_id order_id shipment_status shipment_ts",
                (1, "RTO", at(weeks=9)),
                (3, "RTO", at(weeks=9)),
            ),
            "case_reviews": make_numbered_rows(
                "review_id order_id verdict reviewed_ts",
                *(
                    (order_id, ("legit", "fraud")[order_id % 2], at(weeks=order_id > 2))
                    for order_id in range(1, 5)
                ),
                (1, "legit", at(weeks=2)),
            ),
        },
        "week_start week_verdicts starting_quality",
        [
            (monday_of_week(0), 2, 0.5),
            (monday_of_week(1), 2, 0.5),
            (monday_of_week(2), 1, None),
        ],
    ),
    "risk_heatmap": (
        {
            "shop_orders": make_numbered_rows(
                "order_id order_ts",
                (at(microseconds=-1),),
                (at(),),
                (at(minutes=59),),
                (None,),
            )
        },
        "weekday hour orders",
        [(1, 0, 2), (7, 23, 1)],
    ),
    "loss_concentration": (
        {
            "shop_orders": make_numbered_rows("order_id user_id", *zip(range(10))),
            "refunds": make_numbered_rows(
                "refund_id order_id refund_amount", (1, 60), (2, 30), (3, 10)
            ),
        },
        "top_percent entities loss_share",
        [
            (1, 1, approx(0.6)),
            (5, 1, approx(0.6)),
            (10, 1, approx(0.6)),
            (20, 2, approx(0.9)),
        ],
    ),
    "signup_bursts": (
        {
            "shop_users": make_numbered_rows(
                "user_id device_id signup_ts",
                *(
                    ("farm", ts)
                    for ts in (at(), at(), at(days=3), at(days=6, microseconds=1))
                ),
            )
        },
        "burst_end accounts",
        [(at(days=3), 3)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    def run_job(name: str, data_dir: str) -> list[tuple]:
        return collect_sorted_rows(
            get_jobs()[name](spark, data_dir).select(CASES[name][1].split())
        )

    data_dirs = {
        name: write_shop(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _, _) in CASES.items()
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_boundary_case_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][2]
