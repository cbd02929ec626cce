"""Tests that compare reports with hand-calculated results for a synthetic shop with five orders.

| Order | Points by signal | Score and action | Under the memo rules | Loss |
|---|---|---|---|---|
| 1 | 20 + 14 + 14 + 14 + 12 + 8 + 6 + 2.1 + 1.8 | 92, call verification | 88, call verification | 100, returned |
| 2 | 14 + 14 + 6 + 2.1 + 1.8 | 38, monitor | 45, monitor | 30, refunded |
| 3 | 14 + 14 + 6 + 2.1 + 1.8 | 38, monitor | 68, manual review | |
| 4, 5 | 1.2 + 0.7 | 2, allow | 2, allow | |
"""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from itertools import combinations
from pathlib import Path

import pytest

from tests.support import (
    at,
    monday_of_week,
    make_numbered_rows,
    make_rows,
    collect_sorted_rows,
    write_shop,
)
from tillwatch.plans import get_jobs

SHOP_TABLES = {
    "shop_users": make_numbered_rows(
        "user_id signup_ts device_id city_tier home_pincode",
        (at(days=-1), "D1", 1, "A"),
        (at(days=-400), " D1", 1, "a"),
        (at(days=-10), "D1", 2, ""),
        (at(days=-400), "D4", None, None),
    ),
    "shop_sessions": make_numbered_rows(
        "session_id user_id session_ts channel device",
        (1, at(), "Ads", "Phone"),
        (2, at(), "ADS", "Phone"),
        (4, at(weeks=1), None, ""),
        (None, at(), "Ads", "phone"),
        (None, None, None, None),
    ),
    "shop_orders": make_numbered_rows(
        "order_id user_id session_id order_ts gross_amount discount_amount net_amount payment_method coupon_id "
        "shipping_pincode order_status",
        (1, 1, at(), 200, 100, 100, "COD", "NEW", "P1", None),
        (2, 2, at(hours=1), 200, 20, 180, "COD", "NEW", "P1", None),
        (3, 2, at(hours=2), 100, 40, 60, "cod", "NEW", "P1", None),
        (4, 3, at(weeks=1), 50, 0, 50, "CARD", None, "P2", "CANCELLED"),
        (None, 99, at(weeks=4), 10, 0, 10, "CARD", None, "P2", None),
    ),
    "payments": make_rows(
        "payment_id order_id payment_status",
        *((payment_id, 1, "FAILED") for payment_id in (1, 1, 2)),
        (3, 1, "SUCCESS"),
        (4, 4, "SUCCESS"),
        (5, None, "FAILED"),
    ),
    "shipments": make_numbered_rows(
        "shipment_id order_id shipment_status",
        (1, "RTO"),
        *((n, "DELIVERED") for n in (2, 3, 77)),
    ),
    "refunds": make_numbered_rows(
        "refund_id order_id refund_amount refund_status", (2, 30, "DISPUTED")
    ),
    "case_reviews": make_numbered_rows(
        "review_id order_id reviewed_ts verdict",
        (1, at(hours=2), " Fraud"),
        (1, at(hours=5), "unsure"),
        (2, at(hours=4), "fraud"),
        (2, at(hours=4), "legit"),
        (3, at(hours=1), "unsure"),
        (4, at(weeks=1, hours=6), "fraud"),
        (99, at(), "fraud"),
    ),
}

# Per-job input tables that override SHOP_TABLES.
TABLE_OVERRIDES = {
    "join_integrity_audit": {
        "coupons": make_rows("coupon_id discount_pct", ("NEW", 10), (" new", 20))
    },
    "heavy_devices": {
        "shop_sessions": make_numbered_rows(
            "session_id device_id",
            *zip(["A", " A", "A\t", "a", "", None, *map(str, range(1496))]),
        )
    },
    "weekly_entity_spikes": {
        "shop_orders": make_numbered_rows(
            "order_id shipping_pincode order_ts",
            *(
                (pincode, at(weeks=week))
                for pincode, *weekly_counts in (
                    ("new", 0, 5),
                    ("few", 0, 4),
                    ("tripled", 8, 6),
                    ("busy", 9, 6),
                    ("", 0, 9),
                )
                for week, order_count in zip((0, 4), weekly_counts)
                for _ in range(order_count)
            ),
        )
    },
}

SHARED_SIGNALS = ("COD_ORDER", "COUPON_DEVICE_REUSE", "HIGH_RTO_PINCODE")
FIRST_ORDER_ONLY_SIGNALS = (
    "HIGH_DISCOUNT",
    "NEW_USER",
    "NEW_USER_COUPON",
    "PAYMENT_FAIL_SPIKE",
)
UNTRIGGERED_SIGNALS = (
    "COUPON_REPEAT_USER",
    "DISCOUNT_SEVERITY",
    "REFUND_HISTORY",
    "VALUE_OUTLIER",
)
NULL_RATES = (None,) * 5

# Order IDs in a segment -> (order count, revenue, loss, mean risk score, refund rate, return rate, high-risk order count).
SEGMENT_METRICS = {
    "1": (1, 100, 100, 92, 0, 1, 1),
    "12": (2, 280, 130, 65, 1 / 2, 1 / 2, 1),
    "123": (3, 340, 130, 56, 1 / 3, 1 / 3, 1),
    "12345": (5, 400, 130, 34.4, 1 / 5, 1 / 5, 1),
    "234": (3, 290, 30, 26, 1 / 3, 0, 0),
    "3": (1, 60, 0, 38, 0, 0, 0),
    "4": (1, 50, 0, 2, 0, 0, 0),
    "45": (2, 60, 0, 2, 0, 0, 0),
    "5": (1, 10, 0, 2, 0, 0, 0),
}

EXPECTED = {
    "rule_change_impact": [
        ("ALLOW", "ALLOW", 2, 60, 0, 0, 0),
        ("CALL_VERIFICATION", "CALL_VERIFICATION", 1, 100, 100, 1, -4),
        ("MONITOR", "MANUAL_REVIEW", 1, 60, 0, 0, 30),
        ("MONITOR", "MONITOR", 1, 180, 30, 1, 7),
    ],
    "threshold_sweep": [
        *((threshold, 5, 2, 3, 2 / 5, 1, 1, 130, 120) for threshold in range(3)),
        *((threshold, 3, 2, 1, 2 / 3, 1, 1 / 3, 130, 60) for threshold in range(3, 39)),
        *((threshold, 1, 1, 0, 1, 1 / 2, 0, 100, 0) for threshold in range(39, 93)),
        *((threshold, 0, 0, 0, None, 0, 0, 0, 0) for threshold in range(93, 101)),
    ],
    "signal_effectiveness": sorted(
        [
            *((code, 1, 1, 1 / 4, 4, 0, 0, 0) for code in FIRST_ORDER_ONLY_SIGNALS),
            *(
                (code, 3, 2 / 3, 0, None, changes, 0, 0)
                for code, changes in zip(SHARED_SIGNALS, (0, 2, 2))
            ),
            *(
                (code, 5, 2 / 5, None, None, 0, 0, 0)
                for code in ("DEVICE_REUSE", "PINCODE_REUSE")
            ),
            *((code, 0, None, 2 / 5, None, 0, 0, 0) for code in UNTRIGGERED_SIGNALS),
        ]
    ),
    "signal_combinations": sorted(
        (
            "+".join(codes),
            size,
            *(
                (3, 3 / 5, 2 / 3, 130)
                if set(codes) <= set(SHARED_SIGNALS)
                else (1, 1 / 5, 1, 100)
            ),
        )
        for size in range(2, 8)
        for codes in combinations(
            sorted(SHARED_SIGNALS + FIRST_ORDER_ONLY_SIGNALS), size
        )
    ),
    "analyst_hit_rate": [
        ("ALLOW", 2, 1, 1, 1, 1, 0, 6),
        ("CALL_VERIFICATION", 1, 1, 1, 1, 1, 100, 2),
        ("MONITOR", 2, 2, 1, 0, 0, 0, (3 - 1) / 2),
    ],
    "score_calibration": [
        (
            score,
            int(score in (2, 38, 92)),
            int(score in (2, 92)),
            1 if score >= 92 else 1 / 2,
        )
        for score in range(101)
    ],
    "weekly_kpi_trends": [
        (
            monday_of_week(0),
            3,
            30,
            1 / 3,
            1 / 3,
            1,
            100 / 3,
            3 / 4,
            3,
            0,
            2,
            1,
            None,
            *NULL_RATES,
            None,
        ),
        (
            monday_of_week(1),
            1,
            0,
            0,
            None,
            0,
            0,
            0,
            0,
            1,
            0,
            0,
            -30,
            -1 / 3,
            None,
            -1,
            -100 / 3,
            -3 / 4,
            -3,
        ),
        *(
            (monday_of_week(week), 0, 0, *NULL_RATES, 0, 0, 0, 0, 0, *NULL_RATES, 0)
            for week in (2, 3)
        ),
        (monday_of_week(4), 1, 0, 0, None, 0, 0, None, 0, 1, 0, 0, 0, *NULL_RATES, 0),
    ],
    "monthly_loss_proxy": [
        (date(2025, 1, 1), 4, 390, 30, 100, 130, 1 / 3, 13),
        (date(2025, 2, 1), 1, 10, *[0] * 5),
    ],
    "segment_deep_dive": [
        (*segment, *SEGMENT_METRICS[order_ids])
        for *segment, order_ids in (
            ("category", "unknown", "all", "12345"),
            ("channel_device", "ads", "phone", "123"),
            ("channel_device", "unknown", "", "4"),
            ("channel_device", "unknown", "unknown", "5"),
            ("city_tier", "1", "all", "12"),
            ("city_tier", "2", "all", "3"),
            ("city_tier", "unknown", "all", "45"),
            ("payment_method", "card", "all", "45"),
            ("payment_method", "cod", "all", "123"),
            ("tier_pincode", "1", "P1", "12"),
            ("tier_pincode", "2", "P1", "3"),
            ("tier_pincode", "unknown", "P2", "45"),
            ("total", "all", "all", "12345"),
            ("user_type", "guest", "all", "5"),
            ("user_type", "new", "all", "1"),
            ("user_type", "returning", "all", "234"),
        )
    ],
    "guardrail_metrics": [(5, 5, 1, 1 / 5, 2 / 5, 80, 0, 1 / 5)],
    "conversion_funnel": [
        (monday_of_week(0), "ads", "phone", 3, 2, 2, 1, 1, 2 / 3),
        (monday_of_week(1), "unknown", "", 1, 1, 0, 0, 0, 1),
    ],
    "reason_evidence": sorted(
        [
            (1, 1, "PAYMENT_FAIL_SPIKE", 20, "failed_attempts", 3),
            (1, 2, "HIGH_DISCOUNT", 14, "discount_pct", 50),
            (1, 3, "COUPON_DEVICE_REUSE", 14, "coupon_users_per_device", 3),
            *(
                (order_id, 1, "COUPON_DEVICE_REUSE", 14, "coupon_users_per_device", 3)
                for order_id in (2, 3)
            ),
            *(
                (order_id, 2, "HIGH_RTO_PINCODE", 14, "pincode_rto_rate", 1 / 3)
                for order_id in (2, 3)
            ),
            *((order_id, 3, "COD_ORDER", 6, "cod_flag", 1) for order_id in (2, 3)),
            *(
                (order_id, 1, "PINCODE_REUSE", 1.2, "pincode_orders_count", 2)
                for order_id in (4, 5)
            ),
            *(
                (order_id, 2, "DEVICE_REUSE", 0.7, "device_orders_count", 1)
                for order_id in (4, 5)
            ),
        ]
    ),
    "top_reasons": [
        (1, "COUPON_DEVICE_REUSE", 3),
        (2, "COD_ORDER", 2),
        (3, "DEVICE_REUSE", 2),
        (4, "HIGH_RTO_PINCODE", 2),
        (5, "PINCODE_REUSE", 2),
        (6, "HIGH_DISCOUNT", 1),
    ],
    "coupon_restriction_impact": [
        (scope, "new", 3, 1, 1, 40, 60, 0) for scope in ("device", "pincode")
    ],
    "repeated_row_impact": [(1, 0, 0, 3, 2, 0, 0)],
    "cod_rto_clusters": [(1, "P1", 3, 1, 1 / 3, 1, 100, 1)],
    "weekly_entity_spikes": [
        ("pincode", "new", monday_of_week(4), 5, 0, 0),
        ("pincode", "tripled", monday_of_week(4), 6, 0, 2),
    ],
    "ring_risk_summary": [(1, 1, 3, 3, 3, 1, 160, 130, 1, 56)],
    "raw_defect_profile": [
        ("payments", "payment_status", 6, 0, 0, 0, 0, 2),
        ("refunds", "refund_reason", 1, 1, 0, 0, 0, 0),
        ("refunds", "refund_status", 1, 0, 0, 0, 0, 1),
        ("shipments", "shipment_status", 4, 0, 0, 0, 0, 2),
        ("shop_orders", "coupon_id", 5, 2, 0, 0, 0, 1),
        ("shop_orders", "payment_method", 5, 0, 0, 0, 1, 2),
        ("shop_orders", "shipping_pincode", 5, 0, 0, 0, 0, 2),
        ("shop_sessions", "channel", 5, 2, 0, 0, 1, 1),
        ("shop_sessions", "device", 5, 1, 1, 0, 1, 1),
        ("shop_users", "device_id", 4, 0, 0, 1, 0, 2),
        ("shop_users", "home_pincode", 4, 1, 1, 0, 1, 1),
    ],
    "join_integrity_audit": [
        ("items_orders", 0, 0, 0, 0, 0, 0),
        ("items_products", 0, 0, 0, 0, 0, 0),
        ("orders_coupons", 5, 2, 0, 0, 3, 0),
        ("orders_sessions", 5, 0, 1, 4, 0, 1),
        ("orders_users", 5, 1, 0, 4, 0, 0),
        ("payments_orders", 6, 1, 0, 5, 0, 0),
        ("refunds_orders", 1, 0, 0, 1, 0, 0),
        ("shipments_orders", 4, 0, 1, 3, 0, 1),
    ],
    "heavy_devices": [("A", 3, 3 / 1500)],
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory) -> dict[str, Future]:
    def run_job(name: str, data_dir: Path) -> list[tuple]:
        return collect_sorted_rows(
            get_jobs()[name](
                spark,
                write_shop(data_dir, **SHOP_TABLES | TABLE_OVERRIDES.get(name, {})),
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(runs, name):
    assert runs[name].result() == [pytest.approx(row) for row in EXPECTED[name]]
