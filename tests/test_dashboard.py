"""Tests for publishing the dashboard tables."""

import pytest

from tests.support import assert_results_equal, select, collect_sorted_rows, write_shop
from tillwatch.plans.reports import dashboard_publish
from tillwatch.risk.validation import ValidationError

EXPECTED_CONTENTS = {
    "executive_summary": "executive_summary",
    "kpi_weekly": "kpi_weekly",
    "patterns": "patterns_summary",
    "top_coupons": "risk_drivers WHERE driver = 'coupon'",
    "by_payment_method": "risk_drivers WHERE driver = 'payment_method'",
    "by_device": "risk_drivers WHERE driver = 'device'",
    "by_channel": "risk_drivers WHERE driver = 'channel'",
    "investigation_queue": "review_shortlist",
    "queue_summary": "queue_summary",
    "controls_impact": "controls_impact",
    "sample_fact": "earliest_orders",
}


def test_publish_overwrites_existing_tables(spark, unruly_dir, medium_dir, output):
    dashboard_publish(spark, unruly_dir, output.folder)
    manifest = dashboard_publish(spark, medium_dir, output.folder)
    assert collect_sorted_rows(manifest.select("table_name")) == sorted(
        zip([*EXPECTED_CONTENTS, "experiment_plan"])
    )
    for table, from_clause in EXPECTED_CONTENTS.items():
        assert_results_equal(
            output.read(table), select(medium_dir, f"FROM {from_clause}")
        )


def test_publish_writes_nothing_when_fact_table_has_duplicate_orders(spark, tmp_path):
    coupons = [
        {"coupon_id": "SAVE", "discount_pct": 10},
        {"coupon_id": "save", "discount_pct": 20},
    ]
    data_dir = write_shop(
        tmp_path / "shop",
        shop_orders=[{"order_id": 1, "coupon_id": "Save"}],
        coupons=coupons,
    )
    with pytest.raises(ValidationError, match="1 surplus rows"):
        dashboard_publish(spark, data_dir, str(tmp_path / "dashboard"))
    assert not (tmp_path / "dashboard").exists()
