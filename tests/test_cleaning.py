"""Unit tests for cleaning and enrichment rules, using minimal input rows."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import at, make_df, make_shop, collect_sorted_rows
from tillwatch.functions.numbers import rounded_ratio
from tillwatch.functions.text import WHITESPACE, snake_case, snake_case_column, strip
from tillwatch.functions.times import week_start
from tillwatch.reports import weekly
from tillwatch.risk import enrichment
from tillwatch.risk.cleaning import clean_orders, build_order_labels
from tillwatch.sources.catalog import build_product_catalog


def make_clean_orders(spark, column, values, **extra_columns):
    rows = [
        {"order_id": order_id, column: value, **extra_columns}
        for order_id, value in enumerate(values)
    ]
    return clean_orders(make_shop(spark, shop_orders=rows).orders)


def collect_by_order_id(orders, *columns):
    rows = [row[1:] for row in collect_sorted_rows(orders.select("order_id", *columns))]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def test_strip_removes_only_unicode_whitespace(spark):
    preserved = f"{chr(0x200B)}a b\x1f"
    df = make_df(
        spark,
        "text string",
        [(WHITESPACE + preserved + WHITESPACE,), (WHITESPACE,), (None,)],
    )
    assert collect_sorted_rows(df.select(strip("text"))) == [
        (None,),
        ("",),
        (preserved,),
    ]


def test_snake_case_normalizes_header_names(spark):
    names = {" Order-ID ": "order_id", "Net  Amount": "net__amount", "userId": "userid"}
    assert {name: snake_case(name) for name in names} == names
    assert (
        dict(
            collect_sorted_rows(
                make_df(spark, "name string", zip(names)).select(
                    "name", snake_case_column("name")
                )
            )
        )
        == names
    )


def test_deduplication_treats_null_timestamp_as_latest_and_breaks_ties_by_ingestion_time(
    spark,
):
    versions = [
        (1, at(days=1), 3),
        (1, None, 1),
        (1, at(days=2), 2),
        (2, at(), 1),
        (2, at(), 2),
        (2, at(days=-1), 3),
    ]
    rows = [
        {"order_id": key, "order_ts": ts, "ingested_at": at(hours=seq), "user_id": seq}
        for key, ts, seq in versions
    ]
    assert collect_by_order_id(
        clean_orders(make_shop(spark, shop_orders=rows).orders), "user_id"
    ) == [1, 2]


def test_blank_and_unknown_coupons_count_as_used(spark):
    orders = make_clean_orders(spark, "coupon_id", [None, " NONE ", " ", "X1"])
    assert collect_by_order_id(orders, "coupon_id", "coupon_used_flag") == [
        ("none", 0),
        ("none", 0),
        ("", 1),
        ("x1", 1),
    ]


def test_discount_is_floored_but_not_capped(spark):
    orders = make_clean_orders(
        spark, "gross_amount", [0, None, -10, 10, 4], discount_amount=5
    )
    assert collect_by_order_id(orders, "discount_pct") == [0, 0, 0, 50, 125]
    assert collect_by_order_id(
        make_clean_orders(spark, "gross_amount", ["0.70"], discount_amount="0.28"),
        "discount_pct",
    ) == [40]


def test_weeks_start_on_monday(spark):
    df = make_df(
        spark,
        "time timestamp_ntz",
        [(datetime(2025, 8, 3, 23, 59),), (datetime(2026, 1, 1),), (None,)],
    )
    assert collect_sorted_rows(df.select(week_start("time"))) == [
        (None,),
        (date(2025, 7, 28),),
        (date(2025, 12, 29),),
    ]


def test_account_age_is_whole_days_rounded_down(spark):
    # This timestamp falls in the session time zone's DST gap (clocks jump from 2:00 to 3:00).
    order_ts = datetime(2025, 3, 9, 2, 30)
    signups = [
        datetime(2025, 3, 1, 3),
        datetime(2025, 3, 1, 2, 30),
        datetime(2025, 3, 9, 3, 10),
        None,
    ]
    shop = make_shop(
        spark,
        shop_orders=[
            {"order_id": i, "user_id": i, "order_ts": order_ts} for i in range(5)
        ],
        shop_users=[
            {"user_id": i, "signup_ts": signup} for i, signup in enumerate(signups)
        ],
    )
    orders = enrichment.with_accounts(clean_orders(shop.orders), shop.users)
    assert collect_by_order_id(orders, "days_since_signup") == [7, 8, -1, 9999, 9999]


def test_catalog_uses_first_non_empty_field_and_skips_malformed_documents(spark):
    products = [
        {"id": 0, "sku": "S"},
        7,
        {"product_id": "P", "category": "", "product_category": " Toys"},
        {"product_id": "0", "id": "other", "category": "false"},
        {"product_id": 0.0, "id": 12345678901234567890},
        {"details": {"product_id": "nested"}},
    ]
    # The malformed documents are synthetic test data.
    bodies = [
        json.dumps({"products": products}),
        '[{"id": "cut"',
        '[{"id": "tail"}]]',
        '[{"id": "a"}],[]',
        "",
        None,
    ]
    bodies += [
        '[{"id": "b"}], "more": 1',
        '[{"id": "twice", "id": "named"}, {"id": "T"}]',
    ]
    bodies += [
        '[{"id":"c"}]],"x":[1',
        '[{"id":"d"}],[]],"x":[1',
        '[1]],"lists":[[{"id":"e"}]',
    ]
    bodies += ['{"products":[{"id":"f"}]}],"complete":true}']
    shop = make_shop(spark, product_docs=[{"body": body} for body in bodies])
    assert collect_sorted_rows(build_product_catalog(shop.product_docs)) == [
        ("0", "false"),
        ("12345678901234567890", "unknown"),
        ("P", "Toys"),
        ("S", "unknown"),
        ("T", "unknown"),
    ]


def test_with_baskets_aggregates_items_per_order(spark):
    products = [
        ("T", "Toys"),
        ("B", "Books"),
        ("B", "books"),
        ("M", "Music"),
        ("M", "Art"),
    ]
    items = [
        (1, "T", 2),
        (1, "B", None),
        (2, " M", 3),
        (2, "M", 1),
        (2, None, 1),
        (3, "gone", -1),
        (9, "T", 1),
    ]
    shop = make_shop(
        spark,
        shop_orders=[{"order_id": order_id} for order_id in range(1, 5)],
        order_items=[
            dict(zip(("order_id", "product_id", "qty"), item)) for item in items
        ],
        product_docs=[
            {
                "body": json.dumps(
                    [
                        {"id": product_id, "category": category}
                        for product_id, category in products
                    ]
                )
            }
        ],
    )
    baskets = enrichment.with_baskets(shop.orders, shop.items, shop.product_docs)
    expected = [(2, 4, "books"), (1, 9, "art"), (1, -1, "unknown"), (0, 0, "unknown")]
    assert (
        collect_by_order_id(baskets, "item_count", "total_qty", "top_category")
        == expected
    )


def test_with_outcomes_derives_flags_and_loss_amount(spark):
    shop = make_shop(
        spark,
        refunds=[
            {"order_id": order_id, "refund_amount": amount}
            for order_id, amount in [(0, 5), (1, 10), (1, -10)]
        ],
        shipments=[
            {"order_id": order_id, "shipment_status": status}
            for order_id, status in enumerate(["RTO_Delivered", "undelivered", None])
        ],
    )
    orders = make_clean_orders(spark, "payment_method", ["qr_code"] * 3, net_amount=100)
    outcomes = enrichment.with_outcomes(orders, shop.refunds, shop.shipments)
    expected = [(1, 1, 1, 105), (0, 0, 1, 0), (0, 0, 0, 0)]
    assert (
        collect_by_order_id(
            outcomes, "refund_flag", "rto_flag", "delivered_flag", "loss_amount"
        )
        == expected
    )


def test_label_uses_latest_conclusive_verdict(spark):
    reviews = [
        (1, 1, at(), "legit"),
        (2, 1, at(), " FRAUD"),
        (3, 1, at(days=1), "unsure"),
        (4, 2, at(), None),
    ]
    rows = [
        dict(zip(("review_id", "order_id", "reviewed_ts", "verdict"), review))
        for review in reviews
    ]
    assert collect_sorted_rows(
        build_order_labels(make_shop(spark, case_reviews=rows).reviews).select(
            "order_id", "label"
        )
    ) == [(1, 1)]


def test_ratios_round_half_to_even(spark):
    df = make_df(spark, "top bigint, bottom bigint", [(1, 0), (203, 200), (205, 200)])
    assert collect_sorted_rows(df.select(rounded_ratio("top", "bottom", 2))) == [
        (None,),
        (1.02,),
        (1.02,),
    ]


@pytest.fixture
def scored_week(spark):
    # User 1's discounts of 33.33...% and 16.6766...% have a mean of exactly 25.005%.
    rows = [
        (1, 10, 300, 100),
        (1, 20, 300, Decimal("50.03")),
        (2, 60, 200, Decimal("24.71")),
        (None, 90, 1, 0),
    ]
    schema = "user_id bigint, risk_score int, gross_amount decimal(18,2), discount_amount decimal(18,2)"
    zero_columns = "net_amount refund_flag refund_amount coupon_used_flag cod_flag rto_flag failed_attempts".split()
    derived_columns = {
        "week_start": lit(date(2025, 1, 6)),
        "discount_pct": expr("100D * discount_amount / gross_amount"),
    }
    return make_df(spark, schema, rows).withColumns(
        derived_columns | dict.fromkeys(zero_columns, lit(0))
    )


def test_mean_discounts_round_half_to_even(scored_week):
    assert collect_sorted_rows(
        weekly.aggregate_user_weeks(scored_week).select("user_id", "avg_discount_pct")
    ) == [(1, 25.0), (2, 12.36)]


def test_weekly_risk_weights_users_equally_and_excludes_guests(scored_week):
    assert collect_sorted_rows(
        weekly.compute_weekly_kpis(weekly.aggregate_user_weeks(scored_week)).select(
            "orders", "avg_risk"
        )
    ) == [(3, 37.5)]
