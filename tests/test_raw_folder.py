"""Test loading a raw folder and running the monitoring pipeline on it."""

import csv
import json
from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_results_equal, select, to_spark, collect_sorted_rows
from tillwatch import cli
from tillwatch.functions.text import strip
from tillwatch.monitoring import run_monitoring
from tillwatch.reports.quality import profile_columns
from tillwatch.risk.cleaning import clean_orders
from tillwatch.risk.validation import ValidationError
from tillwatch.sources.catalog import build_product_catalog, parse_product_listings
from tillwatch.sources.csv_files import read_csv, read_csv_text
from tillwatch.sources.raw_folder import (
    CSV_INPUTS,
    Dialect,
    read_raw_folder,
    write_raw_folder,
)
from tillwatch.sources.shop import Shop

# Hand-written synthetic export with string IDs, alternative header spellings and no ingestion timestamps.
EXPORT_FILES = {
    "users.csv": "User ID,created_at,device_id,coupon_id\nU1,2025-01-01,D1,welcome\n",
    "sessions.csv": "session_id,channel\nS1,Ads\n",
    "orders.csv": (
        f'{chr(0xFEFF)}Net-Amount," Order ID",user_id,session_id,order_ts,coupon_id,shipping_pincode,utm.source\r\n'
        "10,O1,U1,S1,2025-01-02 10:00:00,SAVE,007,first\r\n"
        "20,O1,U1,S1,2025-01-02T10:00:00,SAVE,007,second\r\n"
        "free,O2,,,soon,NA,,\r\n"
    ),
    "order_items.csv": "order_id,product_id\nO1,P1\nO1,P1\n",
    "payments.csv": "order_id,status\nO1,Failed\n",
    "shipments.csv": "order_id,status\nO1,RTO\n",
    "refunds.csv": "order_id,refund_ts\nO1,31/01/2025\nO1,31/02/2025\n",
    "coupons.csv": "coupon_id,coupon_discount_pct,new_user_only\nSAVE,10,1.0\nsave ,10,\n",
    "products.json": '{"products": [\n  {"sku": "P1", "category": "Toys"}\n]}\n',
}


def write_export(folder: Path, **overrides: str | None) -> str:
    folder.mkdir()
    for name, text in EXPORT_FILES.items():
        if (text := overrides.get(name.split(".")[0], text)) is not None:
            (folder / name).write_bytes(text.encode())
    return str(folder)


def read_csv_bytes(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*.csv")}


@pytest.fixture(scope="module")
def raw_dir(spark, unruly_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    write_raw_folder(spark, Shop.from_parquet(spark, unruly_dir), folder)
    return folder


def test_raw_folder_round_trip_preserves_data(spark, unruly_dir, raw_dir):
    source = Shop.from_parquet(spark, unruly_dir)
    loaded = read_raw_folder(spark, raw_dir)
    for table in CSV_INPUTS:
        source_df = source.table(table)
        stripped_df = source_df.withColumns(
            {name: strip(name) for name, dtype in source_df.dtypes if dtype == "string"}
        )
        assert_results_equal(loaded.table(table), stripped_df.toArrow())
    assert collect_sorted_rows(
        build_product_catalog(loaded.product_docs)
    ) == collect_sorted_rows(build_product_catalog(source.product_docs))


@pytest.mark.parametrize("as_lines", [True, False])
def test_single_catalog_file_is_split_across_tasks(spark, tmp_path, as_lines):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    products = [{"sku": f"P{i:04}", "category": "Toys"} for i in range(2000)]
    folder = write_export(
        tmp_path / "raw", products=None if as_lines else json.dumps(products)
    )
    if as_lines:
        Path(folder, "products.jsonl").write_text("\n".join(map(json.dumps, products)))
    docs_df = read_raw_folder(session, folder).product_docs
    rows = (
        parse_product_listings(docs_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:2] for row in rows) == [
        tuple(product.values()) for product in products
    ]
    assert len({row.task for row in rows}) > 1
    assert (
        docs_df.selectExpr("spark_partition_id()").distinct().count() > 1
    ) == as_lines


def test_catalog_combines_json_and_jsonl_and_skips_malformed_lines(spark, tmp_path):
    folder = write_export(tmp_path / "raw")
    # Synthetic data: a truncated line, an empty line and a line without an ID, between two valid lines.
    lines = b'{"id": 7}\r\n{"sku": "P2", "cat\n\n{"category": "Toys"}\n{"sku": "P3", "category": "Books"}\n'
    Path(folder, "products.jsonl").write_bytes(lines)
    catalog_df = build_product_catalog(read_raw_folder(spark, folder).product_docs)
    assert collect_sorted_rows(catalog_df) == [
        ("7", "unknown"),
        ("P1", "Toys"),
        ("P3", "Books"),
    ]


def test_columns_resolve_by_name_with_defaults_and_extra_columns_pass_through(
    spark, tmp_path
):
    dialect = Dialect(text_ids=True, missing_words=["NA"], time_formats=["dd/MM/yyyy"])
    shop = read_raw_folder(spark, write_export(tmp_path / "raw"), dialect)
    columns = (
        "order_id",
        "order_ts",
        "net_amount",
        "coupon_id",
        "shipping_pincode",
        "`utm.source`",
    )
    assert collect_sorted_rows(clean_orders(shop.orders).select(*columns)) == [
        ("O1", datetime(2025, 1, 2, 10), 20, "save", "007", "second"),
        ("O2", None, 0, "none", "unknown", None),
    ]
    assert (
        collect_sorted_rows(shop.items.select("qty", "unit_price")) == [(1, None)] * 2
    )
    assert collect_sorted_rows(shop.refunds.select("refund_ts", "refund_amount")) == [
        (None, 0),
        (datetime(2025, 1, 31), 0),
    ]
    assert collect_sorted_rows(
        profile_columns(
            {
                "coupons": shop.coupons.select(
                    "coupon_id", "discount_pct", "new_user_only"
                )
            }
        )
    ) == [
        ("coupons", "coupon_id", 2, 0, 2),
        ("coupons", "discount_pct", 2, 0, 1),
        ("coupons", "new_user_only", 2, 1, 1),
    ]


@pytest.mark.parametrize(
    ("changes", "error", "message"),
    [
        ({"refunds": None}, FileNotFoundError, "lacks refunds.csv"),
        (
            {"payments": "status\nFailed\n"},
            ValueError,
            "payments.csv lacks the required column order_id",
        ),
        (
            {"users": "user_id,User-ID\n1,2\n"},
            ValueError,
            "several columns named user_id",
        ),
        ({"sessions": ""}, ValueError, "sessions.csv has no header"),
        (
            {"products": '[{"sku": "P1", "categ'},
            ValueError,
            "products.json holds no complete JSON document",
        ),
        ({"products": ""}, ValueError, "products.json holds no complete JSON document"),
    ],
)
def test_invalid_inputs_raise_descriptive_errors(
    spark, tmp_path, changes, error, message
):
    with pytest.raises(error, match=message):
        read_raw_folder(spark, write_export(tmp_path / "raw", **changes))


def test_non_numeric_ids_raise_instead_of_casting_to_null(spark, tmp_path):
    shop = read_raw_folder(
        spark,
        write_export(tmp_path / "raw", orders="order_id,user_id\n1,\n2,7.0\n3,U1\n"),
    )
    with pytest.raises(
        SparkRuntimeException,
        match="orders.csv needs text ids, since it has the user_id U1",
    ):
        shop.orders.select("user_id").collect()


def test_monitoring_publishes_all_tables_and_overwrites_partial_output(
    spark, unruly_dir, raw_dir, tmp_path
):
    (tmp_path / "kpi_weekly").mkdir()
    (tmp_path / "kpi_weekly" / "part-00000.csv").write_text(
        "week_start,orders\n2025-01-06,"
    )
    manifest = run_monitoring(spark, raw_dir, str(tmp_path)).totals.collect()
    assert len(manifest) == 5
    for entry in manifest:
        expected = select(unruly_dir, f"FROM {entry.table_name}")
        assert entry.row_count == expected.num_rows
        assert_results_equal(
            read_csv(
                spark,
                str(tmp_path / entry.table_name),
                to_spark(spark, expected).schema,
            ),
            expected,
        )


def test_validation_or_read_failure_preserves_previous_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    options = ["--text-ids", "--missing-words", "--dashboard", "--memo"]
    cli.main(["monitor", write_export(tmp_path / "raw"), str(output_dir), *options])
    assert (
        len(list((output_dir / "dashboard").iterdir())) == 12
        and len(list((output_dir / "memo").iterdir())) == 8
    )
    csv_contents = read_csv_bytes(output_dir / "fact_orders_enriched").values()
    facts_by_id = {
        row["order_id"]: row
        for content in csv_contents
        for row in csv.DictReader(content.decode().splitlines())
    }
    columns = (
        "risk_score",
        "reason_1",
        "top_category",
        "channel",
        "coupon_id_user",
        "coupon_discount_pct",
        "utm.source",
    )
    expected = ["42", "HIGH_RTO_PINCODE", "toys", "Ads", "welcome", "10.0", "second"]
    assert [facts_by_id["O1"][name] for name in columns] == expected

    published_files = read_csv_bytes(output_dir)
    conflicting_dir = write_export(
        tmp_path / "conflicting", coupons="coupon_id,discount_pct\nSAVE,10\nsave,20\n"
    )
    with pytest.raises(ValidationError, match="1 surplus rows"):
        run_monitoring(
            spark, conflicting_dir, str(output_dir), dialect=Dialect(text_ids=True)
        )
    for name in ("payments", "coupons"):
        truncated_dir = write_export(
            tmp_path / name, **{name: EXPORT_FILES[f"{name}.csv"] + '"O2,Fai'}
        )
        with pytest.raises(Exception, match=f"{name}.csv ends inside quotes"):
            run_monitoring(
                spark, truncated_dir, str(output_dir), dialect=Dialect(text_ids=True)
            )
    assert read_csv_bytes(output_dir) == published_files


@pytest.mark.parametrize(
    ("sessions", "expected"),
    [
        (
            "session_id,device_id\nS1,phone\nS2,tablet\n",
            [("phone", "DEVICE_REUSE"), ("tablet", "DEVICE_REUSE")],
        ),
        ("session_id\nS1\nS2\n", [(None, ""), (None, "")]),
    ],
)
def test_exports_without_user_device_or_product_columns(
    spark, tmp_path, sessions, expected
):
    minimal_files = {
        "users": "user_id\nU1\n",
        "orders": "order_id,session_id\n8,S1\n9,S2\n",
        "order_items": "order_id\n8\n8\n",
    }
    export_dir = write_export(tmp_path / "raw", sessions=sessions, **minimal_files)
    run_monitoring(
        spark,
        export_dir,
        str(tmp_path),
        dialect=Dialect(text_ids=True),
        file_format="parquet",
    )
    fact_df = spark.read.parquet(str(tmp_path / "fact_orders_enriched"))
    assert collect_sorted_rows(fact_df.select("device_id", "reason_2")) == expected
    assert collect_sorted_rows(
        fact_df.select("order_id", "item_count", "top_category")
    ) == [("8", 2, "unknown"), ("9", 0, "unknown")]


def test_export_without_devices_has_no_device_signals_and_keeps_fractional_quantities(
    spark, tmp_path
):
    orders_csv = "order_id,user_id,coupon_id\n" + "".join(
        f"{i},{i},SAVE\n" for i in range(25)
    )
    items_csv = "order_id,product_id,qty\n1,P1,2.5\n1,P2,2.25\n"
    export_dir = write_export(
        tmp_path / "raw", users="user_id\n1\n", orders=orders_csv, order_items=items_csv
    )
    with pytest.raises(
        SparkRuntimeException,
        match="needs fractional quantities, since it has the qty 2.5",
    ):
        read_raw_folder(spark, export_dir).items.collect()

    curated = run_monitoring(
        spark,
        export_dir,
        str(tmp_path),
        dialect=Dialect(True, fractional_quantities=True),
    ).curated
    fact_df = curated["fact_orders_enriched"]
    device_columns = (
        "device_orders_count",
        "device_reuse_score",
        "coupon_users_per_device",
        "coupon_device_reuse_flag",
    )
    assert collect_sorted_rows(fact_df.select(*device_columns)) == [(1, 0, 0, 0)] * 25
    assert collect_sorted_rows(
        fact_df.where("order_id = '1'").select("total_qty", "top_category")
    ) == [(4.75, "toys")]
    assert collect_sorted_rows(curated["patterns_summary"].select("pattern_type")) == [
        ("coupon",),
        ("pincode",),
    ]


def test_reads_multi_file_input_with_different_headers(spark, tmp_path):
    export_dir = write_export(tmp_path / "raw", payments=None)
    noncharacter = chr(0xFFFF)
    files = {
        "a.csv": "order_id,payment_status\n1,OK\n",
        "b [2%].csv": f"Payment Status,order_id\n{noncharacter},2\n",
        "c+d.csv": "amount,status,order_id\n5,FAILED,3\n",
        "empty.csv": "",
    }
    (tmp_path / "raw" / "payments.csv").mkdir()
    for name, text in files.items():
        (tmp_path / "raw" / "payments.csv" / name).write_text(text, encoding="utf-8")
    payments_df = read_raw_folder(spark, export_dir).payments.select(
        "order_id", "payment_status", "amount"
    )
    assert collect_sorted_rows(payments_df) == [
        (1, "OK", None),
        (2, noncharacter, None),
        (3, "FAILED", 5),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_into_blocks(spark, tmp_path, line_end):
    long_note = 'a "b",\n' * 900
    raw_to_parsed = {
        "": None,
        '""': "",
        '5" disk': '5" disk',
        '12"': '12"',
        '"a,""b"""': 'a,"b"',
        '"\n"': "\n",
        '"one\n\n7,x,y\n,""é"': 'one\n\n7,x,y\n,"é',
        '"' + long_note.replace('"', '""') + '"': long_note,
    }
    rng = Random(4)
    records = [
        rng.choices(list(raw_to_parsed), [60] * 7 + [1], k=2) for _ in range(900)
    ]
    lines = [
        "id,first,second",
        *(f"{i},{first},{second}" for i, (first, second) in enumerate(records)),
    ]
    (tmp_path / "large.csv").write_bytes(line_end.join(lines).encode())

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    (df,) = read_csv_text(session, str(tmp_path / "large.csv"))
    rows = sorted(df.collect(), key=lambda row: row.file_position)
    assert [row[:3] for row in rows] == [
        (str(i), *map(raw_to_parsed.get, record)) for i, record in enumerate(records)
    ]
    assert len({row.file_position.block for row in rows}) > 10
