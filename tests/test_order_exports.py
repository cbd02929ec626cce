"""Test order export ingestion against a reference parser built on Python's csv module."""

import csv
import io
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import make_shop, collect_sorted_rows
from tillwatch.sources import order_exports
from tillwatch.sources.order_exports import EXPECTED_COLUMNS

BOM = chr(0xFEFF)
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null", "None")

# All of these files, including the corrupt ones, are synthetic test data.
EDGE_CASE_FILES = [
    None,
    "",
    BOM,
    f"{BOM}\r\n\n",
    "order_id",
    f'{BOM}\n" Order-ID ",Created At,Zone,"a,""b"""\r\n\r\n1,2024-02-29,x\r\n   \r\n""\r\n,,,\r\n2,,,,\r\n3',
    "order_id,order_ts,created_at\n1,,2024-01-01\n",
    "order_id,Order ID\n1,2\n3,4\n",
    "order_id,,\n1,2,3\n",
    "order no,net_amount\n1,free\n",
    'order_id,coupon_id\n1,"' + 'long ""note"",\n' * 8000 + '"\n2,5" screen\n',
]
COLUMN_VALUES = {
    "order_id": ["7", " 8 ", " ", "NA", " NA", "", "null", 'a"b', "x,\r\ny"],
    "order_ts": [
        *("2024-01-31", " 2024-01-31T10:00:00 ", "2024-01-31 10:00:00.1234567"),
        *("2023-02-29", "2024-1-1", "None", "2024"),
        *(
            "2024-01-31 24:00:00",
            "2024-01-31 10:00",
            "2024-01-31 10:00:60",
            "2024-01-31T10:00:00Z",
            "0000-01-01",
        ),
    ],
    "net_amount": [
        *(
            "1",
            "+1.005",
            "-1.005",
            " 2.50\t",
            ".5",
            "5.",
            "1e3",
            "1,000.00",
            "NaN",
            "nan",
            "-",
            " ",
            "٣",
        ),
        *(
            "9999999999999999.994",
            "9999999999999999.995",
            "0" * 50 + "1." + "4" * 50,
            "9" * 50,
        ),
    ],
    "shipping_city": ["Köln 📦", "\xa0", '"', '""', "N/A", "back\\", "two\n\nlines"],
}


def make_schema_drift_csv(rng):
    columns = rng.sample(list(COLUMN_VALUES), rng.randint(3, 4))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    line_end = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
    writer.writerow(
        [rng.choice([name, name.upper().replace("_", " ")]) for name in columns]
    )
    for _ in range(40):
        record = [rng.choice(COLUMN_VALUES[name]) for name in columns]
        writer.writerow(rng.choices([record, record[:-1], [*record, ""]], [8, 1, 1])[0])
    return rng.choice(["", BOM]) + buffer.getvalue()


def reference_parse_time(text):
    try:
        return datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?)?", text)[0]
        )
    except (TypeError, ValueError):
        return None


def reference_parse_amount(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    with localcontext(prec=200):
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def reference_read_export(file_id, text):
    """Parse one export file and return its accepted records and audit row."""
    lines = [
        line
        for line in csv.reader(io.StringIO((text or "").removeprefix(BOM), newline=""))
        if line
    ]
    header = [
        re.sub("[ -]", "_", name.strip().lower()) for line in lines[:1] for name in line
    ]
    records = lines[1:]
    header_errors = {
        "empty": not header,
        "name_collision": len(set(header)) < len(header),
        "no_order_id": "order_id" not in header,
    }
    status = next(
        (error for error, detected in header_errors.items() if detected), "ok"
    )
    accepted = []
    invalid_ts_count = 0
    invalid_amount_count = 0
    for record_no, record in enumerate(records, 1):
        row = {
            name: field.strip()
            for name, field in zip(header, record)
            if field not in NULL_TOKENS
        }
        if status != "ok" or len(record) > len(header) or "order_id" not in row:
            continue
        raw_ts = row.get("order_ts" if "order_ts" in header else "created_at")
        row["order_ts"] = reference_parse_time(raw_ts)
        invalid_ts_count += raw_ts is not None and row["order_ts"] is None
        for name in ("gross_amount", "discount_amount", "net_amount"):
            invalid_amount_count += (
                name in row and reference_parse_amount(row[name]) is None
            )
            row[name] = reference_parse_amount(row.get(name)) or 0
        accepted.append((file_id, record_no, *map(row.get, EXPECTED_COLUMNS)))
    missing_columns = ",".join(sorted(set(EXPECTED_COLUMNS) - set(header)))
    extra_columns = ",".join(sorted(set(header) - set(EXPECTED_COLUMNS)))
    counts = (
        len(records),
        len(records) - len(accepted),
        invalid_ts_count,
        invalid_amount_count,
    )
    return accepted, (file_id, status, missing_columns, extra_columns, *counts)


def order_files(spark, csv_texts):
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(csv_texts)
    ]
    return make_shop(spark, order_files=files).order_files


@pytest.fixture(scope="module")
def texts(large_dir):
    rng = Random(4)
    exported_texts = pq.read_table(f"{large_dir}/order_files.parquet")[
        "csv_text"
    ].to_pylist()
    return [
        *EDGE_CASE_FILES,
        *(make_schema_drift_csv(rng) for _ in range(40)),
        *exported_texts,
    ]


def test_ingest_matches_reference_parser(spark, texts, output):
    expected = [
        record
        for file_id, text in enumerate(texts)
        for record in reference_read_export(file_id, text)[0]
    ]
    assert (
        collect_sorted_rows(
            order_exports.ingest_order_files(order_files(spark, texts), output)
        )
        == expected
    )


def test_audit_matches_reference_parser(spark, texts):
    expected = [
        reference_read_export(file_id, text)[1] for file_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(order_exports.audit_order_files(order_files(spark, texts)))
        == expected
    )


def test_rejected_files_and_records_are_quarantined_with_reason(spark, output):
    order_exports.ingest_order_files(
        order_files(spark, [None, "id\n1", "order_id\n1\nNA\n2,3", "order_id", "a,A"]),
        output,
    )
    quarantined_df = output.read("order_records").where("outcome = 'quarantined'")
    assert collect_sorted_rows(
        quarantined_df.select("file_id", "record_no", "reason", "record")
    ) == [
        (0, None, "empty", None),
        (1, 1, "no_order_id", "1"),
        (2, 2, "missing_order_id", "NA"),
        (2, 3, "surplus_fields", "2,3"),
        (4, None, "name_collision", None),
    ]
