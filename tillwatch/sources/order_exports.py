"""Order exports: CSV files, stored one per row, whose schemas and value formats drift from file to file.

Files are split into records with regular expressions and columns are mapped by each file's own header, using only Spark
built-in functions. Records are repartitioned in blocks before field parsing, so even one huge file is parallelised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
)

from tillwatch.functions.numbers import to_flag, coalesce_zero, parse_money, total
from tillwatch.functions.text import NULL_TOKENS, snake_case_column, strip
from tillwatch.functions.times import parse_iso_time
from tillwatch.sources.output import Output

EXPECTED_COLUMNS = (
    "order_id",
    "user_id",
    "session_id",
    "order_ts",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "payment_method",
    "coupon_id",
    "shipping_city",
    "shipping_pincode",
)
_AMOUNT_COLUMNS = ("gross_amount", "discount_amount", "net_amount")
_RECORDS_PER_BLOCK = 1000

# All quantifiers are possessive: matching never backtracks, so it takes linear time and constant stack on any input.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def _fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def split_files(order_files: DataFrame) -> DataFrame:
    """Return one row per file with its normalised ``header``, data ``records`` and validation ``status``."""
    header = transform(
        _fields(get("lines", 0)), lambda name: snake_case_column(_unquote(name))
    )
    status_sql = """
        CASE WHEN size(header) = 0 THEN 'empty'
             WHEN size(array_distinct(header)) < size(header) THEN 'name_collision'
             WHEN NOT array_contains(header, 'order_id') THEN 'no_order_id'
             ELSE 'ok' END"""
    return (
        order_files.withColumn(
            "lines",
            coalesce(regexp_extract_all("csv_text", lit(_RECORD_PATTERN)), array()),
        )
        .withColumn("records", expr("slice(lines, 2, size(lines))"))
        .select("file_id", coalesce(header, array()).alias("header"), "records")
        .withColumn("status", expr(status_sql))
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse the output of ``split_files`` into one typed row per record, or a single row for a file with no records.

    ``reason`` says why a record or file is rejected; ``bad_times`` and ``bad_amounts`` count its invalid values.
    """
    positions = [
        f"nullif(int(array_position(header, '{name}')), 0)"
        for name in (*EXPECTED_COLUMNS, "created_at")
    ]
    ts_index = EXPECTED_COLUMNS.index("order_ts")
    positions[ts_index] = f"coalesce({positions[ts_index]}, {positions.pop()})"
    reason_sql = """
        CASE WHEN status != 'ok' THEN status
             WHEN size(fields) > width THEN 'surplus_fields'
             WHEN record IS NOT NULL AND order_id IS NULL THEN 'missing_order_id' END"""
    parsed = {
        "order_ts": parse_iso_time("order_ts"),
        **{name: parse_money(name) for name in _AMOUNT_COLUMNS},
    }
    invalid_flags = {
        name: to_flag(col(name).isNotNull() & value.isNull())
        for name, value in parsed.items()
    }

    def clean_column(name: str) -> Column:
        return strip(when(~col(name).isin(*NULL_TOKENS), col(name)))

    return (
        files_df.withColumn("positions", expr(f"array({', '.join(positions)})"))
        .withColumn("width", size("header"))
        .selectExpr(
            "* EXCEPT (header, records)",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .repartition("file_id", expr(f"record_no div {_RECORDS_PER_BLOCK}"))
        .withColumns(
            {"record_no": expr("record_no + 1L"), "fields": _fields(col("record"))}
        )
        .withColumns(
            {
                name: expr(f"get(fields, positions[{i}] - 1)")
                for i, name in enumerate(EXPECTED_COLUMNS)
            }
        )
        .withColumns({name: _unquote(col(name)) for name in EXPECTED_COLUMNS})
        .withColumns({name: clean_column(name) for name in EXPECTED_COLUMNS})
        .withColumns(
            {
                "order_ts": parsed["order_ts"],
                **{name: coalesce_zero(parsed[name]) for name in _AMOUNT_COLUMNS},
                "reason": expr(reason_sql),
                "bad_times": invalid_flags["order_ts"],
                "bad_amounts": sum(invalid_flags[name] for name in _AMOUNT_COLUMNS),
            }
        )
        .drop("positions", "width", "fields")
    )


def ingest_order_files(order_files: DataFrame, output: Output) -> DataFrame:
    """Write ``order_records`` in one pass, partitioned into accepted and quarantined, and return the accepted rows.

    Quarantined rows keep their rejection ``reason`` and the raw ``record``.
    """
    records_df = (
        parse_records(split_files(order_files))
        .where("record IS NOT NULL OR status != 'ok'")
        .selectExpr(
            "file_id",
            "record_no",
            *EXPECTED_COLUMNS,
            "reason",
            "if(reason IS NULL, NULL, record) AS record",
            "if(reason IS NULL, 'accepted', 'quarantined') AS outcome",
        )
    )
    published_df = output.publish("order_records", records_df, partition_by=["outcome"])
    return published_df.where("outcome = 'accepted'").drop(
        "reason", "record", "outcome"
    )


def audit_order_files(order_files: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, and its counts of records, rejected records and invalid values."""
    expected = lit(list(EXPECTED_COLUMNS))
    files_df = split_files(order_files).withColumns(
        {
            "missing_columns": array_join(
                sort_array(array_except(expected, "header")), ","
            ),
            "extra_columns": array_join(
                sort_array(array_except("header", expected)), ","
            ),
        }
    )
    return (
        parse_records(files_df)
        .groupBy("file_id", "status", "missing_columns", "extra_columns")
        .agg(
            expr("count(record) AS records"),
            expr(
                "count_if(record IS NOT NULL AND reason IS NOT NULL) AS rejected_records"
            ),
            *(
                total(expr(f"if(reason IS NULL, {name}, 0)")).alias(name)
                for name in ("bad_times", "bad_amounts")
            ),
        )
    )
