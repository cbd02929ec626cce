"""Reading and writing the raw folder: eight CSV inputs and the product JSON, each a file or a folder of files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    replace,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tillwatch.functions.columns import quoted
from tillwatch.functions.text import strip
from tillwatch.operators.unions import union_all
from tillwatch.sources.concurrency import run_concurrently
from tillwatch.sources.csv_files import read_csv_text, write_csv
from tillwatch.sources.files import exists, is_file
from tillwatch.sources.schemas import (
    ADDED_COLUMN_METADATA,
    get_schema,
    is_source_column,
)
from tillwatch.sources.shop import Shop


@dataclass(frozen=True)
class CsvInput:
    """A CSV input's file name, its required column, and the fallback headers to use for missing columns."""

    file_name: str
    required: str
    stand_ins: Mapping[str, str] = field(default_factory=dict)


CSV_INPUTS = {
    "shop_users": CsvInput("users.csv", "user_id", {"signup_ts": "created_at"}),
    "shop_sessions": CsvInput(
        "sessions.csv", "session_id", {"session_ts": "created_at"}
    ),
    "shop_orders": CsvInput("orders.csv", "order_id", {"order_ts": "created_at"}),
    "order_items": CsvInput("order_items.csv", "order_id"),
    "payments": CsvInput(
        "payments.csv",
        "order_id",
        {"payment_ts": "created_at", "payment_status": "status"},
    ),
    "shipments": CsvInput(
        "shipments.csv",
        "order_id",
        {"shipment_ts": "created_at", "shipment_status": "status"},
    ),
    "refunds": CsvInput(
        "refunds.csv",
        "order_id",
        {"refund_ts": "created_at", "refund_status": "status"},
    ),
    "coupons": CsvInput(
        "coupons.csv", "coupon_id", {"discount_pct": "coupon_discount_pct"}
    ),
}
FILE_NAMES = {
    **{table: spec.file_name for table, spec in CSV_INPUTS.items()},
    "product_docs": "products.json",
}

# Default values for missing columns; all others default to null.
COLUMN_DEFAULTS = {"qty": 1, "refund_amount": 0}
_FRACTIONAL_TYPE = DecimalType(18, 6)

# A JSON file holds one document, or many that are separated by this character (RFC 7464) and read in parallel.
_DOCUMENT_SEPARATOR = "\x1e"
# JSON Lines with one product per line, alongside or instead of the documents. Spark can split it across tasks.
_PRODUCTS_JSONL_FILE = "products.jsonl"


@dataclass(frozen=True)
class Dialect:
    """Format options for a shop's exports.

    ``text_ids`` reads ids as strings. ``missing_words`` are read as null. ``time_formats`` are Spark datetime patterns
    to try on non-ISO timestamps. ``fractional_quantities`` keeps six decimal places of ``qty``. If no field contains
    a line break, disabling ``multiline`` saves a pass over the files.
    """

    text_ids: bool = False
    missing_words: Sequence[str] = ()
    time_formats: Sequence[str] = ()
    multiline: bool = True
    fractional_quantities: bool = False


def _cast_text(text: Column, data_type: DataType, dialect: Dialect) -> Column:
    if isinstance(data_type, StringType):
        return text
    candidates = [text.try_cast(data_type)]
    if isinstance(data_type, IntegralType):
        # Tools that store integers as floats export values like 2.0.
        candidates.append(regexp_replace(text, r"\.0*$", "").try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        for pattern in map(lit, dialect.time_formats):
            candidates.append(
                when(
                    try_to_timestamp(text, pattern).isNotNull(),
                    to_timestamp_ntz(text, pattern),
                )
            )
    return coalesce(*candidates)


def conform_to_schema(raw_df: DataFrame, table: str, dialect: Dialect) -> DataFrame:
    """Rename and cast string columns to match a table's schema.

    Unknown columns pass through. Invalid values become null, except that an invalid id, or a fractional quantity
    that the dialect doesn't allow, fails the job that reads it.
    """
    spec, header = CSV_INPUTS[table], raw_df.columns
    if spec.required not in header:
        raise ValueError(f"{spec.file_name} lacks the required column {spec.required}")
    df = raw_df.withColumnsRenamed(
        {alias: name for name, alias in spec.stand_ins.items() if name not in header}
    )

    def conform_column(name: str, data_type: DataType) -> Column:
        if name not in df.columns:
            return (
                lit(COLUMN_DEFAULTS.get(name))
                .cast(data_type)
                .alias(name, metadata=ADDED_COLUMN_METADATA)
            )
        text = col(quoted(name))
        if dialect.missing_words:
            text = when(~text.isin(*dialect.missing_words), text)
        value = _cast_text(strip(text), data_type, dialect)
        if name.endswith("_id") and isinstance(data_type, IntegralType):
            # Reading an invalid id as null would silently break the join to the row's user, session or order.
            message = concat(
                lit(f"{spec.file_name} needs text ids, since it has the {name} "), text
            )
            value = coalesce(value, when(strip(text) != "", raise_error(message)))
        if name == "qty" and not dialect.fractional_quantities:
            message = concat(
                lit(
                    f"{spec.file_name} needs fractional quantities, since it has the qty "
                ),
                text,
            )
            value = coalesce(
                value,
                when(
                    strip(text).try_cast(_FRACTIONAL_TYPE) % 1 != 0,
                    raise_error(message),
                ),
            )
        return value.alias(name)

    types = {
        schema_field.name: schema_field.dataType for schema_field in get_schema(table)
    }
    types |= {
        name: StringType()
        for name in types
        if dialect.text_ids and name.endswith("_id")
    }
    types |= {
        name: _FRACTIONAL_TYPE
        for name in types
        if dialect.fractional_quantities and name == "qty"
    }
    types |= {
        name: StringType()
        for name in df.columns
        if name not in (*types, "file_position")
    }
    columns = [conform_column(name, data_type) for name, data_type in types.items()]
    if "ingested_at" in types and "ingested_at" not in header:
        # Without ingestion timestamps, file position determines which version of a record is the latest.
        columns.append(col("file_position"))
    return df.select(*columns)


def _union_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Union the parts of one input. A source column in any part is a source column in the result."""
    df = union_all(parts)
    for name in parts[0].columns:
        if not is_source_column(df, name) and any(
            is_source_column(part, name) for part in parts
        ):
            df = df.withMetadata(name, {"absent_from_some_files": True})
    return df


def _read_product_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the product documents. Malformed ones yield no products; a single file with no valid document raises."""
    documents_df = spark.read.text(path, lineSep=_DOCUMENT_SEPARATOR)
    if (
        is_file(spark, path)
        and documents_df.where("get_json_object(value, '$') IS NOT NULL").isEmpty()
    ):
        raise ValueError(f"{path} holds no complete JSON document")
    return documents_df


def read_raw_folder(
    spark: SparkSession, folder: str, dialect: Dialect = Dialect()
) -> Shop:
    """Read all nine inputs, failing fast if an input or a required column is missing."""
    found = {
        name
        for name in (*FILE_NAMES.values(), _PRODUCTS_JSONL_FILE)
        if exists(spark, f"{folder}/{name}")
    }
    optional = {FILE_NAMES["product_docs"]} if _PRODUCTS_JSONL_FILE in found else set()
    if missing := [
        name for name in FILE_NAMES.values() if name not in found | optional
    ]:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")

    def read_table(table: str) -> DataFrame:
        path = f"{folder}/{FILE_NAMES[table]}"
        if table in CSV_INPUTS:
            raw_dfs = read_csv_text(spark, path, dialect.multiline)
            return _union_parts(
                [conform_to_schema(raw_df, table, dialect) for raw_df in raw_dfs]
            )
        parts = (
            [_read_product_documents(spark, path)] if FILE_NAMES[table] in found else []
        )
        if _PRODUCTS_JSONL_FILE in found:
            jsonl_df = spark.read.text(f"{folder}/{_PRODUCTS_JSONL_FILE}")
            parts.append(jsonl_df.select(concat(lit("["), "value", lit("]"))))
        return union_all([part.toDF("body") for part in parts])

    tables = run_concurrently(
        spark, *(partial(read_table, table) for table in FILE_NAMES)
    )
    return Shop(dict(zip(FILE_NAMES, tables)).__getitem__)


def write_documents(
    product_docs: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Overwrite a raw folder's product documents."""
    # A body containing the separator is malformed JSON; substituting another control character keeps it malformed.
    bodies_df = product_docs.select(
        replace("body", lit(_DOCUMENT_SEPARATOR), lit("\x1f"))
    )
    path = f"{folder}/{FILE_NAMES['product_docs']}"
    bodies_df.write.mode("overwrite").text(
        path, compression, lineSep=_DOCUMENT_SEPARATOR
    )


def write_raw_folder(
    spark: SparkSession, shop: Shop, folder: str, compression: str | None = None
) -> None:
    """Export a shop's nine inputs in the layout that ``read_raw_folder`` expects, with optional ``compression``."""
    writers = (
        partial(
            write_csv, shop.table(name), f"{folder}/{FILE_NAMES[name]}", compression
        )
        for name in CSV_INPUTS
    )
    run_concurrently(
        spark,
        partial(write_documents, shop.product_docs, folder, compression),
        *writers,
    )
