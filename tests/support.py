"""Test helpers for building small inputs and comparing results against their reference SQL."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.plans import sql
from tillwatch.sources.output import Output
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.shop import Shop

Rows = Sequence[Mapping[str, Any]]

MONDAY = datetime(2025, 1, 6)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(18, 2),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY``."""
    return MONDAY + timedelta(**offset)


def make_rows(columns: str, *values: tuple) -> Rows:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_numbered_rows(columns: str, *values: tuple) -> Rows:
    """Build rows whose first column is a sequential ID starting at 1."""
    return make_rows(columns, *((row_id, *row) for row_id, row in enumerate(values, 1)))


def monday_of_week(week: int) -> date:
    return at(weeks=week).date()


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null, except ``ingested_at``, which is ``MONDAY``."""
    columns = {}
    for name, data_type in re.findall(r"(\w+) (\w+)", schema):
        values = [
            row.get(name, MONDAY if name == "ingested_at" else None) for row in rows
        ]
        if data_type == "decimal":
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    column_names = re.findall(r"(\w+) \w+", schema)
    return to_spark(
        spark,
        make_arrow_table(
            schema, [dict(zip(column_names, row, strict=True)) for row in rows]
        ),
    )


def to_spark(spark: SparkSession, table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_shop(spark: SparkSession, **tables: Rows) -> Shop:
    """Build an in-memory ``Shop`` from the given rows. Unspecified tables are empty."""
    return Shop(
        lambda name: to_spark(
            spark, make_arrow_table(SCHEMAS[name], tables.get(name, []))
        )
    )


def write_shop(data_dir: Path, **tables: Rows) -> str:
    """Write the shop tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows, sorting by non-float columns first so the order is robust to floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def assert_results_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(*paths: str) -> Iterator[None]:
    """Raise ``Stopped`` on the first attempt to publish a table to each of the given paths."""
    pending_paths = set(paths)
    original_publish = Output.publish

    def publish_or_fail(
        output: Output, name: str, *args: Any, **kwargs: Any
    ) -> DataFrame:
        if output.path(name) in pending_paths:
            pending_paths.remove(output.path(name))
            raise Stopped(name)
        return original_publish(output, name, *args, **kwargs)

    with patch.object(Output, "publish", publish_or_fail):
        yield


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the formatted query plan of every DataFrame written in the block, excluding background jobs."""
    df_class = type(spark.range(0))
    plans = []
    is_capturing = ContextVar("is_watched", default=False)
    get_writer = df_class.write.fget

    def write(df: DataFrame) -> DataFrameWriter:
        if is_capturing.get():
            plans.append(
                spark._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
        return get_writer(df)

    is_capturing.set(True)
    with patch.object(df_class, "write", property(write)):
        yield plans


def run_sql(data_dir: str, query: str, landed_before: str = "infinity") -> pa.Table:
    """Run a standalone DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            schema = SCHEMAS.get(path.stem, "")
            where_clause = (
                f"WHERE ingested_at < TIMESTAMP '{landed_before}'"
                if "ingested_at" in schema
                else ""
            )
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}' {where_clause}")
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str, landed_before: str = "infinity") -> pa.Table:
    """Run a query that may reference the library's SQL definitions as tables."""
    return run_sql(data_dir, sql.build_standalone_query(query), landed_before)
