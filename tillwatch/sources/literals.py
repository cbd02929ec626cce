"""Build rows from config or fitted parameters as literals in the query plan, so no Python workers are needed."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def inline_literal_rows(rows: Iterable[Sequence[Any]], schema: str) -> Column:
    """Return an ``inline`` generator expression that produces the given rows."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return inline(
        from_json(lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(inline_literal_rows(rows, schema))
