"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
)

from tillwatch.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` as all operators read it: nulls become empty strings and invalid UTF-8 bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep one row per id, choosing the greatest ``order_col`` value. Rows with a null id are all kept.

    Ids are counted first to avoid shuffling full rows when there are no duplicates.
    """
    if df.select(id_col).dropna().groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    temp_col = temp_column_name()
    row_num = row_number().over(Window.partitionBy(id_col).orderBy(desc(order_col)))
    deduped_df = (
        df.where(col(id_col).isNotNull())
        .withColumn(temp_col, row_num)
        .where(col(temp_col) == 1)
        .drop(temp_col)
    )
    return deduped_df.union(df.where(col(id_col).isNull()))


def apply_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def materialize_for_join(narrow_df: DataFrame, label: str) -> DataFrame:
    return apply_join_hint(materialize(narrow_df, label))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use it to repartition small but compute-heavy rows, whose partitions Spark would otherwise coalesce.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as that action finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
