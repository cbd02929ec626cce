"""Event history from which each micro-batch reads only the keys and time ranges it can affect."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from tillwatch.operators.joins import lookup
from tillwatch.sources.output import Output
from tillwatch.streaming.job import open_state_table


class HistoryStore:
    """A set of rows, each with a lookup key (its first column) and a time range defined by ``time_columns``."""

    def __init__(
        self, output: Output, name: str, schema: str, time_columns: Sequence[str]
    ) -> None:
        # Also store the date, because Spark's Parquet predicate pushdown supports dates but not timestamp_ntz.
        table_schema = StructType.fromDDL(f"last_day date, {schema}")
        self._table = open_state_table(output, name, table_schema.names, table_schema)
        self._key = table_schema.names[1]
        self._start = time_columns[0]
        self._end = time_columns[-1]

    def add(
        self, batch_id: int, df: DataFrame, removing: DataFrame | None = None
    ) -> DataFrame:
        """Commit a batch's rows, which must be distinct, and return them as stored."""
        day_column = {"last_day": to_date(self._end)}
        deletes_df = None if removing is None else removing.withColumns(day_column)
        return self._table.commit(
            batch_id, df.withColumns(day_column), deletes_df
        ).drop("last_day")

    def near(
        self,
        batch_id: int,
        df: DataFrame,
        time_columns: Sequence[str],
        before: timedelta,
        after: timedelta,
    ) -> DataFrame:
        """Return earlier batches' rows that overlap each key's time range in ``df``, padded by ``before``/``after``."""
        if batch_id == 0:
            return self._table.read(batch_id).drop("last_day")
        since = F.min(time_columns[0]) - lit(before)
        until = F.max(time_columns[-1]) + lit(after)
        ranges_df = df.groupBy(self._key).agg(
            since.alias("since"), until.alias("until")
        )
        is_recent = col("last_day") >= df.agg(to_date(since)).first()[0]
        history_df = self._table.read(batch_id, matching=df.select(self._key)).where(
            is_recent
        )
        overlap_sql = f"{self._end} >= since AND {self._start} <= until"
        return (
            lookup(history_df, ranges_df, self._key, "inner")
            .where(overlap_sql)
            .drop("last_day", "since", "until")
        )
