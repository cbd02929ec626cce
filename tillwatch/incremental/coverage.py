"""Track the input covered by each commit of a stored table, so that later runs commit exactly the new data.

Each checkpoint holds a checksum per input and ingestion date. Unlike a high-water mark, this also detects
late-arriving rows whose ingestion time is earlier than that of rows already processed.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, xxhash64

from tillwatch.operators.unions import union_with_label
from tillwatch.sources.output import Output
from tillwatch.sources.scratch import materialize, drop_scratch_tables


class IncrementalLoad(NamedTuple):
    """A version to commit, covering rows ingested before ``before``. Rows ingested on or after ``since`` may be new.

    A bound of None means unbounded.
    """

    version: int
    since: date | None
    before: date | None


def _compute_daily_checksums(df: DataFrame) -> DataFrame:
    day = (
        to_date("ingested_at")
        if "ingested_at" in df.columns
        else lit(None).cast("date")
    )
    return df.groupBy(day.alias("day")).agg(
        F.sum(xxhash64(*df.columns).cast("decimal(28,0)")).alias("checksum")
    )


def iter_pending_loads(
    checkpoints: Output,
    inputs: Mapping[str, DataFrame],
    num_committed: int,
    cutoffs: Sequence[date],
) -> Iterator[IncrementalLoad]:
    """Yield the loads pending after ``num_committed`` commits. The caller must commit each before requesting the next.

    The first versions cover the rows before each cutoff in turn, and the next covers all rows. After that, a new
    version is yielded whenever the inputs differ from the last checkpoint. If an input without ingestion timestamps
    changes, all rows are treated as new.
    """
    checksums = union_with_label(
        "input", {name: _compute_daily_checksums(df) for name, df in inputs.items()}
    )
    checksums = materialize(checksums, "checksums")
    for version in count(num_committed):
        before = cutoffs[version] if version < len(cutoffs) else None
        since = None
        covered = checksums.where(~(col("day") >= before).eqNullSafe(True))
        if version:
            combined = covered.union(checkpoints.read(str(version - 1)))
            first_change = (
                combined.groupBy(combined.columns)
                .count()
                .where("count = 1")
                .orderBy("day")
                .first()
            )
            if first_change is None and version > len(cutoffs):
                break
            since = first_change.day if first_change else date.max
        # An interrupted attempt may have written part of this version. Keep its checkpoint; the next one adds the rest.
        if not checkpoints.has(str(version)):
            checkpoints.publish(str(version), covered)
        yield IncrementalLoad(version, since, before)
    drop_scratch_tables(checksums)
