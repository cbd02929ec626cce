"""A restart-safe Parquet table that supports upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tillwatch.operators.joins import semi_join_with_pushdown
from tillwatch.operators.versions import first_per_group
from tillwatch.sources.files import locate, list_folder
from tillwatch.sources.output import Output

_COMPACTION_INTERVAL = 8


class UpsertTable:
    """A merge-on-read table: each commit writes a new version folder, and reads use the latest change per key.

    Nothing is rewritten in place, so a job can safely stop at any point: folders without a success marker are ignored,
    and commits are idempotent. Every 8th commit also compacts the previous 7, every 64th the previous 63, and so on,
    which keeps both read and write amplification low.

    Without ``keep_history``, folders written by this instance are deleted once compacted into a later one, and only
    the last two versions can be read.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        keys: Sequence[str],
        schema: StructType | str,
        keep_history: bool = True,
    ) -> None:
        self.store = Output(output.spark, output.path(name))
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keep_history = keep_history
        self._written = set()

    def is_committed(self, version: int) -> bool:
        return version < self.commits()

    def commits(self) -> int:
        """Return the number of commits so far, which is also the next version."""
        versions = sorted(
            int(name)
            for name in list_folder(self.store.spark, self.store.folder)
            if name.isdigit()
        )
        return next(
            (
                version + 1
                for version in reversed(versions)
                if self.store.has(str(version))
            ),
            0,
        )

    def commit(
        self, version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Commit changes, at most one per key, as the zero-based ``version``, and return the stored upserts."""
        if version >= (next_version := self.commits()):
            if version > next_version:
                raise ValueError(
                    f"{self.store.folder} can't take version {version} before version {version - 1}"
                )
            changes_df = upserts.selectExpr(*self.schema.names, "false AS _deleted")
            if deletes is not None:
                changes_df = changes_df.unionByName(
                    deletes.selectExpr(*self.keys, "true AS _deleted"), True
                )
            changes_df = changes_df.withColumn("_version", lit(version))
            if versions_to_compact := [
                v
                for v in _covering_versions(version)
                if v > version - _commit_span(version)
            ]:
                changes_df = self._latest(
                    changes_df.unionByName(self._changes(versions_to_compact))
                )
            self.store.publish(
                str(version), changes_df.sortWithinPartitions(*self.keys)
            )
            self._written.add(version)
            if not self._keep_history:
                self._remove_absorbed(version)
        return self.upserts_of(version)

    def upserts_of(self, version: int) -> DataFrame:
        return self._rows(self._changes([version]).where(f"_version = {version}"))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot preceding version ``before``, or the latest snapshot by default.

        ``matching`` filters it to the given values of some key columns, using ``semi_join_with_pushdown``.
        """
        versions = _covering_versions(self.commits() if before is None else before)
        changes_df = self._changes(versions)
        if matching is not None and versions:
            changes_df = semi_join_with_pushdown(changes_df, matching)
        return self._rows(self._latest(changes_df) if len(versions) > 1 else changes_df)

    def _remove_absorbed(self, version: int) -> None:
        """Delete the folders written by this instance that neither ``version`` nor the preceding snapshot needs."""
        for obsolete_version in self._written - {version, *_covering_versions(version)}:
            file_system, hadoop_path = locate(
                self.store.spark, self.store.path(str(obsolete_version))
            )
            file_system.delete(hadoop_path, True)
            self._written.remove(obsolete_version)

    def _changes(self, versions: Sequence[int]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_version", "integer")
        )
        changes_df = self.store.spark.read.schema(schema).parquet(
            *(self.store.path(str(v)) for v in versions)
        )
        return changes_df if versions else changes_df.limit(0)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return first_per_group(changes_df, self.keys, [desc("_version")])

    def _rows(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where("NOT _deleted").drop("_deleted", "_version")


def _commit_span(version: int) -> int:
    """Return the number of commits that a version's folder covers."""
    span = 1
    while (version + 1) % (span * _COMPACTION_INTERVAL) == 0:
        span *= _COMPACTION_INTERVAL
    return span


def _covering_versions(num_commits: int) -> list[int]:
    """Return the versions whose folders together cover the first ``num_commits`` commits."""
    versions = []
    while num_commits > 0:
        versions.append(num_commits - 1)
        num_commits -= _commit_span(num_commits - 1)
    return versions
