"""Versioned Parquet tables with atomic commits and idempotent writes.

Spark's built-in overwrite is not atomic, and a micro-batch may be replayed. Each table is therefore a
directory of numbered versions, each a single Spark write renamed into place. The latest version's
`_commit.json` records the active versions and each source's progress, so data and progress are
always committed together.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.sources.folders import HadoopPath, OwnedDirectory

_COMMIT_FILE = "_commit.json"
# Compaction skips a version that is more than this many times the size of all later versions combined.
_MERGE_RATIO = 4


class SourceProgress(NamedTuple):
    """A read position in a source, such as a micro-batch ID.

    `is_new` asserts that the input hasn't been ingested before, even if the position hasn't advanced.
    """

    source: str
    position: int
    is_new: bool = False


@dataclass(frozen=True)
class Commit:
    """Metadata for a table snapshot, made up of the `compacted` versions and those from `base` to `version`."""

    version: int = 0
    base: int = 1
    compacted: list[int] = field(default_factory=list)
    positions: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    written_at: str | None = None

    @property
    def recent_versions(self) -> int:
        """The number of versions from `base` to `version`, inclusive."""
        return self.version - self.base + 1

    def covers(self, progress: SourceProgress | None) -> bool:
        """Return whether the source has already been ingested up to `progress`."""
        if progress is None or progress.is_new or progress.source not in self.positions:
            return False
        return progress.position <= self.positions[progress.source]

    def adding(self, progress: SourceProgress | None = None) -> Commit:
        """Return the next commit for an append."""
        new_positions = {progress.source: progress.position} if progress else {}
        return replace(
            self, version=self.version + 1, positions=self.positions | new_positions
        )

    def replacing(self, progress: SourceProgress | None = None) -> Commit:
        """Return the next commit for a full overwrite."""
        return replace(self.adding(progress), base=self.version + 1, compacted=[])

    def compacting(self, retained_versions: Sequence[int]) -> Commit:
        """Return the next commit for a compaction that replaces all but `retained_versions`."""
        return replace(
            self.adding(),
            base=self.version + 2,
            compacted=[*retained_versions, self.version + 1],
        )


class VersionedTable:
    """A versioned table that supports concurrent readers. If two writers conflict, the later commit fails."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self._written: dict[int, OwnedDirectory] = {}

    def head(self) -> Commit:
        """Return the latest commit. Its version is 0 if the table has never been written."""
        latest_dir = self.folder.last_child("v[0-9]*")
        return (
            Commit(**json.loads(latest_dir.read_text(_COMMIT_FILE)))
            if latest_dir
            else Commit()
        )

    def exists(self) -> bool:
        return self.head().version > 0

    def version_path(self, version: int) -> str:
        return f"{self.folder.path}/v{version:010d}"

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self.read_at(self.head())

    def read_at(self, head: Commit, after: int = 0) -> DataFrame:
        """Read the snapshot at `head`, limited to versions newer than `after`. At least one must exist."""
        if head.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        schema = StructType.fromJson(head.schema)
        # Compacted versions may contain partition directories, so each needs a separate scan.
        version_groups = [[version] for version in head.compacted if version > after]
        version_groups.append(range(max(head.base, after + 1), head.version + 1))
        scans = (
            self._scan(schema, *map(self.version_path, versions))
            for versions in version_groups
            if versions
        )
        return reduce(DataFrame.union, scans)

    def read_version(self, version: int | None = None) -> DataFrame:
        """Read only the rows written in one version, by default the latest."""
        head = self.head()
        return self._scan(
            StructType.fromJson(head.schema), self.version_path(version or head.version)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't already exist."""
        head = self.head()
        if head.version == 0:
            with self.folder.staging() as staging_dir:
                self._publish(staging_dir, schema, head, head.replacing())

    def append(
        self,
        rows: DataFrame,
        progress: SourceProgress | None = None,
        before_switch: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append rows, unless `progress` is already committed. See `replace` for `before_switch`."""
        head = self.head()
        if not head.covers(progress):
            head = self._tidied(head)
            self._write(rows, head, head.adding(progress), before_switch=before_switch)

    def replace(
        self,
        rows: DataFrame,
        progress: SourceProgress | None = None,
        before_switch: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table, unless `progress` is already committed.

        `before_switch` is a pre-commit hook that receives the staged rows. If it raises, the commit is aborted.
        """
        head = self.head()
        if not head.covers(progress):
            self._write(
                rows, head, head.replacing(progress), before_switch=before_switch
            )

    def _tidied(self, head: Commit) -> Commit:
        """Run any table maintenance due before an append and return the resulting head commit."""
        return head

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        rows: DataFrame,
        head: Commit,
        commit: Commit,
        partition_by: Sequence[str] = (),
        before_switch: Callable[[DataFrame], None] | None = None,
    ) -> None:
        with self.folder.staging() as staging_dir:
            staging_dir.writer(rows).save(
                format="parquet", partitionBy=list(partition_by)
            )
            if before_switch:
                before_switch(self._scan(rows.schema, staging_dir.path))
            self._publish(staging_dir, rows.schema, head, commit)

    def _publish(
        self,
        staging_dir: OwnedDirectory,
        schema: StructType,
        head: Commit,
        commit: Commit,
    ) -> None:
        # Messages are ordered by this timestamp, so it must increase even if the system clock moves backward.
        now = datetime.now()
        if head.written_at:
            now = max(
                now, datetime.fromisoformat(head.written_at) + timedelta(microseconds=1)
            )
        commit = replace(commit, schema=schema.jsonValue(), written_at=now.isoformat())
        staging_dir.write_text(_COMMIT_FILE, json.dumps(asdict(commit)))
        self._written[commit.version] = staging_dir.publish_as(
            HadoopPath(self.spark, self.version_path(commit.version))
        )
        if commit.base > head.base:
            # Keep the newly superseded versions for in-flight readers. Delete older ones written by this run.
            for version in self._written.keys() - head.compacted:
                if version < head.base:
                    self._written.pop(version).remove()


class LogTable(VersionedTable):
    """A table for frequent small appends, compacted after every `max_versions` appends.

    A large old version isn't rewritten until later versions total a quarter of its size, so the
    version count and write amplification grow only logarithmically with table size.
    Compacted rows are sorted by `cluster_by` to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_versions: int = 16,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.max_versions = max_versions
        self.cluster_by = list(cluster_by)

    def _tidied(self, head: Commit) -> Commit:
        if head.recent_versions < self.max_versions:
            return head
        versions = [*head.compacted, *range(head.base, head.version + 1)]
        version_dirs = {
            version: HadoopPath(self.spark, self.version_path(version))
            for version in versions
        }
        sizes = {
            version: path.size()
            for version, path in version_dirs.items()
            if path.last_child("part-*")
        }
        retained_versions = []
        remaining_size = sum(sizes.values())
        for version, size in sizes.items():
            remaining_size -= size
            if not 0 < _MERGE_RATIO * remaining_size < size:
                break
            retained_versions.append(version)
        rows = self._merged(
            self.read_at(head, after=max(retained_versions, default=0)),
            is_whole=not retained_versions,
        )
        if self.cluster_by:
            rows = rows.repartitionByRange(*self.cluster_by).sortWithinPartitions(
                *self.cluster_by
            )
        self._write(rows, head, head.compacting(retained_versions))
        return self.head()

    def _merged(self, rows: DataFrame, is_whole: bool) -> DataFrame:
        return rows.hint("rebalance")


class KeyedTable(LogTable):
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row per key."""

    _VERSION = "_version"
    _DELETED = "_deleted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_versions: int = 16,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, max_versions, cluster_by)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        head = self.head()
        return self._newest(self.read_at(head), head)

    def lookup(
        self,
        keys_df: DataFrame,
        on: Sequence[str] | None = None,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Return the rows that match `keys_df` on the full key, or on the key columns listed in `on`.

        `predicate` is an extra filter for data skipping, applied before deduplication. Once it is true
        for a row, it must also be true for every later update or tombstone for that key.
        """
        head = self.head()
        keys = keys_df.select(*(on or self.keys)).distinct()
        rows = (
            self.read_at(head)
            if predicate is None
            else self.read_at(head).where(predicate)
        )
        return self._newest(
            rows.join(keys, keys.columns, "left_semi").select(*rows.columns), head
        )

    def create(self, schema: StructType) -> None:
        super().create(
            StructType(list(schema))
            .add(self._VERSION, "long")
            .add(self._DELETED, "boolean")
        )

    def seed(self, rows: DataFrame) -> None:
        """Load the initial rows if the table doesn't already exist."""
        if not self.exists():
            self.upsert(rows)

    def upsert(
        self,
        rows: DataFrame,
        progress: SourceProgress | None = None,
        delete_if: Column | None = None,
        without: Sequence[str] = (),
    ) -> None:
        """Upsert one row per key, unless `progress` is already committed.

        Rows matching `delete_if` delete their key instead. Columns listed in `without` are dropped before writing.
        """
        head = self.head()
        if not head.covers(progress):
            head = self._tidied(head)
            self._write(
                self._stamped(rows, head, delete_if).drop(*without),
                head,
                head.adding(progress),
            )

    def _stamped(
        self, rows: DataFrame, head: Commit, delete_if: Column | None = None
    ) -> DataFrame:
        is_deleted = F.lit(False) if delete_if is None else delete_if
        return rows.withColumns(
            {
                self._VERSION: F.lit(head.version + 1).cast("long"),
                self._DELETED: is_deleted,
            }
        )

    def _merged(self, rows: DataFrame, is_whole: bool) -> DataFrame:
        """Deduplicate to the latest row per key, keeping tombstones while an older version may contain the key."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(self._VERSION))
        )
        latest_df = (
            rows.withColumn("_age", row_number).where(F.col("_age") == 1).drop("_age")
        )
        return latest_df.where(~F.col(self._DELETED)) if is_whole else latest_df

    def _newest(self, rows: DataFrame, head: Commit) -> DataFrame:
        if head.recent_versions + len(head.compacted) > 1:
            rows = self._merged(rows, is_whole=False)
        return rows.where(~F.col(self._DELETED)).drop(self._VERSION, self._DELETED)
