"""Append-only order and restock history tables.

`seq` only orders rows within a single source, so each row also records its `source` and the version
that added it (`append`). Arrival order is by `append`, then by `seq`. Rows ingested
from Kafka also record their `partition` and `offset`.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.money import line_revenue
from ordermill.functions.nulls import columns_or_nulls
from ordermill.functions.times import order_date
from ordermill.operators.arrivals import select_new_rows
from ordermill.schemas import (
    PARTITION_OFFSET_SCHEMA,
    ORDER_HISTORY_SCHEMA,
    RESTOCK_HISTORY_SCHEMA,
)
from ordermill.session import create_literal_df, run_concurrently
from ordermill.sources.stored import Commit, SourceProgress, VersionedTable

UNKNOWN_MONTH = "unknown"
# About one day of micro-batches at the usual trigger interval.
MAX_APPENDS = 3000

_SEQ_RANGE_SIZE = 2**64


class CompactionError(RuntimeError):
    """Raised when compacted data doesn't match the original data, which remains active."""


class HistoryTable(VersionedTable, ABC):
    """A history table that is created if missing, never truncated, and compacted every `max_appends` appends."""

    schema: StructType
    partition_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str, max_appends: int = MAX_APPENDS):
        super().__init__(spark, path)
        self.max_appends = max_appends
        if not self.exists():
            self.create(
                self._labelled(create_literal_df(spark, [], self.schema), "", 0).schema
            )

    @classmethod
    def rows_in(cls, spark: SparkSession, path: str) -> DataFrame:
        """Read the history table at `path` via `arrivals`, falling back to plain Parquet if it isn't versioned."""
        if VersionedTable(spark, path).exists():
            return cls(spark, path).arrivals()
        return spark.read.schema(cls.schema).parquet(path)

    def add(self, df: DataFrame, progress: SourceProgress) -> None:
        """Append rows from `progress.source`, unless `progress` is already committed."""
        head = self.head()
        if head.covers(progress):
            return
        commit = head.adding(progress)
        self._write(self._labelled(df, progress.source, commit.version), head, commit)
        if commit.recent_versions >= self.max_appends:
            self.compact()

    def catch_up(self, df: DataFrame, source: str) -> None:
        """Append rows whose `seq` hasn't been ingested from `source` yet, including late-arriving rows."""
        if new_batch := select_new_rows(
            df, self, source, self.read().where(F.col("source") == source)
        ):
            self.add(*new_batch)

    def arrivals(self, head: Commit | None = None, after: int = 0) -> DataFrame:
        """Return rows added after version `after`, with `seq` widened to give a global order across appends."""
        head = head or self.head()
        df = self.read_at(head, after=min(after, head.version - 1)).where(
            F.col("append") > after
        )
        append_offset = F.col("append").cast("decimal(12,0)") * F.lit(
            str(_SEQ_RANGE_SIZE)
        ).cast("decimal(20,0)")
        return df.withColumn("seq", append_offset + F.col("seq")).select(
            *self.schema.names
        )

    def compact(self) -> None:
        """Rewrite the appends since the last compaction as one version, sorted by partition and arrival order.

        The new version is committed only if its row count, control total and checksum match the original data.
        """
        head = self.head()
        if not head.recent_versions:
            return
        appended = self.read_at(head, after=head.base - 1)

        def verify(compacted: DataFrame) -> None:
            old, new = run_concurrently(
                self.spark,
                [partial(self._controls, df) for df in (appended, compacted)],
            )
            if old != new:
                raise CompactionError(
                    f"Expected {old} in {self.folder.path}, but the rewrite has {new}"
                )

        self._write(
            self._laid_out(appended),
            head,
            head.compacting(head.compacted),
            self.partition_by,
            verify,
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort the rows, so that even a skewed table partition is split across tasks."""
        sort_cols = [*self.partition_by, "append", "seq"]
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)

    def _labelled(self, df: DataFrame, source: str, version: int) -> DataFrame:
        metadata_cols = F.lit(source).alias("source"), F.lit(version).cast(
            "long"
        ).alias("append")
        return df.select(
            *metadata_cols,
            *self.schema.names,
            *columns_or_nulls(df, PARTITION_OFFSET_SCHEMA),
        )

    def _controls(self, df: DataFrame) -> Row:
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
        metrics = {
            "count": F.count("*"),
            "total": F.sum(self._value()),
            "checksum": checksum,
        }
        return df.agg(*(metric.alias(name) for name, metric in metrics.items())).first()

    @abstractmethod
    def _value(self) -> Column:
        """Return the per-row amount that is summed into the control total."""


class RestockHistoryTable(HistoryTable):
    """Restock history, which is unpartitioned because restocks have no timestamp."""

    schema = RESTOCK_HISTORY_SCHEMA

    def _value(self) -> Column:
        return F.col("production_price") * F.col("new_warehouse_quantity")


class OrderHistoryTable(HistoryTable):
    """Order history with a derived `order_month` column for partition pruning on compacted versions."""

    schema = ORDER_HISTORY_SCHEMA
    partition_by = ("order_month",)

    def _labelled(self, df: DataFrame, source: str, version: int) -> DataFrame:
        month = F.coalesce(
            F.substring_index(order_date().cast("string"), "-", 2), F.lit(UNKNOWN_MONTH)
        )
        return super()._labelled(df, source, version).withColumn("order_month", month)

    def _value(self) -> Column:
        return line_revenue()
