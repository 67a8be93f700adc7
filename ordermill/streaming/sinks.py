"""Sinks that write streams to stored tables.

Every job takes an optional trigger `interval`. If set, e.g. to `"30 seconds"`, the job runs until stopped;
otherwise it processes all available data and terminates. Either way it resumes from its checkpoint.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.sources.stored import KeyedTable, SourceProgress, VersionedTable

DEFAULT_STREAM_NAME = "topic"


def get_checkpoint_location(table: VersionedTable) -> str:
    """Return a checkpoint path inside the table, since the table's batch IDs are only valid with that checkpoint."""
    return f"{table.folder.path}/_checkpoint"


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, SourceProgress], None],
    checkpoint_location: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` per micro-batch. A failed batch is retried with the same progress."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: process_batch(
                batch, SourceProgress(DEFAULT_STREAM_NAME, batch_id)
            )
        )
        .outputMode(output_mode)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_location)
    )


def start_stateful_query(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, SourceProgress], None],
    interval: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Start a stateful query that calls `write_batch` for each micro-batch not yet committed to `table`."""

    def process_batch(batch: DataFrame, progress: SourceProgress) -> None:
        if table.head().covers(progress):
            # This replayed batch is already committed, but Spark only saves state if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, progress)

    return start_foreach_batch(
        stream, process_batch, get_checkpoint_location(table), interval, output_mode
    )


class LiveAggregate(ABC):
    """Materializes a streaming aggregation by upserting the rows changed in each micro-batch."""

    keys: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.keys)

    @abstractmethod
    def aggregate(self, stream: DataFrame, /) -> DataFrame:
        """Aggregate the stream to one row per combination of `keys`."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. The table is readable once this returns."""
        aggregated_df = self.aggregate(stream)
        self.table.create(aggregated_df.schema)
        return start_stateful_query(
            aggregated_df, self.table, self.table.upsert, interval, "update"
        )

    def read(self) -> DataFrame:
        """Read the aggregate as of the last completed micro-batch."""
        return self.table.read()
