"""Replay stored tables through a streaming job, for backfills or for testing on historical data."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.skew import quantile_boundaries, with_range_number
from ordermill.session import run_concurrently
from ordermill.sources.folders import HadoopPath
from ordermill.sources.scratch import create_scratch_dir

DEFAULT_NUM_BATCHES = 3

_BATCH_COLUMN = "instalment"


def split_into_batches(rows: DataFrame, count: int) -> list[DataFrame]:
    """Split a table into at most `count` consecutive `seq` ranges of roughly equal size."""
    batches = []
    for boundary in quantile_boundaries(rows, "seq", count):
        is_below_boundary = F.col("seq") < F.lit(Decimal(int(boundary)))
        batches.append(rows.where(is_below_boundary))
        rows = rows.where(~is_below_boundary)
    return [*batches, rows]


class ReplaySource:
    """A file stream source that replays a table one batch at a time."""

    def __init__(
        self, rows: DataFrame, count: int = DEFAULT_NUM_BATCHES, order: str = "seq"
    ):
        spark = rows.sparkSession
        scratch_dir = HadoopPath(spark, create_scratch_dir(spark, "feed"))
        self._waiting = scratch_dir / "waiting"
        self._inbox = scratch_dir / "inbox"
        self._delivered = 0
        batched_df = with_range_number(
            rows, order, quantile_boundaries(rows, order, count), _BATCH_COLUMN
        )
        batched_df.write.partitionBy(_BATCH_COLUMN).parquet(self._waiting.path)
        self._inbox.make()
        self.stream = spark.readStream.schema(rows.schema).parquet(
            self._inbox.path, recursiveFileLookup=True
        )

    def deliver_next(self) -> None:
        """Atomically move the next batch into the stream's input directory."""
        batch_dir = self._waiting / f"{_BATCH_COLUMN}={self._delivered}"
        if batch_dir.exists():
            batch_dir.move_to(self._inbox / f"delivery-{self._delivered}")
        self._delivered += 1


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., object],
    count: int = DEFAULT_NUM_BATCHES,
    order: str = "seq",
) -> None:
    """Replay the tables in `count` batches, calling `job` with one stream per table after each batch.

    The job, or the query it returns, must terminate once it has processed all available data. As with a
    scheduled job, every run after the first resumes from its checkpoint.
    """
    sources = run_concurrently(
        tables[0].sparkSession,
        [partial(ReplaySource, rows, count, order) for rows in tables],
    )
    for _ in range(count):
        for source in sources:
            source.deliver_next()
        result = job(*(source.stream for source in sources))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
