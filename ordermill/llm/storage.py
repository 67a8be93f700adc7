"""Materialize intermediate tables for jobs in which each step moves roughly the whole corpus.

Tables are written to the shared checkpoint directory, so they survive executor loss. A step's
shuffle files are cleaned up as soon as its table is written, because they are no longer needed.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.folders import HadoopPath, OwnedDirectory
from ordermill.sources.scratch import materialize, materialized

# Writer options for multi-megabyte rows that are already compressed.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 << 20),
}

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: they are buffered several times off-heap and again in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def store(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize `df` and return a DataFrame that reads the stored result."""
    with _override_spark_conf(df.sparkSession):
        return materialize(df, options)


@contextmanager
def store_briefly(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize `df` like `store`, but delete the table when the context exits."""
    with ExitStack() as stack:
        with _override_spark_conf(df.sparkSession):
            materialized_df = stack.enter_context(materialized(df, options))
        yield materialized_df


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[OwnedDirectory]:
    """Yield a staging directory and publish it to `path` only on success. `path` must not already exist."""
    target = HadoopPath(spark, path)
    if target.exists():
        raise FileExistsError(path)
    with HadoopPath(spark, target.uri().rpartition("/")[0]).staging() as staging_dir:
        yield staging_dir
        staging_dir.publish_as(target)


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_STEP_SPARK_CONF`.

    Each step restores only the settings it changed, so overlapping steps leave the session unchanged.
    """
    original_conf = {
        key: old_value
        for key, new_value in _STEP_SPARK_CONF.items()
        if (old_value := spark.conf.get(key)) != new_value
    }
    for key in original_conf:
        spark.conf.set(key, _STEP_SPARK_CONF[key])
    try:
        yield
    finally:
        for key, old_value in original_conf.items():
            spark.conf.set(key, old_value)
