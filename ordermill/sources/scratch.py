"""Scratch storage for intermediate results, in the shared directory set by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import run_concurrently
from ordermill.sources.folders import HadoopPath, OwnedDirectory

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application or `scratch_scope` exits."""
    return _create_owned_dir(spark, prefix).path


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Compute `rows` once by writing them to a scratch directory and reading them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, a
    Parquet table supports column pruning and gives the optimizer accurate size statistics.
    `options` are passed to the Parquet writer.
    """
    return _through(_create_owned_dir(rows.sparkSession, "table"), rows, options)


@contextmanager
def materialized(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for the duration of the block and delete its files on exit."""
    folder = _create_owned_dir(rows.sparkSession, "table")
    try:
        yield _through(folder, rows, options)
    finally:
        folder.remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so they don't accumulate in long-running services."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def _through(
    folder: OwnedDirectory, rows: DataFrame, options: Mapping[str, str] | None
) -> DataFrame:
    folder.writer(rows).options(**(options or {})).save(format="parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _create_owned_dir(spark: SparkSession, prefix: str) -> OwnedDirectory:
    folder = HadoopPath(spark, _get_scratch_root(spark)).new_child(prefix)
    if exit_stack := _scope.get():
        exit_stack.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()
