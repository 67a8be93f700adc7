"""Readers for input tables and directories of input files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.session import create_literal_df
from ordermill.sources.folders import HadoopPath

NOT_READ_REASON = "not read: hidden name or other extension"

# Paths that Spark's file listing treats as hidden and skips.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:\A|/)(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(?:/|\Z)"
)
# Tables whose rows take far longer to decode than to shuffle.
_COSTLY_TO_DECODE = {
    "order_messages",
    "restock_messages",
    "sales_workbooks",
    "order_log_files",
    "restock_log_files",
}
_MIN_BYTES_PER_TASK = 64 * 1024
_SCAN_BYTES_PER_TASK = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(schemas.TABLES[name]).parquet(path)
    return (
        _repartition_if_small(df, HadoopPath(spark, path))
        if name in _COSTLY_TO_DECODE
        else df
    )


def _repartition_if_small(df: DataFrame, location: HadoopPath) -> DataFrame:
    """Repartition a table if its scan would produce too few tasks to use the available cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = location.size()
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes >= num_cores * _SCAN_BYTES_PER_TASK
        or len(df.inputFiles()) >= num_partitions
    ):
        return df
    return df.repartition(num_partitions, df.columns[0])


def read_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read `folder` recursively, returning one row per file with its relative `path` and `content`.

    The content is null for skipped files (see `NOT_READ_REASON`): those that don't match the extension
    (case-insensitive), and those that Spark hides because a path component starts with `_` or `.`.
    Only Spark's `_SUCCESS` markers are omitted from the result.
    """
    location = HadoopPath(spark, folder)
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*.{extension_glob}", recursiveFileLookup=True
    )
    relative_path = F.substr("path", F.lit(len(location.uri()) + 2))

    def is_input_file(path: str) -> bool:
        return path.lower().endswith(
            f".{extension}"
        ) and not _HIDDEN_PATH_PATTERN.search(path)

    empty_or_skipped_files = (
        (path, b"" if is_input_file(path) else None)
        for path, size in location.files()
        if not (size and is_input_file(path)) and path.rpartition("/")[2] != "_SUCCESS"
    )
    loaded_files = files.where(F.col("length") > 0).select(
        relative_path.alias("path"), "content"
    )
    return loaded_files.union(
        create_literal_df(spark, empty_or_skipped_files, schemas.FILE_SCHEMA)
    )
