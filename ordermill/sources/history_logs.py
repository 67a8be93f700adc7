"""Formatting and parsing of CSV history logs, tracking each record's position in its file.

Spark's CSV reader doesn't number records, and their position is the only source of arrival order.
Each file is therefore split into records with a regex before being parsed with `from_csv`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.json_values import evaluate_once
from ordermill.functions.text import parse_as
from ordermill.functions.times import format_timestamp
from ordermill.schemas import TEXT, TIME, struct_of
from ordermill.sources.csv_files import CSV_DIALECT
from ordermill.sources.tables import NOT_READ_REASON, read_files

# A field may start with a quoted part, the only place where a line break doesn't end the record.
_QUOTED_PART_PATTERN = r'"(?:[^"]++|"")*+"?'
_UNQUOTED_PART_PATTERN = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PART_PATTERN})?+{_UNQUOTED_PART_PATTERN}"
_LINE_END_PATTERN = r"\r?(?:\n|\z)"
_RECORD_PATTERN = f"(?!{_LINE_END_PATTERN}){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_HEADER_PREFIX_PATTERN = r"\A(?:\x{FEFF}|(?:\r?\n)*+)"

_PART_FILE_PATTERN = r"part-(\d+)-[^/]*-c(\d+)\.csv\z"
_RECORDS_PER_CHUNK = 1024


def to_log_format(history: DataFrame) -> DataFrame:
    """Format history rows for CSV: sort by arrival order, drop `seq` and format timestamps to second precision."""
    time_cols = {
        field.name: format_timestamp(F.col(field.name))
        for field in history.schema
        if field.dataType == TIME
    }
    return history.orderBy("seq").drop("seq").withColumns(time_cols)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `path` and text `content` of every CSV file under a directory."""
    return read_files(spark, folder, "csv").withColumn(
        "content", F.col("content").cast("string")
    )


def _has_header(schema: StructType) -> Column:
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in schema.names)
    return F.col("content").rlike(
        _HEADER_PREFIX_PATTERN + header_pattern + _LINE_END_PATTERN
    )


def split_log_records(
    files: DataFrame, schema: StructType, is_complete: bool = True
) -> DataFrame:
    """Return each file's `path`, its `records` after the header, and a `reason` if it isn't a valid log for `schema`.

    If `is_complete` is false, files may still be growing, so an unterminated header or record is ignored.
    """
    content = F.col("content")
    lines = F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)
    if not is_complete:
        # The sentinel either extends a partial record or starts a new one, so the last match is always incomplete.
        lines = F.regexp_extract_all(
            F.concat(content, F.lit("?")), F.lit(_RECORD_PATTERN), 0
        )
        lines = evaluate_once(
            lines, lambda all_lines: F.slice(all_lines, 1, F.size(all_lines) - 1)
        )
    reason = (
        F.when(content.isNull(), NOT_READ_REASON)
        .when(F.size("lines") == 0, "empty" if is_complete else "no header yet")
        .when(~_has_header(schema), "unexpected header")
    )
    records = F.when(
        F.col("reason").isNull(), F.slice("lines", 2, F.size("lines"))
    ).alias("records")
    # `explode` forces a single evaluation. With a plain column, every filter on it would repeat the split.
    split_df = files.withColumn("lines", F.explode(F.array(lines)))
    return split_df.withColumn("reason", reason).select("path", records, "reason")


def record_checksum(record: Column, position: Column) -> Column:
    return F.xxhash64(position.cast("long"), record)


def prefix_checksum(records: Column, count: Column) -> Column:
    """Return the XOR of `record_checksum` over the first `count` records."""
    checksums = F.transform(
        F.slice(records, 1, count.cast("int")),
        lambda record, i: record_checksum(record, i + 1),
    )
    return F.aggregate(
        checksums, F.lit(0).cast("long"), lambda acc, checksum: acc.bitwiseXOR(checksum)
    )


def parse_log_records(
    logs: DataFrame, schema: StructType, offset: Column, *extra_cols: str
) -> DataFrame:
    """Parse records after position `offset` into typed rows with `path`, `position`, `checksum` and `extra_cols`."""
    tail = F.slice("records", (offset + 1).cast("int"), F.size("records"))
    records = logs.select(
        "path",
        *extra_cols,
        offset.alias("after"),
        F.posexplode(tail).alias("position", "record"),
    )
    position = (F.col("after") + F.col("position") + 1).cast("long")
    string_schema = struct_of(**dict.fromkeys(schema.names, TEXT)).simpleString()
    # File sizes are heavily skewed, so rebalance the records before the expensive parsing step.
    raw_df = (
        records.withColumn("stretch", F.floor(F.col("position") / _RECORDS_PER_CHUNK))
        .hint("rebalance", "path", "stretch")
        .withColumn("raw", F.from_csv("record", string_schema, CSV_DIALECT))
    )
    typed_cols = [
        parse_as(F.col("raw")[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    checksum = record_checksum(F.col("record"), position).alias("checksum")
    return raw_df.select(
        "path", position.alias("position"), *typed_cols, checksum, *extra_cols
    )


def parse_log_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each record into a typed row with its `path` and `position`. Malformed values become null."""
    return parse_log_records(split_log_records(files, schema), schema, F.lit(0)).drop(
        "checksum"
    )


def export_order(path: Column) -> Column:
    """Build a sort key that orders paths lexicographically, but part files numerically by task and file number."""
    stem = F.regexp_replace(path, _PART_FILE_PATTERN, "part-")
    task_number, file_number = (
        F.regexp_extract(path, _PART_FILE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return F.struct(
        stem.alias("stem"),
        task_number.alias("task"),
        file_number.alias("file"),
        path.alias("path"),
    )
