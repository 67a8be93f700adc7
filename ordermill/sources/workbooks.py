"""Read sales lines from `.xlsx` workbooks, decoding the files in parallel on executors."""

import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.schemas import INTEGER, SALES_LINE, TEXT, struct_of
from ordermill.sources import xlsx
from ordermill.sources.tables import NOT_READ_REASON, read_files

# The headers of the sales columns, in the order of `SALES_LINE`.
SALES_HEADERS = (
    "Ship Mode",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
    "Quantity",
)

_DECODED_SCHEMA = StructType(
    [*struct_of(path=TEXT, reason=TEXT, sheet_row=INTEGER), *SALES_LINE]
)
_DECODED_ARROW_SCHEMA = to_arrow_schema(_DECODED_SCHEMA)
_ROWS_PER_BATCH = 10_000

# Pickle the decoding modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _MissingColumnsError(Exception):
    pass


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `path` and `content` of every workbook under `folder`."""
    return read_files(spark, folder, "xlsx")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode workbooks into one row per sales line, plus one row with a `reason` per skipped file.

    Persist the result before calling both `get_sales_lines` and `get_skipped_workbooks` on it.
    """
    return files.select("path", "content").mapInArrow(
        _decode_partition, _DECODED_SCHEMA
    )


def get_sales_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the sales lines, each with its `path` and `sheet_row`."""
    return decoded_df.where(F.col("reason").isNull()).drop("reason")


def get_skipped_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the `path` and `reason` of files that were ignored, unreadable or missing a sales column."""
    return decoded_df.where(F.col("reason").isNotNull()).select("path", "reason")


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in zip(*batch.columns, strict=True))
    rows = (
        row
        for path, content in files
        for row in _decode_file(path.as_py(), content.as_py())
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk, strict=True)],
            schema=_DECODED_ARROW_SCHEMA,
        )


def _decode_file(path: str, content: bytes | None) -> list[tuple]:
    """Return all of a file's sales lines, or a single row with the reason it was skipped.

    Decoding is all-or-nothing because corruption may only be detected near the end of the file.
    """
    try:
        if content is not None:
            return [(path, None, *line) for line in _read_sales_lines(content)]
        reason = NOT_READ_REASON
    except _MissingColumnsError as error:
        reason = f"missing columns: {error}"
    except xlsx.CORRUPT_FILE_ERRORS as error:
        reason = f"unreadable: {error}"
    return [(path, reason, None, *[None] * len(SALES_HEADERS))]


def _read_sales_lines(content: bytes) -> Iterator[tuple]:
    rows = xlsx.iter_first_sheet_rows(content)
    row_number, cells = next(rows, (0, {}))
    column_by_header = (
        {header: column for column, header in reversed(cells.items())}
        if row_number == 1
        else {}
    )
    if missing_headers := [
        header for header in SALES_HEADERS if header not in column_by_header
    ]:
        raise _MissingColumnsError(", ".join(missing_headers))
    columns = [column_by_header[header] for header in SALES_HEADERS]
    for row_number, cells in rows:
        *text_cells, sales, quantity = (cells.get(column) for column in columns)
        line = (*map(_as_text, text_cells), _as_amount(sales), _as_quantity(quantity))
        if any(value is not None for value in line):
            yield row_number, *line


def _as_text(cell: xlsx.Cell) -> str | None:
    return None if cell is None or cell == "" else str(cell)


def _as_amount(cell: xlsx.Cell) -> float | None:
    return (
        float(cell)
        if isinstance(cell, int | float) and abs(cell) <= sys.float_info.max
        else None
    )


def _as_quantity(cell: xlsx.Cell) -> int | None:
    return (
        int(cell)
        if isinstance(cell, int | float) and abs(cell) < 2**63 and cell == int(cell)
        else None
    )
