"""Helpers for mapping an operator's results back to its input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSTHROUGH_COLUMN = "carried"


def pack_passthrough(column_names: Sequence[str]) -> Column:
    """Pack the caller's columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(_quoted_col, dict.fromkeys(column_names))).alias(
        PASSTHROUGH_COLUMN
    )


def unpack_passthrough(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the passthrough columns followed by `result_columns`, which replace any with the same name."""
    names = [
        name
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col(PASSTHROUGH_COLUMN)[name].alias(name) for name in names),
        *result_columns,
    )


def row_hash(docs: DataFrame) -> Column:
    """Hash the whole row to distinguish documents with a duplicate or null `doc_id`."""
    columns = [_quoted_col(name) for name in docs.columns]
    return F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    ).alias("row_hash")


def row_key() -> Column:
    """Combine `doc_id` and `row_hash` into a non-null composite `key`."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), "row_hash").alias(
        "key"
    )


def add_row_key(docs: DataFrame) -> DataFrame:
    """Return each row's `key` with all its original columns packed into the passthrough struct."""
    return docs.select("doc_id", row_hash(docs), pack_passthrough(docs.columns)).select(
        row_key(), PASSTHROUGH_COLUMN
    )


def id_sort_key(id_column: str, *tie_breakers: str) -> Column:
    """Build a struct that sorts by `id_column`, nulls last, and then by `tie_breakers`."""
    return F.struct(
        F.col(id_column).isNull().alias("without_id"), id_column, *tie_breakers
    )


def select_rows_by_decisions(
    docs: DataFrame, decisions: DataFrame, count_expr: Column
) -> DataFrame:
    """Return each distinct row of `docs` the number of times specified by `decisions`.

    `decisions` is keyed by `doc_id` and `row_hash`, and `count_expr` aggregates it into a count per key.
    Rows are deduplicated before the join, so neither side has a hot key.
    """
    repeat_counts = (
        decisions.groupBy(row_key())
        .agg(count_expr.alias("times"))
        .where(F.col("times") > 0)
    )
    return unpack_passthrough(
        repeat_rows(
            add_row_key(docs).dropDuplicates(["key"]).join(repeat_counts, "key"),
            "times",
        )
    )


def repeat_rows(
    df: DataFrame, count_column: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row by its positive count in `count_column`, exploding in chunks to avoid large arrays."""
    chunks = df.withColumn(
        "_from", F.explode(F.sequence(F.lit(1), count_column, F.lit(chunk_size)))
    )
    copies = chunks.withColumn(
        "_copy",
        F.explode(
            F.sequence(
                "_from", F.least(count_column, F.col("_from") + (chunk_size - 1))
            )
        ),
    )
    return copies.drop("_from", "_copy")


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference so names containing dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")
