"""Aggregates whose results don't depend on how the rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.nulls import null_to_zero


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def money_total(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, then cast the result to double."""
    return total(amount).cast("double")


def precise_mean(value: Column) -> Column:
    """Average doubles without the floating-point error that a plain `avg` accumulates over millions of rows.

    Each value is split into a multiple of 1/1024, which sums exactly, and a remainder small enough
    that its rounding error is negligible.
    """
    quantized = F.rint(value * 1024) / 1024
    return F.avg(quantized) + F.avg(value - quantized)


def seq_if_not_null(col_name: str) -> Column:
    """Return the row's `seq` if the column is non-null, otherwise null."""
    return F.when(F.col(col_name).isNotNull(), F.col("seq"))


def first_by_seq(col_name: str, seq_col: str) -> list[Column]:
    """Return the value at the smallest non-null `seq_col`, plus that sequence number so results are mergeable."""
    return [F.min_by(col_name, seq_col).alias(col_name), F.min(seq_col).alias(seq_col)]


def last_by_seq(col_name: str, seq_col: str) -> list[Column]:
    """Return the value at the largest non-null `seq_col`, plus that sequence number so results are mergeable."""
    return [F.max_by(col_name, seq_col).alias(col_name), F.max(seq_col).alias(seq_col)]
