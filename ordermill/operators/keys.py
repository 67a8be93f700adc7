"""Surrogate keys for wide composite keys, so that shuffles move one number per row instead of several strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact_key(distinct_keys: DataFrame, columns: Sequence[str]) -> Column:
    """Return a non-null expression over `columns` that uniquely identifies each row of `distinct_keys`.

    The input must be deduplicated. Uses a hash of the columns if it has no collisions, otherwise a struct of them.
    """
    key_hash = _digest(columns)
    is_unique = distinct_keys.groupBy(key_hash).count().where("count > 1").isEmpty()
    return key_hash if is_unique else F.struct(*columns)


def _digest(columns: Sequence[str]) -> Column:
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )
