"""Null handling and multi-column predicates."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def present(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in names)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Strings such as `NA` and `null` are left unchanged."""
    return F.when(text != "", text)


def columns_or_nulls(df: DataFrame, optional_schema: StructType) -> list[Column]:
    """Return the columns of `optional_schema`, with typed nulls for those missing from `df`."""
    return [
        (
            F.col(field.name)
            if field.name in df.columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in optional_schema
    ]
