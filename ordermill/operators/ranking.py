"""Top-k and ranking operators that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.skew import SLICE, slice_globally


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `position`.

    Spark applies the limit before the shuffle too, so a group receives at most `k` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], **running_sums: Column
) -> DataFrame:
    """Number all rows from 1, ascending by `order_by`, and add running sums in the same order."""
    sums = {"position": F.lit(1), **running_sums}
    return slice_globally(df, order_by).with_running(sums).drop(SLICE)
