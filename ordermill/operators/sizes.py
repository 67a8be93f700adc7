"""Size checks that let small inputs skip the extra passes needed for large ones.

They use the optimizer's estimate, which is based on file sizes and assumes no reduction from filters
or aggregations. They trigger no Spark job and affect only the execution plan, never the results.
"""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate in bytes that Spark uses to plan a join with `df`."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`, so that a join needs no shuffle."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
