"""Time-based train/test splitting of orders, so that models are evaluated on unseen dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import order_date


def with_order_age(orders: DataFrame) -> DataFrame:
    """Add `age`, the days from an order's date to the latest order date. The most recent orders form the holdout."""
    latest_day = orders.agg(F.max(F.unix_date(order_date()))).first()[0]
    return orders.withColumn(
        "age", F.lit(latest_day).cast("int") - F.unix_date(order_date())
    )
