"""Approximate aggregations using mergeable sketches, whose size doesn't grow with client or product cardinality.

Distinct client counts use theta sketches: they support intersection, are exact for small sets, and
give the same estimate regardless of row order or duplicates.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.functions.money import line_revenue
from ordermill.functions.nulls import present
from ordermill.functions.times import order_date, order_month
from ordermill.operators.ranking import with_global_row_number
from ordermill.operators.skew import salted_join
from ordermill.schemas import CLIENT_KEY
from ordermill.sources.scratch import materialize

# 2^14 entries give a standard error of 0.8%.
SKETCH_LOG_ENTRIES = 14
# A KLL sketch of this size has a normalized rank error of about 0.04%.
QUANTILE_ENTRIES = 8_000
# With this many counters, the error in a product's count is at most about 0.02% of the month's orders.
TRACKED_PRODUCTS = 10_000

_MERGE_SALT_BUCKETS = 256


def _client_sketch() -> Column:
    return F.theta_sketch_agg(F.xxhash64(*CLIENT_KEY), SKETCH_LOG_ENTRIES).alias(
        "sketch"
    )


def _merged_sketch() -> Column:
    return F.theta_union_agg("sketch", SKETCH_LOG_ENTRIES).alias("sketch")


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` plus a salt for partial aggregation.

    With low-cardinality keys, a single task would otherwise merge the sketches from every partition.
    """
    return df.withColumn(
        "branch", F.spark_partition_id() % _MERGE_SALT_BUCKETS
    ).groupBy(*keys, "branch")


def approx_active_clients(orders: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct clients per order date and over the trailing window of `days` ending on that date."""
    valid_df = orders.where(present(*CLIENT_KEY, "order_datetime")).select(
        *CLIENT_KEY, order_date().alias("day")
    )
    partial_sketches = _group_with_salt(valid_df, "day").agg(
        F.count("*").alias("orders"), _client_sketch()
    )
    daily = partial_sketches.groupBy("day").agg(
        F.sum("orders").alias("orders"), _merged_sketch()
    )
    windows = daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    is_window_end = F.col("age") == 0
    return (
        windows.groupBy(F.date_add("day", "age").alias("order_date"))
        .agg(
            F.max(F.when(is_window_end, F.col("orders"))).alias("order_count"),
            F.max(F.when(is_window_end, F.theta_sketch_estimate("sketch"))).alias(
                "daily_clients"
            ),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", SKETCH_LOG_ENTRIES)
            ).alias("trailing_clients"),
        )
        .where(present("order_count"))
    )


def approx_shared_clients(orders: DataFrame) -> DataFrame:
    """Estimate distinct clients per category and the overlap of each category pair, joining only the sketches."""
    valid_df = orders.where(present(*CLIENT_KEY, "category")).select(
        *CLIENT_KEY, "category"
    )
    partial_sketches = _group_with_salt(valid_df, "category").agg(_client_sketch())
    sketches = partial_sketches.groupBy("category").agg(_merged_sketch())
    numbered = materialize(with_global_row_number(sketches, ["category"]))
    sketches_a = numbered.toDF("category_a", "sketch_a", "partner")
    sketches_b = (
        numbered.toDF("category_b", "sketch_b", "position")
        .where(F.col("position") > 1)
        .withColumn("partner", F.explode(F.sequence(F.lit(1), F.col("position") - 1)))
    )
    return salted_join(sketches_b, sketches_a, ["partner"], salt=["position"]).select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate("sketch_a").alias("clients_a"),
        F.theta_sketch_estimate("sketch_b").alias("clients_b"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias(
            "shared_clients"
        ),
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per category and month."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    valid_df = orders.where(
        present("category", "order_datetime", "unit_price", "quantity")
    ).select(
        "category",
        order_month().alias("order_month"),
        line_revenue().cast("double").alias("value"),
    )
    monthly = (
        _group_with_salt(valid_df, "category", "order_month")
        .agg(F.kll_sketch_agg_double("value", QUANTILE_ENTRIES).alias("sketch"))
        .groupBy("category", "order_month")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_ENTRIES).alias("sketch"))
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
        for name, p in probabilities.items()
    }
    return monthly.withColumns(
        {"order_count": F.kll_sketch_get_n_double("sketch"), **quantiles}
    ).drop("sketch")


def approx_best_sellers(
    orders: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find each month's heavy hitters: all products with at least `min_share` of the orders.

    May also return products whose share is up to `tolerance` below that threshold.
    """
    cutoff = min_share - tolerance / 2
    max_candidates = math.ceil(1 / (min_share - tolerance))
    valid_df = orders.where(present("product", "order_datetime")).select(
        "product", order_month().alias("order_month")
    )
    counters = F.call_function(
        "approx_top_k_accumulate", F.col("product"), F.lit(TRACKED_PRODUCTS)
    )
    merged_counters = F.call_function(
        "approx_top_k_combine", F.col("counters"), F.lit(TRACKED_PRODUCTS)
    )
    return (
        _group_with_salt(valid_df, "order_month")
        .agg(F.count("*").alias("orders"), counters.alias("counters"))
        .groupBy("order_month")
        .agg(F.sum("orders").alias("month_orders"), merged_counters.alias("counters"))
        .withColumn(
            "leaders",
            F.call_function(
                "approx_top_k_estimate", F.col("counters"), F.lit(max_candidates)
            ),
        )
        .select(
            "order_month",
            F.inline("leaders").alias("product", "estimated_orders"),
            "month_orders",
        )
        .where(F.col("estimated_orders") >= F.col("month_orders") * cutoff)
    )
