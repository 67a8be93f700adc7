"""The sixteen dashboard reports.

Each takes facts (see `ordermill.operators.facts`), drops rows with a null in its grouping keys, and
compares strings exactly. Duplicate, late and negative orders are all included. Results are unsorted;
`REPORTS` defines each report's export order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.functions.aggregates import money_total, total
from ordermill.functions.money import ratio, round_money
from ordermill.functions.nulls import null_to_zero, present
from ordermill.functions.times import weekday_name
from ordermill.operators.facts import (
    BY_CHECKOUT,
    BY_CLIENT,
    BY_HOUR,
    BY_PRODUCT,
    RESTOCKS_BY_PRODUCT,
    Grain,
)
from ordermill.schemas import CLIENT_KEY, PRODUCT_KEY

LOW_STOCK_THRESHOLD = 100
TOP_EXPRESS_PRODUCTS = 10


def _group_by_non_null(facts: DataFrame, *keys: str) -> GroupedData:
    return facts.where(present(*keys)).groupBy(*keys)


def _date_text() -> Column:
    return F.col("order_date").cast("string").alias("date")


def _aggregate_by_day(facts: DataFrame, name: str, measure: Column) -> DataFrame:
    return (
        _group_by_non_null(facts, "order_date")
        .agg(measure.alias(name))
        .select(_date_text(), name)
    )


def _order_shares(facts: DataFrame, key: str) -> DataFrame:
    counts = _group_by_non_null(facts, key).agg(total("orders").alias("order_count"))
    total_orders = counts.select(F.sum("order_count")).scalar()
    return counts.withColumn(
        "percentage", round_money(ratio(F.col("order_count"), total_orders) * 100)
    )


def mean_order_value() -> Column:
    """Return an aggregate over facts for the mean revenue of orders with non-null revenue."""
    return ratio(F.sum("revenue"), F.sum("priced_orders"))


def total_profit() -> Column:
    """Return an aggregate over facts for exact revenue minus cost. A null cost counts as zero."""
    return total("revenue") - total("cost")


def is_low_stock(stock: Column, threshold: int = LOW_STOCK_THRESHOLD) -> Column:
    """Check whether stock is below the threshold. Null stock evaluates to false."""
    return F.coalesce(stock < threshold, F.lit(False))


def sales_by_product(facts: DataFrame) -> DataFrame:
    """Return units, revenue and the first price by arrival order, per product name across categories."""
    return _group_by_non_null(facts, "product").agg(
        total("quantity").alias("total_quantity"),
        money_total("revenue").alias("total_revenue"),
        F.min_by("unit_price", "price_seq").cast("double").alias("unit_price"),
    )


def orders_over_time(facts: DataFrame) -> DataFrame:
    """Count orders per day. Days without orders are omitted."""
    return _aggregate_by_day(facts, "order_count", total("orders"))


def orders_by_hour(facts: DataFrame) -> DataFrame:
    """Count orders per hour of the day across all dates, with a row for each of the 24 hours."""
    all_hours = facts.sparkSession.range(24, numPartitions=1).select(
        F.col("id").cast("int").alias("hour")
    )
    padded = facts.select("hour", "orders").unionByName(
        all_hours, allowMissingColumns=True
    )
    return _group_by_non_null(padded, "hour").agg(total("orders").alias("order_count"))


def sales_heatmap(facts: DataFrame) -> DataFrame:
    """Return the order count, revenue and weekday for each date and hour that has an order."""
    hourly_totals = _group_by_non_null(facts, "order_date", "hour").agg(
        total("orders").alias("order_count"), money_total("revenue").alias("revenue")
    )
    return hourly_totals.select(
        _date_text(),
        weekday_name("order_date").alias("weekday"),
        "hour",
        "order_count",
        "revenue",
    )


def revenue_by_day(facts: DataFrame) -> DataFrame:
    """Return revenue per day, excluding shipping."""
    return _aggregate_by_day(facts, "total_revenue", money_total("revenue"))


def revenue_by_product(facts: DataFrame) -> DataFrame:
    """Return revenue per product name across categories."""
    return _group_by_non_null(facts, "product").agg(
        money_total("revenue").alias("total_revenue")
    )


def avg_order_value(facts: DataFrame) -> DataFrame:
    """Return the mean order value per day, unrounded."""
    return _aggregate_by_day(facts, "avg_order_value", mean_order_value())


def client_stats(facts: DataFrame) -> DataFrame:
    """Return totals per client key. The sums cover all orders; the count covers only those with a timestamp."""
    return _group_by_non_null(facts, *CLIENT_KEY).agg(
        total("quantity").alias("total_quantity"),
        money_total("revenue").alias("total_revenue"),
        total("dated_orders").alias("order_count"),
    )


def profit_by_product_category(facts: DataFrame) -> DataFrame:
    """Return cost, revenue and profit per product within its category."""
    return _group_by_non_null(facts, *PRODUCT_KEY).agg(
        money_total("cost").alias("total_cost"),
        money_total("revenue").alias("total_revenue"),
        total_profit().cast("double").alias("profit"),
    )


def orders_by_ship_mode(facts: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per shipping speed, excluding null `ship_mode`."""
    return _order_shares(facts, "ship_mode")


def orders_by_ship_type(facts: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per delivery location type, excluding null `ship_type`."""
    return _order_shares(facts, "ship_type")


def avg_order_value_by_payment(facts: DataFrame) -> DataFrame:
    """Return the mean order value per payment method, rounded to the cent."""
    return _group_by_non_null(facts, "method_of_payment").agg(
        round_money(mean_order_value()).alias("avg_order_value")
    )


def express_order_counts(facts: DataFrame) -> DataFrame:
    """Count express orders (not units) for every product name that has at least one."""
    express_facts = facts.where(F.col("express_orders") > 0)
    return _group_by_non_null(express_facts, "product").agg(
        total("express_orders").alias("express_order_count")
    )


def most_express_orders(counts: DataFrame, k: int = TOP_EXPRESS_PRODUCTS) -> DataFrame:
    """Return the top `k` rows of `express_order_counts`, breaking ties by ascending product name."""
    return counts.orderBy(F.desc("express_order_count"), "product").limit(k)


def top_express_products(facts: DataFrame, k: int = TOP_EXPRESS_PRODUCTS) -> DataFrame:
    """Return the `k` products most often ordered with express shipping."""
    return most_express_orders(express_order_counts(facts), k)


def revenue_by_sub_category(facts: DataFrame) -> DataFrame:
    """Return revenue per category and sub-category, including orders with a null product."""
    return _group_by_non_null(facts, "category", "sub_category").agg(
        money_total("revenue").alias("total_revenue")
    )


def warehouse_overview(
    facts: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Compute the columns of both warehouse reports from restock facts.

    Price and stock are each the last non-null value to arrive, so they may come from different rows.
    """
    return RESTOCKS_BY_PRODUCT.summarize(facts.where(present(*PRODUCT_KEY))).select(
        *PRODUCT_KEY,
        null_to_zero("stock_levels").alias("total_added"),
        F.col("production_price").cast("double").alias("production_price"),
        F.col("new_warehouse_quantity").alias("current_stock"),
        is_low_stock(F.col("new_warehouse_quantity"), threshold).alias("low_stock"),
    )


def warehouse_summary(facts: DataFrame) -> DataFrame:
    """Summarize restocks per product. `total_added` sums the stock levels after restocking, not the lot sizes."""
    last_price = F.col("production_price").alias("last_production_price")
    return warehouse_overview(facts).select(*PRODUCT_KEY, "total_added", last_price)


def warehouse_stock(
    facts: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return each product's stock as of its last restock, flagged if low. Later orders are not subtracted."""
    return warehouse_overview(facts, threshold).drop("total_added")


@dataclass(frozen=True)
class Report:
    """A dashboard report: its builder function, input grain, key columns and primary metric."""

    build: Callable[[DataFrame], DataFrame]
    grain: Grain
    keys: Sequence[str]
    figure: str
    largest_first: bool = False

    @property
    def name(self) -> str:
        return self.build.__name__

    def export_order(self) -> list[Column]:
        """Return the export sort order: ascending keys, preceded by descending count for frequency tables."""
        key_order = [F.asc(key) for key in self.keys]
        return [F.desc(self.figure), *key_order] if self.largest_first else key_order


REPORTS = (
    Report(sales_by_product, BY_PRODUCT, ["product"], "total_revenue"),
    Report(orders_over_time, BY_HOUR, ["date"], "order_count"),
    Report(orders_by_hour, BY_HOUR, ["hour"], "order_count"),
    Report(sales_heatmap, BY_HOUR, ["date", "hour"], "revenue"),
    Report(revenue_by_day, BY_HOUR, ["date"], "total_revenue"),
    Report(revenue_by_product, BY_PRODUCT, ["product"], "total_revenue"),
    Report(avg_order_value, BY_HOUR, ["date"], "avg_order_value"),
    Report(client_stats, BY_CLIENT, CLIENT_KEY, "total_revenue"),
    Report(profit_by_product_category, BY_PRODUCT, PRODUCT_KEY, "profit"),
    Report(
        orders_by_ship_mode,
        BY_CHECKOUT,
        ["ship_mode"],
        "order_count",
        largest_first=True,
    ),
    Report(
        orders_by_ship_type,
        BY_CHECKOUT,
        ["ship_type"],
        "order_count",
        largest_first=True,
    ),
    Report(
        avg_order_value_by_payment,
        BY_CHECKOUT,
        ["method_of_payment"],
        "avg_order_value",
    ),
    Report(
        top_express_products,
        BY_PRODUCT,
        ["product"],
        "express_order_count",
        largest_first=True,
    ),
    Report(
        revenue_by_sub_category,
        BY_PRODUCT,
        ["category", "sub_category"],
        "total_revenue",
    ),
    Report(warehouse_summary, RESTOCKS_BY_PRODUCT, PRODUCT_KEY, "total_added"),
    Report(warehouse_stock, RESTOCKS_BY_PRODUCT, PRODUCT_KEY, "current_stock"),
)
