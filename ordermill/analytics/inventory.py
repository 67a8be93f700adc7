"""Inventory analytics: days of cover, dead stock and restock policy backtests."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import money_total, total
from ordermill.functions.money import ratio
from ordermill.functions.nulls import null_to_zero, present
from ordermill.functions.times import latest_order_date, order_date
from ordermill.operators.catalog import Tariffs
from ordermill.operators.depletion import deplete_stock
from ordermill.operators.ledger import (
    SHOP_POLICY,
    RestockPolicy,
    admit_requests,
    validate_requests,
    with_units_sold,
)
from ordermill.schemas import PRODUCT_KEY

TRIAL_POLICIES = (
    SHOP_POLICY,
    RestockPolicy(10, 100),
    RestockPolicy(2, 10),
    RestockPolicy(1, 2),
)
# Z-score for a 99% chance of no stockout during the lead time, assuming normally distributed demand.
SAFETY_STOCK_Z_SCORE = 2.33


def _filter_valid_sales(orders: DataFrame) -> DataFrame:
    return orders.where(
        present(*PRODUCT_KEY, "order_datetime") & (F.col("quantity") > 0)
    )


def _filter_recent_sales(orders: DataFrame, days: int) -> DataFrame:
    return _filter_valid_sales(orders).where(
        order_date() > F.date_sub(latest_order_date(orders), days)
    )


def stock_days_of_cover(
    catalog: DataFrame,
    orders: DataFrame,
    days: int = 28,
    policy: RestockPolicy = SHOP_POLICY,
) -> DataFrame:
    """Estimate each product's days of cover and days until reorder from demand over the last `days` days."""
    demand = (
        _filter_recent_sales(orders, days)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("quantity").alias("units"))
    )
    stock = F.col("warehouse_quantity")
    surplus = stock - policy.reorder_point()

    def to_days_of_cover(units: Column) -> Column:
        return ratio(units.cast("double") * days, F.col("units"))

    return catalog.join(demand, PRODUCT_KEY, "left").select(
        *PRODUCT_KEY,
        stock,
        null_to_zero("units").alias("recent_units"),
        to_days_of_cover(stock).alias("days_of_cover"),
        to_days_of_cover(F.when(surplus < 0, 0).otherwise(surplus)).alias(
            "days_to_reorder"
        ),
    )


def suggested_reorder_points(
    catalog: DataFrame,
    orders: DataFrame,
    days: int = 91,
    lead_days: int = 7,
    policy: RestockPolicy = SHOP_POLICY,
) -> DataFrame:
    """Suggest a demand-based reorder point per product, with the capital it would free compared to `policy`.

    The reorder point is mean lead-time demand plus safety stock, based on daily demand variability over
    the last `days` days, including days with no sales. It is at least `max_order_quantity`.
    """
    daily = (
        _filter_recent_sales(orders, days)
        .groupBy(*PRODUCT_KEY, order_date())
        .agg(F.sum("quantity").alias("units"))
    )
    demand = daily.groupBy(*PRODUCT_KEY).agg(
        F.sum("units").alias("units"), F.sum(F.pow("units", 2)).alias("squares")
    )
    mean = null_to_zero("units") / days
    stddev = (
        F.sqrt(F.greatest(days * F.col("squares") - F.pow("units", 2), F.lit(0))) / days
    )
    required_stock = F.ceil(
        mean * lead_days + stddev * (SAFETY_STOCK_Z_SCORE * math.sqrt(lead_days))
    )
    suggested_point = F.greatest(required_stock, "max_order_quantity")
    products = catalog.where(present("max_order_quantity")).join(
        demand, PRODUCT_KEY, "left"
    )
    return products.select(
        *PRODUCT_KEY,
        mean.alias("daily_units"),
        stddev.alias("daily_deviation"),
        policy.reorder_point().alias("reorder_point"),
        suggested_point.alias("suggested_point"),
        ((policy.reorder_point() - suggested_point) * F.col("production_price"))
        .cast("double")
        .alias("freed_capital"),
    )


def dead_stock(catalog: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Return in-stock products with no sales in the last `days` days, with their inventory value at cost."""
    last_sales = (
        _filter_valid_sales(orders)
        .groupBy(*PRODUCT_KEY)
        .agg(F.max(order_date()).alias("last_sale_date"))
    )
    stock = F.col("warehouse_quantity")
    idle_days = F.col("idle_days")
    stock_value = (
        (stock * F.col("production_price")).cast("double").alias("stock_value")
    )
    return (
        catalog.where(stock > 0)
        .join(last_sales, PRODUCT_KEY, "left")
        .withColumn(
            "idle_days", F.datediff(latest_order_date(orders), "last_sale_date")
        )
        .where(idle_days.isNull() | (idle_days >= days))
        .select(*PRODUCT_KEY, stock, "last_sale_date", idle_days, stock_value)
    )


def inventory_roll_forward(
    requests: DataFrame,
    catalog: DataFrame,
    tariffs: Tariffs,
    policy: RestockPolicy = SHOP_POLICY,
) -> DataFrame:
    """Compute opening, sold, restocked and closing units per sub-category, with restock cost and closing value."""
    products = with_units_sold(catalog, admit_requests(requests, catalog, tariffs))
    sold_units = F.col("sold_units")
    unit_cost = F.col("production_price")
    restocked_units = policy.units_added(sold_units)
    closing_units = policy.stock_after(sold_units)
    return products.groupBy("category", "sub_category").agg(
        total("warehouse_quantity").alias("opening_units"),
        total(sold_units).alias("sold_units"),
        total(restocked_units).alias("restocked_units"),
        total(closing_units).alias("closing_units"),
        money_total(restocked_units * unit_cost).alias("restock_cost"),
        money_total(closing_units * unit_cost).alias("closing_value"),
    )


def reorder_policy_backtest(
    requests: DataFrame,
    catalog: DataFrame,
    tariffs: Tariffs,
    policies: Sequence[RestockPolicy] = TRIAL_POLICIES,
) -> DataFrame:
    """Compute restocks and closing stock per category under each policy.

    Request acceptance doesn't depend on the policy, so all policies are evaluated in a single pass.
    """
    sold_units = F.col("sold_units")
    policy_results = [
        F.struct(
            F.lit(policy.reorder_factor).alias("reorder_factor"),
            F.lit(policy.lot_factor).alias("lot_factor"),
            policy.lots_needed(sold_units).alias("lots"),
            policy.units_added(sold_units).alias("added"),
            policy.stock_after(sold_units).alias("closing"),
        )
        for policy in policies
    ]
    return (
        with_units_sold(catalog, admit_requests(requests, catalog, tariffs))
        .select("category", "production_price", F.inline(F.array(*policy_results)))
        .groupBy("reorder_factor", "lot_factor", "category")
        .agg(
            total("lots").alias("restock_count"),
            total("added").alias("restocked_units"),
            total("closing").alias("closing_units"),
            money_total(F.col("closing") * F.col("production_price")).alias(
                "closing_value"
            ),
        )
    )


def fulfil_without_restock(
    requests: DataFrame, catalog: DataFrame, tariffs: Tariffs
) -> DataFrame:
    """Simulate fulfilment from current stock with no restocking, and compute the lost revenue per product."""
    valid_requests = validate_requests(requests, catalog, tariffs).where(
        F.col("reason").isNull()
    )
    products = deplete_stock(valid_requests).join(catalog, PRODUCT_KEY)
    return products.select(
        *PRODUCT_KEY,
        "accepted_orders",
        (F.col("orders") - F.col("accepted_orders")).alias("refused_orders"),
        "first_refused_seq",
        (F.col("warehouse_quantity") - F.col("accepted_units")).alias("closing_stock"),
        ((F.col("units") - F.col("accepted_units")) * F.col("price"))
        .cast("double")
        .alias("lost_revenue"),
    )
