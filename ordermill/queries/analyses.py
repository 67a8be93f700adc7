"""Analyses of revenue, products, clients, baskets and stock."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import (
    baskets,
    clients,
    inventory,
    products,
    returns,
    revenue,
    sketches,
    turnover,
)
from ordermill.queries.inputs import (
    read_catalog,
    read_fulfilment_inputs,
    read_order_events,
    read_orders,
    read_tariffs,
    read_topics,
)
from ordermill.sources.tables import read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolls up orders, revenue, profit and margin at every level of the product hierarchy."""
    return revenue.revenue_rollup(read_orders(spark, data_dir))


def weekly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns weekly revenue, share and growth per category."""
    return revenue.weekly_category_trend(read_orders(spark, data_dir))


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns daily revenue per category with its seven-day moving average and running total."""
    return revenue.revenue_moving_average(read_orders(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares each category's daily revenue with its day-of-week baseline."""
    return revenue.daily_revenue_anomalies(read_orders(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decomposes each category's monthly sales change into volume, price, and gained and lost products."""
    return revenue.revenue_bridge(read_orders(spark, data_dir))


def return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches each return to its original purchase and flags discrepancies."""
    return returns.return_matches(read_orders(spark, data_dir))


def checkout_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates orders, clients and order value for every combination of payment and shipping options."""
    return revenue.checkout_mix(read_orders(spark, data_dir))


def shipping_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares shipping revenue on the order topic with the tariffs."""
    events_df = read_order_events(spark, data_dir, "ship_mode_price", "ship_type_price")
    return revenue.shipping_revenue(events_df, read_tariffs(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the ten products with the largest increase in units sold for each week."""
    return products.trending_products(read_orders(spark, data_dir))


def top_products_per_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the five most profitable products in each sub-category."""
    return products.top_products_per_sub_category(read_orders(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifies every product as A, B or C by cumulative revenue."""
    return products.product_abc_classes(read_orders(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each product's price periods with the sales in each period."""
    return products.product_price_history(read_orders(spark, data_dir))


def next_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks products by their centrality in the graph of consecutive purchases."""
    return products.next_purchase_rank(read_orders(spark, data_dir))


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns recency, frequency and monetary (RFM) scores per client."""
    return clients.client_rfm_scores(read_orders(spark, data_dir))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns retained clients and their spend per monthly cohort."""
    return clients.client_cohort_retention(read_orders(spark, data_dir))


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolves client identities by grouping requests that share an email or phone number."""
    return clients.client_identity_groups(read_table(spark, data_dir, "order_requests"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns product pairs that co-occur in baskets, with their lift."""
    return baskets.products_bought_together(read_orders(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns all frequent itemsets of products ordered together."""
    return baskets.frequent_baskets(read_orders(spark, data_dir))


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns days of stock cover per product, based on recent demand."""
    return inventory.stock_days_of_cover(
        read_catalog(spark, data_dir), read_orders(spark, data_dir)
    )


def suggested_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each product's reorder point based on recent demand, alongside the shop's fixed reorder point."""
    return inventory.suggested_reorder_points(
        read_catalog(spark, data_dir), read_orders(spark, data_dir)
    )


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns in-stock products with no sales in 90 days."""
    return inventory.dead_stock(
        read_catalog(spark, data_dir), read_orders(spark, data_dir)
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each product's average stock over time, turnover ratio and time spent at low stock."""
    return turnover.inventory_turnover(*read_topics(spark, data_dir))


def inventory_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolls inventory forward from opening to closing stock per sub-category."""
    return inventory.inventory_roll_forward(*read_fulfilment_inputs(spark, data_dir))


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtests the shop's restock policy against three lower-inventory alternatives."""
    return inventory.reorder_policy_backtest(*read_fulfilment_inputs(spark, data_dir))


def fulfil_without_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulates fulfilment from current stock with no restocking."""
    return inventory.fulfil_without_restock(*read_fulfilment_inputs(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates distinct clients per day and per trailing 28-day window."""
    return sketches.approx_active_clients(read_orders(spark, data_dir))


def approx_shared_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates the client overlap between each pair of categories."""
    return sketches.approx_shared_clients(read_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates the median and upper quantiles of order value per category and month."""
    return sketches.approx_order_value_quantiles(read_orders(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each month's most frequently ordered products, with estimated order counts."""
    return sketches.approx_best_sellers(read_orders(spark, data_dir))
