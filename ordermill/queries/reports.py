"""Standalone queries for each of the sixteen dashboard reports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import reports
from ordermill.operators.facts import order_facts, restock_facts
from ordermill.queries.inputs import read_orders, read_restocks


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns units, revenue and the first observed price per product name."""
    return reports.sales_by_product(order_facts(read_orders(spark, data_dir)))


def orders_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the order count per day."""
    return reports.orders_over_time(order_facts(read_orders(spark, data_dir)))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the order count for each of the 24 hours of the day."""
    return reports.orders_by_hour(order_facts(read_orders(spark, data_dir)))


def sales_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the order count and revenue per date and hour."""
    return reports.sales_heatmap(order_facts(read_orders(spark, data_dir)))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns revenue per day."""
    return reports.revenue_by_day(order_facts(read_orders(spark, data_dir)))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns revenue per product name."""
    return reports.revenue_by_product(order_facts(read_orders(spark, data_dir)))


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the average order value per day."""
    return reports.avg_order_value(order_facts(read_orders(spark, data_dir)))


def client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns units, revenue and order count per client."""
    return reports.client_stats(order_facts(read_orders(spark, data_dir)))


def profit_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns cost, revenue and profit per product within its category."""
    return reports.profit_by_product_category(order_facts(read_orders(spark, data_dir)))


def orders_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the order count and share per ship mode (shipping speed)."""
    return reports.orders_by_ship_mode(order_facts(read_orders(spark, data_dir)))


def orders_by_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the order count and share per ship type (delivery location)."""
    return reports.orders_by_ship_type(order_facts(read_orders(spark, data_dir)))


def avg_order_value_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the average order value per payment method."""
    return reports.avg_order_value_by_payment(order_facts(read_orders(spark, data_dir)))


def top_express_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the ten products with the most same-day orders."""
    return reports.top_express_products(order_facts(read_orders(spark, data_dir)))


def revenue_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns revenue per sub-category."""
    return reports.revenue_by_sub_category(order_facts(read_orders(spark, data_dir)))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns restock totals and the latest production price per product."""
    return reports.warehouse_summary(restock_facts(read_restocks(spark, data_dir)))


def warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns each product's stock level as of its latest restock, with a low-stock flag."""
    return reports.warehouse_stock(restock_facts(read_restocks(spark, data_dir)))
