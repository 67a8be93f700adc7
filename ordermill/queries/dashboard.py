"""Queries that publish the dashboard and refresh its reports."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.messages import ORDERS
from ordermill.plans.dashboard import Dashboard
from ordermill.plans.incremental import DailyMetrics, ProductSales
from ordermill.plans.shop import ShopPipeline
from ordermill.queries.inputs import (
    read_order_events,
    read_orders,
    read_restocks,
    read_tariffs,
    read_topics,
)
from ordermill.sources.scratch import create_scratch_dir
from ordermill.sources.stored import SourceProgress
from ordermill.sources.tables import read_table
from ordermill.streaming.replay import replay
from ordermill.streaming.services import LiveDashboard

_FIRST_BATCH = SourceProgress(ORDERS.name, 0)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes all reports from the order and restock histories and returns their control totals."""
    dashboard = Dashboard(spark, create_scratch_dir(spark, "dashboard"))
    dashboard.refresh(read_orders(spark, data_dir), read_restocks(spark, data_dir))
    return dashboard.totals()


def live_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays both topics through the live dashboard and returns the control totals from the last refresh."""
    service = LiveDashboard(spark, create_scratch_dir(spark, "live"))
    replay(read_topics(spark, data_dir), service.catch_up)
    return service.dashboard.totals()


def sales_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the end-to-end pipeline on past sales and requests, and returns profit and stock per product."""
    pipeline = ShopPipeline(
        create_scratch_dir(spark, "shop"), read_tariffs(spark, data_dir)
    )
    pipeline.run(
        read_table(spark, data_dir, "past_sales"),
        read_table(spark, data_dir, "order_requests"),
    )
    return pipeline.product_overview()


def merge_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the product sales report from the order history, merges in the order events, and returns it."""
    report = ProductSales(spark, create_scratch_dir(spark, "product-sales"))
    report.build(read_orders(spark, data_dir))
    report.merge(read_order_events(spark, data_dir), _FIRST_BATCH)
    return report.read()


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds daily metrics from the order history, backfills days affected by order events, and returns all days."""
    metrics = DailyMetrics(spark, create_scratch_dir(spark, "daily-figures"))
    metrics.build(read_orders(spark, data_dir))
    metrics.merge(read_order_events(spark, data_dir), _FIRST_BATCH)
    return metrics.read()
