"""Data quality checks on the order history and the order topic."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import audits, spellings
from ordermill.operators import reports
from ordermill.operators.facts import order_facts
from ordermill.queries.inputs import read_catalog, read_order_events, read_orders


def history_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles nulls and spelling variants in each column of the order history."""
    return audits.history_quality_profile(read_orders(spark, data_dir))


def suspected_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns orders that may have been ingested twice."""
    return audits.suspected_replays(read_orders(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the orders and revenue excluded from each revenue report."""
    return audits.report_reconciliation(read_orders(spark, data_dir))


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures the delay in days between the order date and arrival on the topic."""
    return audits.order_lateness(read_order_events(spark, data_dir))


def stock_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds discontinuities in reported stock, which indicate lost or duplicate messages."""
    events_df = read_order_events(spark, data_dir, "warehouse_quantity")
    return audits.stock_continuity_audit(events_df, read_catalog(spark, data_dir))


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns published orders whose price differs from the catalog or is below cost."""
    return audits.order_price_audit(
        read_order_events(spark, data_dir), read_catalog(spark, data_dir)
    )


def merge_product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maps every product name in the orders to its canonical catalog product."""
    return spellings.product_spellings(
        read_orders(spark, data_dir), read_catalog(spark, data_dir)
    )


def sales_by_catalog_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the product sales report with variant and misspelt names mapped to their catalog product."""
    orders_df = spellings.with_catalog_spelling(
        read_orders(spark, data_dir), merge_product_spellings(spark, data_dir)
    )
    return reports.sales_by_product(order_facts(orders_df))
