"""Input readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.catalog import Tariffs
from ordermill.operators.messages import valid_orders
from ordermill.sources.tables import read_table


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_history")


def read_restocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restock_history")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_tariffs(spark: SparkSession, data_dir: str) -> Tariffs:
    return Tariffs(
        read_table(spark, data_dir, "ship_modes"),
        read_table(spark, data_dir, "ship_types"),
    )


def read_topics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Returns the order messages and the restock messages."""
    return read_table(spark, data_dir, "order_messages"), read_table(
        spark, data_dir, "restock_messages"
    )


def read_order_events(
    spark: SparkSession, data_dir: str, *extra_fields: str
) -> DataFrame:
    """Returns the orders parsed from valid messages, including any `extra_fields` from the event."""
    return valid_orders(read_table(spark, data_dir, "order_messages"), *extra_fields)


def read_fulfilment_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Tariffs]:
    """Returns the order requests, the catalog and the tariffs."""
    return (
        read_table(spark, data_dir, "order_requests"),
        read_catalog(spark, data_dir),
        read_tariffs(spark, data_dir),
    )
