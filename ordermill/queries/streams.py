"""Streaming queries that replay their input and return the final state of each output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import local_epoch_micros
from ordermill.operators.messages import valid_orders, valid_restocks
from ordermill.queries.inputs import read_orders, read_topics
from ordermill.schemas import CLIENT_KEY
from ordermill.sources.scratch import create_scratch_dir
from ordermill.sources.tables import read_table
from ordermill.streaming import sales, stock
from ordermill.streaming.replay import replay


def stream_sales_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales heatmap from the order topic. Late orders update their event-time hour."""
    heatmap = sales.LiveHeatmap(spark, create_scratch_dir(spark, "heatmap"))
    replay(
        [read_table(spark, data_dir, "order_messages")],
        lambda messages: heatmap.start(valid_orders(messages)),
    )
    return heatmap.read()


def stream_client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-client totals, upserted from the order topic."""
    client_stats = sales.LiveClientStats(spark, create_scratch_dir(spark, "clients"))
    replay(
        [read_table(spark, data_dir, "order_messages")],
        lambda messages: client_stats.start(valid_orders(messages)),
    )
    return client_stats.read()


def stream_top_express_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the most same-day orders on the order topic."""
    top_products = sales.LiveTopExpress(spark, create_scratch_dir(spark, "express"))
    replay(
        [read_table(spark, data_dir, "order_messages")],
        lambda messages: top_products.start(valid_orders(messages)),
    )
    return top_products.read()


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per category over 24-hour windows that slide every six hours."""
    demand = sales.SlidingDemand(spark, create_scratch_dir(spark, "demand"))
    orders = read_orders(spark, data_dir).select(
        "seq", "category", "order_datetime", "quantity", "unit_price"
    )
    replay([orders], demand.start)
    return demand.read()


def stream_shopping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's shopping sessions, including those extended or merged by late orders."""
    sessions = sales.ShoppingSessions(spark, create_scratch_dir(spark, "sessions"))
    orders = read_orders(spark, data_dir).select(
        "seq", *CLIENT_KEY, "order_datetime", "quantity", "unit_price"
    )
    replay([orders], sessions.start)
    return sessions.read()


def stream_warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both warehouse reports in one table, upserted from the restock topic."""
    warehouse = stock.LiveWarehouse(spark, create_scratch_dir(spark, "warehouse"))
    replay(
        [read_table(spark, data_dir, "restock_messages")],
        lambda messages: warehouse.start(valid_restocks(messages)),
    )
    return warehouse.read()


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log of products falling below the low-stock threshold and recovering."""
    alerts = stock.LowStockAlerts(spark, create_scratch_dir(spark, "alerts"))
    replay(
        [read_table(spark, data_dir, "restock_messages")],
        lambda messages: alerts.start(valid_restocks(messages)),
    )
    return alerts.read()


def stream_live_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest stock level across the order and restock topics."""
    levels = stock.LiveStock(spark, create_scratch_dir(spark, "stock"))

    def start_query(orders: DataFrame, restocks: DataFrame) -> StreamingQuery:
        return levels.start(
            stock.get_stock_readings(
                valid_orders(orders, "warehouse_quantity"), valid_restocks(restocks)
            )
        )

    replay(read_topics(spark, data_dir), start_query)
    return levels.read()


def stream_restock_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each restock to the order that triggered it, keeping unmatched restocks."""
    triggers = stock.RestockTriggers(spark, create_scratch_dir(spark, "triggers"))

    def start_query(orders: DataFrame, restocks: DataFrame) -> StreamingQuery:
        return triggers.start(
            valid_restocks(restocks), valid_orders(orders, "warehouse_quantity")
        )

    topics = [
        df.withColumn("clock", local_epoch_micros(F.col("published_at")))
        for df in read_topics(spark, data_dir)
    ]
    replay(topics, start_query, order="clock")
    return triggers.read()
