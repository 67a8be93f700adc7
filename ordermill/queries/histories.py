"""Queries that load, validate, export and compact the history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.aggregates import money_total
from ordermill.functions.money import line_revenue
from ordermill.operators.messages import ORDERS, RESTOCKS, Topic
from ordermill.plans.histories import (
    RECOVERED,
    Histories,
    quarantine_messages,
    republish,
)
from ordermill.plans.logs import ImportedLogs, export_log
from ordermill.plans.mart import SalesMart
from ordermill.queries.inputs import read_orders, read_restocks, read_topics
from ordermill.schemas import ORDER_HISTORY_SCHEMA, RESTOCK_HISTORY_SCHEMA
from ordermill.sources.csv_files import CsvExporter
from ordermill.sources.history import OrderHistoryTable
from ordermill.sources.scratch import create_scratch_dir
from ordermill.sources.stored import SourceProgress, VersionedTable
from ordermill.sources.tables import read_table
from ordermill.sources.topics import FileBroker
from ordermill.streaming.replay import split_into_batches, replay
from ordermill.streaming.services import start_ingest

_APPENDS_BEFORE_COMPACTION = 4


def ingest_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the order topic into an empty history table and returns its rows."""
    histories = Histories(spark, create_scratch_dir(spark, "histories"))
    replay(
        [read_table(spark, data_dir, "order_messages")],
        lambda stream: start_ingest(stream, ORDERS, histories),
    )
    return histories.orders.read().select(*ORDER_HISTORY_SCHEMA.names)


def ingest_restock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the warehouse topic into the existing restock history and returns all rows with their source."""
    histories = Histories(spark, create_scratch_dir(spark, "histories"))
    histories.restocks.catch_up(read_restocks(spark, data_dir), "history")
    replay(
        [read_table(spark, data_dir, "restock_messages")],
        lambda stream: start_ingest(stream, RESTOCKS, histories),
    )
    return histories.restocks.read().select("source", *RESTOCK_HISTORY_SCHEMA.names)


def import_order_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports the CSV order logs and returns the typed orders with their file path and position."""
    importer = ImportedLogs(spark, create_scratch_dir(spark, "logs"))
    importer.add(read_table(spark, data_dir, "order_log_files"))
    return importer.read().drop("poll")


def import_restock_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports the CSV restock logs and returns the typed restocks with their file path and position."""
    importer = ImportedLogs(spark, create_scratch_dir(spark, "logs"), RESTOCKS.record)
    importer.add(read_table(spark, data_dir, "restock_log_files"))
    return importer.read().drop("poll")


def order_log_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the order history as CSV, reimports it into a new table, and returns the rows renumbered from 1."""
    return _round_trip_csv(read_orders(spark, data_dir), ORDERS)


def restock_log_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the restock history as CSV, reimports it into a new table, and returns the rows renumbered from 1."""
    return _round_trip_csv(read_restocks(spark, data_dir), RESTOCKS)


def _round_trip_csv(rows: DataFrame, topic: Topic) -> DataFrame:
    spark = rows.sparkSession
    exporter = CsvExporter(spark, create_scratch_dir(spark, "export"))
    export_log(rows, "history", exporter)
    importer = ImportedLogs(spark, create_scratch_dir(spark, "logs"), topic.record)
    importer.add_folder(exporter.path("history"))
    history = Histories(spark, create_scratch_dir(spark, "histories")).of(topic)
    importer.append_to(history)
    return history.read().select(*history.schema.names)


def recover_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests the order topic, repairs quoted numbers in quarantined messages, and returns the recovered orders."""
    histories = Histories(spark, create_scratch_dir(spark, "histories"))
    histories.ingest(
        ORDERS,
        read_table(spark, data_dir, "order_messages"),
        SourceProgress(ORDERS.name, 0),
    )
    histories.recover_orders()
    return (
        histories.orders.read()
        .where(F.col("source") == RECOVERED)
        .select(*ORDER_HISTORY_SCHEMA.names)
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines invalid messages from both topics and returns them with their rejection reasons."""
    quarantine = VersionedTable(spark, create_scratch_dir(spark, "quarantine"))
    quarantine_messages(*read_topics(spark, data_dir), quarantine)
    return quarantine.read()


def republish_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the order and restock histories to file-backed topics and reads the messages back."""
    broker = FileBroker(spark, create_scratch_dir(spark, "topics"))
    republish(read_orders(spark, data_dir), read_restocks(spark, data_dir), broker)
    orders_df, restocks_df = (
        broker.read(topic).select(F.lit(topic.name).alias("topic"), "seq", "payload")
        for topic in (ORDERS, RESTOCKS)
    )
    return orders_df.union(restocks_df)


def compact_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the orders in several batches, compacts them by month, and returns monthly aggregates."""
    history = OrderHistoryTable(spark, create_scratch_dir(spark, "history"))
    for batch_id, batch_df in enumerate(
        split_into_batches(read_orders(spark, data_dir), _APPENDS_BEFORE_COMPACTION)
    ):
        history.add(batch_df, SourceProgress("history", batch_id))
    history.compact()
    grouped_by_month = history.read().groupBy("order_month")
    return grouped_by_month.agg(
        F.count("*").alias("order_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        money_total(line_revenue()).alias("total_revenue"),
    )


def load_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the orders into a star schema in two batches and returns the fact rows with their surrogate keys."""
    mart = SalesMart(spark, create_scratch_dir(spark, "mart"))
    for batch_df in split_into_batches(read_orders(spark, data_dir), 2):
        mart.load(batch_df)
    return mart.facts.read()
