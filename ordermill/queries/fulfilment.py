"""Queries that fulfil order requests from catalog stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import ledger
from ordermill.operators.catalog import build_catalog
from ordermill.operators.messages import ORDERS, RESTOCKS
from ordermill.plans.fulfilment import Fulfilment, update_catalog_stock, saved_catalog
from ordermill.queries.inputs import read_fulfilment_inputs
from ordermill.schemas import PRODUCT_KEY
from ordermill.sources.scratch import materialize, create_scratch_dir
from ordermill.sources.tables import read_table
from ordermill.sources.topics import FileBroker
from ordermill.streaming.replay import split_into_batches, replay
from ordermill.streaming.services import start_fulfilment


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the stock level before and after every valid request."""
    return ledger.stock_ledger(
        ledger.settle_requests(*read_fulfilment_inputs(spark, data_dir))
    )


def restock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the restock events triggered by the requests."""
    return ledger.restock_events(
        ledger.settle_requests(*read_fulfilment_inputs(spark, data_dir))
    )


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns every rejected request with its rejection reason."""
    validated_df = ledger.admit_requests(*read_fulfilment_inputs(spark, data_dir))
    return ledger.rejected_requests(validated_df).select(
        "seq", "product", "quantity", "reason", "available_stock"
    )


def fulfil_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs fulfilment as a batch job and returns the published order events."""
    requests_df, catalog_df, tariffs = read_fulfilment_inputs(spark, data_dir)
    broker = FileBroker(spark, create_scratch_dir(spark, "topics"))
    Fulfilment(
        create_scratch_dir(spark, "fulfilment"), catalog_df, tariffs, broker
    ).run(requests_df)
    return broker.read_events(ORDERS)


def fulfil_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the requests through streaming fulfilment and returns the stock movements from both topics."""
    requests_df, catalog_df, tariffs = read_fulfilment_inputs(spark, data_dir)
    output_dir = create_scratch_dir(spark, "fulfilment")
    broker = FileBroker(spark, create_scratch_dir(spark, "topics"))
    replay(
        [requests_df],
        lambda stream: start_fulfilment(
            stream, Fulfilment(output_dir, catalog_df, tariffs, broker)
        ),
    )

    orders_df = broker.read_events(ORDERS).withColumnRenamed(
        "warehouse_quantity", "stock_after"
    )
    restocks_df = broker.read_events(RESTOCKS).withColumnsRenamed(
        {
            "old_warehouse_quantity": "stock_before",
            "new_warehouse_quantity": "stock_after",
        }
    )
    movements_df = orders_df.withColumn("topic", F.lit(ORDERS.name)).unionByName(
        restocks_df.withColumn("topic", F.lit(RESTOCKS.name)), allowMissingColumns=True
    )
    return movements_df.select(
        "topic",
        "seq",
        *PRODUCT_KEY,
        "production_price",
        "quantity",
        "stock_before",
        "stock_after"
    )


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the requests to the catalog table in two batches and returns the catalog with its closing stock."""
    requests_df, catalog_df, tariffs = read_fulfilment_inputs(spark, data_dir)
    catalog_table = saved_catalog(spark, create_scratch_dir(spark, "fulfilment"))
    catalog_table.seed(catalog_df)
    for batch_df in split_into_batches(requests_df, 2):
        update_catalog_stock(catalog_table, batch_df, tariffs)
    return catalog_table.read()


def restart_with_edited_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restarts fulfilment halfway with a manually edited catalog and returns the outcome of every request."""
    requests_df, edited_catalog_df, tariffs = read_fulfilment_inputs(spark, data_dir)
    output_dir = create_scratch_dir(spark, "fulfilment")
    initial_catalog_df = materialize(
        build_catalog(read_table(spark, data_dir, "past_sales"))
    )
    min_seq, max_seq = requests_df.agg(F.min("seq"), F.max("seq")).first()
    is_after_edit = F.col("seq") > ((min_seq or 0) + (max_seq or 0)) // 2

    job = Fulfilment(output_dir, initial_catalog_df, tariffs)
    job.run(requests_df.where(~is_after_edit))
    for batch_df in split_into_batches(requests_df.where(is_after_edit), 2):
        job = Fulfilment(output_dir, initial_catalog_df, tariffs)
        job.apply_edit(edited_catalog_df)
        job.run(batch_df)
    outcomes_df = job.read_outcomes()
    return outcomes_df.select(
        "seq", "product", is_after_edit.alias("after_edit"), *outcomes_df.columns[2:]
    )
