"""End-to-end pipeline: builds the catalog from sales, processes requests into events, and publishes reports."""

from functools import partial

from pyspark.sql import DataFrame

from ordermill.operators.catalog import Tariffs, build_catalog
from ordermill.operators.messages import ORDERS, RESTOCKS, Topic
from ordermill.plans.catalog import CatalogFolder
from ordermill.plans.dashboard import Dashboard
from ordermill.plans.fulfilment import Fulfilment
from ordermill.plans.histories import Histories
from ordermill.schemas import PRODUCT_KEY
from ordermill.session import run_concurrently
from ordermill.sources.stored import SourceProgress
from ordermill.sources.topics import FileBroker


class ShopPipeline:
    """Runs all stages under one output directory. Each stage checkpoints its progress, so reruns are idempotent."""

    def __init__(self, output: str, tariffs: Tariffs, database: str | None = None):
        self.spark = tariffs.ship_modes.sparkSession
        self.output = output
        self.tariffs = tariffs
        self.dimensions = CatalogFolder(self.spark, f"{output}/dimensions")
        self.broker = FileBroker(self.spark, f"{output}/topics")
        self.histories = Histories(self.spark, f"{output}/histories")
        self.dashboard = Dashboard(self.spark, f"{output}/dashboard", database)

    def run(self, sales_df: DataFrame, requests_df: DataFrame) -> list[str]:
        """Runs every stage and returns the names of the reports that could not be published."""
        self.dimensions.write_all(build_catalog(sales_df), self.tariffs)
        catalog_df = self.dimensions.read_catalog()
        tariffs = self.dimensions.read_tariffs()
        fulfilment = Fulfilment(
            f"{self.output}/fulfilment", catalog_df, tariffs, self.broker
        )
        fulfilment.run(requests_df)
        run_concurrently(
            self.spark, [partial(self._ingest, topic) for topic in (ORDERS, RESTOCKS)]
        )
        return self.dashboard.refresh(
            self.histories.orders.arrivals(), self.histories.restocks.arrivals()
        )

    def product_overview(self) -> DataFrame:
        """Returns profit and stock for every product with sales, read from the published reports."""
        restocked_df = self.dashboard.read("warehouse_summary").select(
            *PRODUCT_KEY, "total_added"
        )
        stock_df = self.dashboard.read("warehouse_stock").select(
            *PRODUCT_KEY, "current_stock"
        )
        profit_df = self.dashboard.read("profit_by_product_category")
        return profit_df.join(restocked_df, PRODUCT_KEY, "left").join(
            stock_df, PRODUCT_KEY, "left"
        )

    def _ingest(self, topic: Topic) -> None:
        last_batch_id = self.histories.of(topic).head().positions.get(topic.name, 0)
        for batch_id in self.broker.batches(topic, after=last_batch_id):
            self.histories.ingest(
                topic,
                self.broker.read(topic, batch_id),
                SourceProgress(topic.name, batch_id),
            )
