"""Incrementally maintained reports that merge new orders without rescanning the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import ratio
from ordermill.functions.nulls import null_to_zero, present
from ordermill.operators.facts import Grain, order_facts
from ordermill.sources.history import HistoryTable
from ordermill.sources.stored import KeyedTable, SourceProgress


class StoredSummary:
    """Order facts aggregated at one grain. A merge rewrites only the affected keys."""

    def __init__(self, spark: SparkSession, path: str, grain: Grain):
        self.grain = grain
        self.table = KeyedTable(spark, path, grain.keys)

    def build(self, history: DataFrame) -> None:
        """Seed the summary from a history, unless the summary already exists."""
        self.table.seed(self._summarize(history, added=False))

    def merge(self, orders: DataFrame, progress: SourceProgress) -> None:
        """Merge orders that arrived after all stored ones. Merging the same batch again is a no-op."""
        updates = self._summarize(orders, added=True)
        if self.table.exists():
            measures = [name for name in updates.columns if name not in self.grain.keys]
            existing_df = self.table.lookup(updates).select(
                *self.grain.keys, F.struct(*measures).alias("stored")
            )
            existing_values = F.col("stored")
            merged_cols = {
                name: null_to_zero(existing_values[name]) + null_to_zero(name)
                for name in self.grain.sums
            }
            merged_cols |= {
                name: F.coalesce(existing_values[name], name)
                for pair in self.grain.earliest
                for name in pair
            }
            updates = (
                updates.join(existing_df, list(self.grain.keys), "left")
                .withColumns(merged_cols)
                .drop("stored")
            )
        self.table.upsert(updates, progress)

    def catch_up(self, history: HistoryTable) -> None:
        """Merge the rows appended to a history table since the last merged version."""
        head = history.head()
        merged_version = self.table.head().positions.get("history", 0)
        self.merge(
            history.arrivals(head, after=merged_version),
            SourceProgress("history", head.version),
        )

    def _summarize(self, orders: DataFrame, added: bool) -> DataFrame:
        facts = order_facts(orders).withColumn("added_orders", F.lit(int(added)))
        return self.grain.summarize(facts.where(present(*self.grain.keys)))


class ProductSales(StoredSummary):
    """The `sales_by_product` report, maintained incrementally."""

    GRAIN = Grain(
        "product_sales",
        ["product"],
        ["quantity", "revenue"],
        earliest=[("unit_price", "price_seq")],
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.GRAIN)

    def read(self) -> DataFrame:
        """Return the report, equivalent to a full rebuild from all merged orders."""
        return self.table.read().select(
            "product",
            null_to_zero("quantity").alias("total_quantity"),
            null_to_zero("revenue").cast("double").alias("total_revenue"),
            F.col("unit_price").cast("double").alias("unit_price"),
        )


class DailyMetrics(StoredSummary):
    """Daily order count, revenue and average order value, corrected for late-arriving orders."""

    GRAIN = Grain(
        "daily_figures",
        ["order_date"],
        ["orders", "added_orders", "priced_orders", "revenue"],
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.GRAIN)

    def read(self) -> DataFrame:
        """Return the metrics with a `status` showing whether merges left each day unchanged, added or corrected it."""
        added_orders = F.col("added_orders")
        return self.table.read().select(
            "order_date",
            F.col("orders").alias("order_count"),
            added_orders,
            null_to_zero("revenue").cast("double").alias("total_revenue"),
            ratio(F.col("revenue"), F.col("priced_orders")).alias("avg_order_value"),
            F.when(added_orders == 0, "kept")
            .when(added_orders == F.col("orders"), "new")
            .otherwise("corrected")
            .alias("status"),
        )
