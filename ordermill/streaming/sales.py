"""Live sales tables, updated from a stream of orders.

No watermarks are used: orders can arrive weeks late and must still be counted by their event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.aggregates import money_total, total
from ordermill.functions.money import line_revenue
from ordermill.functions.nulls import null_to_zero, present
from ordermill.operators import reports
from ordermill.operators.facts import order_facts
from ordermill.operators.sessions import (
    SESSION_GAP_MINUTES,
    merge_sessions,
    session_fragments,
)
from ordermill.schemas import CLIENT_KEY
from ordermill.session import cached
from ordermill.sources.stored import KeyedTable, SourceProgress, VersionedTable
from ordermill.streaming.sinks import (
    LiveAggregate,
    get_checkpoint_location,
    start_foreach_batch,
    start_stateful_query,
)


class LiveHeatmap(LiveAggregate):
    """Streaming version of the `sales_heatmap` report. A late order updates the row for its date and hour."""

    keys = ("date", "hour")

    def aggregate(self, orders: DataFrame) -> DataFrame:
        return reports.sales_heatmap(order_facts(orders))


class LiveClientStats(LiveAggregate):
    """Streaming version of the `client_stats` report. Each micro-batch upserts only clients with new orders."""

    keys = CLIENT_KEY

    def aggregate(self, orders: DataFrame) -> DataFrame:
        return reports.client_stats(order_facts(orders))


class SlidingDemand(LiveAggregate):
    """Order count, quantity and revenue per category over 24-hour windows that slide every six hours."""

    keys = ("category", "window_start")

    def aggregate(self, orders: DataFrame) -> DataFrame:
        window_totals = (
            orders.where(present("category", "order_datetime"))
            .withColumn("revenue", line_revenue())
            .groupBy("category", F.window("order_datetime", "24 hours", "6 hours"))
            .agg(
                F.count("*").alias("order_count"),
                total("quantity").alias("total_quantity"),
                money_total("revenue").alias("total_revenue"),
            )
        )
        window_start = F.col("window.start").alias("window_start")
        return window_totals.select(
            "category", window_start, "order_count", "total_quantity", "total_revenue"
        )


class LiveTopExpress:
    """Streaming version of the `top_express_products` report, overwritten after every micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, k: int = reports.TOP_EXPRESS_PRODUCTS
    ):
        self.table = VersionedTable(spark, path)
        self.k = k

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. All product counts are kept in state, so any product can enter the top k."""
        counts = reports.express_order_counts(order_facts(orders))
        self.table.create(counts.schema)
        return start_stateful_query(
            counts, self.table, self._rerank, interval, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _rerank(self, updated_counts: DataFrame, progress: SourceProgress) -> None:
        """Recompute the top k. Counts only increase, so only the previous top k and updated products can qualify."""
        candidates = updated_counts.unionByName(self.read())
        counts = candidates.groupBy("product").agg(
            F.max("express_order_count").alias("express_order_count")
        )
        self.table.replace(reports.most_express_orders(counts, self.k), progress)


class ShoppingSessions:
    """Shopping sessions per client. A late order may extend a session or merge adjacent ones.

    Spark's `session_window` only emits sessions once a watermark has finalized them. Instead, the
    stored table serves as the state, and each micro-batch merges its orders into its clients' sessions.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        self.table = KeyedTable(
            spark,
            path,
            [*CLIENT_KEY, "session_start"],
            cluster_by=["end_date", *CLIENT_KEY],
        )
        self.gap_minutes = gap_minutes

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume merging a stream of orders into the stored sessions."""
        projected_orders = orders.select(
            *CLIENT_KEY, "order_datetime", "unit_price", "quantity"
        )
        self.table.create(
            self._with_end_date(
                session_fragments(projected_orders, self.gap_minutes)
            ).schema
        )
        return start_foreach_batch(
            projected_orders, self.add, get_checkpoint_location(self.table), interval
        )

    def add(self, orders: DataFrame, progress: SourceProgress) -> None:
        """Upsert the sessions affected by the orders and delete any superseded sessions.

        Sessions that ended before the batch's earliest order (allowing for the session gap) can't be
        affected, so they are pruned from the read by date.
        """
        with cached(session_fragments(orders, self.gap_minutes)) as fragments:
            cutoff = F.min("session_start") - F.make_dt_interval(
                mins=F.lit(self.gap_minutes)
            )
            in_range = (
                F.col("end_date") >= fragments.select(cutoff.cast("date")).scalar()
            )
            changes = merge_sessions(
                self.table.lookup(fragments, CLIENT_KEY, in_range),
                fragments,
                self.gap_minutes,
            )
            self.table.upsert(
                self._with_end_date(changes),
                progress,
                delete_if=~present("order_count"),
            )

    def read(self) -> DataFrame:
        """Read all sessions, including those that a later order may still extend."""
        revenue = null_to_zero("revenue").cast("double").alias("total_revenue")
        return self.table.read().select(
            *CLIENT_KEY, "session_start", "session_end", "order_count", revenue
        )

    @staticmethod
    def _with_end_date(sessions: DataFrame) -> DataFrame:
        """Add `end_date` for data skipping, which Parquet scans support for dates but not for TIMESTAMP_NTZ."""
        return sessions.withColumn("end_date", F.col("session_end").cast("date"))
