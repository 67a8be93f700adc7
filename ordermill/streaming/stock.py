"""Live stock tables and logs, updated from the decoded restock and order topics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.nulls import present
from ordermill.functions.times import local_epoch_micros
from ordermill.operators.facts import restock_facts
from ordermill.operators.messages import ORDERS, RESTOCKS
from ordermill.operators.reports import (
    LOW_STOCK_THRESHOLD,
    is_low_stock,
    warehouse_overview,
)
from ordermill.operators.skew import slice_by_value
from ordermill.schemas import PRODUCT_KEY
from ordermill.session import cached
from ordermill.sources.stored import KeyedTable, LogTable, SourceProgress
from ordermill.streaming.sinks import (
    DEFAULT_STREAM_NAME,
    LiveAggregate,
    get_checkpoint_location,
    start_foreach_batch,
)

MATCH_WINDOW_SECONDS = 60

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


class LiveWarehouse(LiveAggregate):
    """Both warehouse reports in one table. The result is independent of batch arrival order."""

    keys = PRODUCT_KEY

    def aggregate(self, restocks: DataFrame) -> DataFrame:
        return warehouse_overview(restock_facts(restocks))


def get_stock_readings(orders: DataFrame, restocks: DataFrame) -> DataFrame:
    """Union the stock levels reported by both topics. `orders` must include the decoded `warehouse_quantity`."""

    def to_readings(events: DataFrame, stock_col: str, is_order: bool) -> DataFrame:
        return events.where(present(*PRODUCT_KEY, stock_col)).select(
            *PRODUCT_KEY,
            "published_at",
            F.lit(is_order).alias("is_order"),
            "seq",
            F.col(stock_col).alias("stock"),
        )

    return to_readings(orders, "warehouse_quantity", True).union(
        to_readings(restocks, "new_warehouse_quantity", False)
    )


class LiveStock(LiveAggregate):
    """Latest reading per product from `get_stock_readings`. Orders take precedence over restocks on timestamp ties."""

    keys = PRODUCT_KEY

    def aggregate(self, readings: DataFrame) -> DataFrame:
        latest = F.max(F.struct("published_at", "is_order", "seq", "stock")).alias(
            "latest"
        )
        return (
            readings.groupBy(*PRODUCT_KEY)
            .agg(latest)
            .select(
                *PRODUCT_KEY,
                F.col("latest.stock").alias("live_stock"),
                F.col("latest.published_at").alias("reported_at"),
                F.when(F.col("latest.is_order"), ORDERS.name)
                .otherwise(RESTOCKS.name)
                .alias("topic"),
                is_low_stock(F.col("latest.stock")).alias("low_stock"),
            )
        )


class LowStockAlerts:
    """A log of the restock messages that changed a product's state to `low` or `recovered`."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = LOW_STOCK_THRESHOLD
    ):
        self.alerts = LogTable(spark, f"{path}/alerts")
        self.states = KeyedTable(spark, f"{path}/states", PRODUCT_KEY)
        self.threshold = threshold

    def start(self, restocks: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Restocks must arrive in `seq` order across micro-batches."""
        stock = F.col("new_warehouse_quantity")
        state = F.when(is_low_stock(stock, self.threshold), "low").otherwise(
            "recovered"
        )
        stock_levels = restocks.where(
            present(*PRODUCT_KEY, "new_warehouse_quantity")
        ).select(
            "seq",
            "published_at",
            *PRODUCT_KEY,
            state.alias("alert"),
            stock.alias("stock"),
        )
        self.alerts.create(stock_levels.schema)
        self.states.create(self._closing_states(stock_levels).schema)
        return start_foreach_batch(
            stock_levels,
            self._log_changes,
            get_checkpoint_location(self.alerts),
            interval,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _closing_states(stock_levels: DataFrame) -> DataFrame:
        return stock_levels.groupBy(*PRODUCT_KEY).agg(
            F.max_by(F.col("alert") == "low", "seq").alias("was_low")
        )

    def _log_changes(self, batch: DataFrame, progress: SourceProgress) -> None:
        if not self.alerts.head().covers(progress):
            with cached(batch) as stock_levels:
                joined_levels = slice_by_value(stock_levels, PRODUCT_KEY).join(
                    self.states.lookup(stock_levels), "left"
                )
                was_low = F.coalesce(
                    F.col("previous.alert") == "low", F.col("was_low"), F.lit(False)
                )
                transitions = joined_levels.with_previous("alert").where(
                    was_low != (F.col("alert") == "low")
                )
                self.alerts.append(transitions.select(*stock_levels.columns), progress)
        # Derive states from the stored alerts so a replay recovers from a failure between the two writes.
        self.states.upsert(self._closing_states(self.alerts.read_version()), progress)


class RestockTriggers:
    """Matches each restock to the orders that report the same stock level within a time window.

    Both topics are stored in one table clustered by hour, and each micro-batch is joined against the hours
    its match windows overlap. This needs no watermark, so late messages are never dropped.

    Fulfilment gives a restock the `seq` of its order, and all events in a run the same timestamp. For its
    topics, set `same_seq` to match each restock to exactly the order that triggered it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int = MATCH_WINDOW_SECONDS,
        same_seq: bool = False,
    ):
        self.events = LogTable(
            spark, f"{path}/events", cluster_by=["hour", "is_order", "seq"]
        )
        self.matches = LogTable(spark, f"{path}/matches")
        self._reach = seconds * _MICROS_PER_SECOND
        self._same = [*PRODUCT_KEY, "stock", "slot", *["seq"] * same_seq]

    def start(
        self, restocks: DataFrame, orders: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. `orders` must include the decoded `warehouse_quantity`."""
        time = local_epoch_micros(F.col("published_at"))

        def to_events(
            df: DataFrame, is_order: bool, stock_col: str, quantity: Column
        ) -> DataFrame:
            columns = (
                F.lit(is_order),
                "seq",
                *PRODUCT_KEY,
                stock_col,
                quantity,
                time,
                F.floor(time / _MICROS_PER_HOUR),
            )
            return df.select(*columns).toDF(
                "is_order", "seq", *PRODUCT_KEY, "stock", "quantity", "time", "hour"
            )

        matchable_orders = orders.where(
            present(*PRODUCT_KEY, "warehouse_quantity", "published_at")
        )
        events = to_events(
            matchable_orders, True, "warehouse_quantity", F.col("quantity")
        ).union(to_events(restocks, False, "new_warehouse_quantity", F.lit(None)))
        self.events.create(events.withColumn("batch", F.lit(0).cast("long")).schema)
        self.matches.create(self._pairs(self.events.read(), self.events.read()).schema)
        return start_foreach_batch(
            events, self._match, get_checkpoint_location(self.matches), interval
        )

    def read(self) -> DataFrame:
        """Return one row per matched pair, plus one row with null order columns per unmatched restock."""
        head = self.matches.head()
        matches = self.matches.read_at(head)
        last_batch_id = head.positions.get(DEFAULT_STREAM_NAME, -1)
        restocks = self.events.read().where(
            ~F.col("is_order") & (F.col("batch") <= last_batch_id)
        )
        restocks = restocks.select("seq", "product", "stock").toDF(
            "restock_seq", "product", "new_warehouse_quantity"
        )
        unmatched_restocks = restocks.join(
            matches.select("restock_seq").distinct(), "restock_seq", "left_anti"
        )
        return matches.unionByName(unmatched_restocks, allowMissingColumns=True)

    def _match(self, batch: DataFrame, progress: SourceProgress) -> None:
        self.events.append(
            batch.withColumn("batch", F.lit(progress.position).cast("long")), progress
        )
        new_events = self.events.read_version()
        hours = (
            new_events.select(F.explode(self._within_reach(_MICROS_PER_HOUR)))
            .distinct()
            .collect()
        )
        candidates = self.events.read().where(
            F.col("hour").isin([hour for (hour,) in hours])
        )
        is_order = F.col("is_order")
        is_prior_batch = F.col("batch") < progress.position
        new_restock_matches = self._pairs(
            new_events.where(~is_order), candidates.where(is_order)
        )
        new_order_matches = self._pairs(
            candidates.where(~is_order & is_prior_batch), new_events.where(is_order)
        )
        self.matches.append(new_restock_matches.union(new_order_matches), progress)

    def _within_reach(self, bucket_size: int) -> Column:
        """Return the IDs of the time buckets (`bucket_size` microseconds wide) overlapping an event's match window."""
        return F.sequence(
            *(
                F.floor((F.col("time") + offset) / bucket_size)
                for offset in (-self._reach, self._reach)
            )
        )

    def _pairs(self, restocks: DataFrame, orders: DataFrame) -> DataFrame:
        """Join restocks to orders within the match window.

        The join key includes a time bucket to limit fan-out from a popular product's recurring stock levels.
        """
        bucket_size = 2 * self._reach + 1
        restocks = restocks.withColumn(
            "slot", F.explode(self._within_reach(bucket_size))
        )
        restocks = restocks.select(
            *self._same,
            F.col("seq").alias("restock_seq"),
            F.col("time").alias("restocked_at"),
        )
        orders = orders.withColumn("slot", F.floor(F.col("time") / bucket_size))
        return (
            restocks.join(
                orders.select(
                    *self._same, F.col("seq").alias("order_seq"), "quantity", "time"
                ),
                self._same,
            )
            .where(F.abs(F.col("time") - F.col("restocked_at")) <= self._reach)
            .select(
                "restock_seq",
                "order_seq",
                "product",
                F.col("stock").alias("new_warehouse_quantity"),
                "quantity",
            )
        )
