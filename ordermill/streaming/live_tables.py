"""Registry of live tables and the input streams they derive from the order and restock topics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.messages import ORDERS, RESTOCKS, valid_orders, valid_restocks
from ordermill.sources.topics import Broker
from ordermill.streaming import sales, stock


class LiveTable(Protocol):
    """A stored table that is updated from one or more streams."""

    start: Callable[..., StreamingQuery]

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""


@dataclass(frozen=True)
class Subscription:
    """Pairs a live table factory with a function that builds the table's input streams."""

    open: Callable[[SparkSession, str], LiveTable]
    streams: Callable[[Broker], list[DataFrame]]

    def start(
        self,
        spark: SparkSession,
        path: str,
        broker: Broker,
        interval: str | None = None,
    ) -> StreamingQuery:
        return self.open(spark, path).start(*self.streams(broker), interval=interval)


def _subscribe_orders(broker: Broker) -> list[DataFrame]:
    return [valid_orders(broker.subscribe(ORDERS))]


def _subscribe_restocks(broker: Broker) -> list[DataFrame]:
    return [valid_restocks(broker.subscribe(RESTOCKS))]


def _subscribe_restocks_and_orders(broker: Broker) -> list[DataFrame]:
    return [
        *_subscribe_restocks(broker),
        valid_orders(broker.subscribe(ORDERS), "warehouse_quantity"),
    ]


def _subscribe_stock_readings(broker: Broker) -> list[DataFrame]:
    restocks, orders = _subscribe_restocks_and_orders(broker)
    return [stock.get_stock_readings(orders, restocks)]


LIVE_TABLES = {
    "sales_heatmap": Subscription(sales.LiveHeatmap, _subscribe_orders),
    "client_stats": Subscription(sales.LiveClientStats, _subscribe_orders),
    "top_express_products": Subscription(sales.LiveTopExpress, _subscribe_orders),
    "sliding_demand": Subscription(sales.SlidingDemand, _subscribe_orders),
    "shopping_sessions": Subscription(sales.ShoppingSessions, _subscribe_orders),
    "warehouse_stock": Subscription(stock.LiveWarehouse, _subscribe_restocks),
    "low_stock_alerts": Subscription(stock.LowStockAlerts, _subscribe_restocks),
    "live_stock": Subscription(stock.LiveStock, _subscribe_stock_readings),
    "restock_triggers": Subscription(
        partial(stock.RestockTriggers, same_seq=True), _subscribe_restocks_and_orders
    ),
    "restock_triggers_by_time": Subscription(
        stock.RestockTriggers, _subscribe_restocks_and_orders
    ),
}
