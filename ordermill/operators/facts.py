"""Orders and restocks as mergeable facts, the common input of all reports.

A fact represents one or more rows of a history table. Its measures are either additive or paired with
their arrival `seq`. Facts can be re-aggregated, so the same report code runs on raw history, on an
aggregate shared by several reports, and on an aggregate combined with new rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import first_by_seq, last_by_seq, seq_if_not_null
from ordermill.functions.money import line_cost, line_revenue
from ordermill.functions.nulls import present
from ordermill.functions.text import EXPRESS_MODE, is_express
from ordermill.functions.times import order_date
from ordermill.schemas import CHECKOUT_CHOICES, CLIENT_KEY, PRODUCT_KEY


def _one_if(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def order_facts(orders: DataFrame, express_mode: str = EXPRESS_MODE) -> DataFrame:
    """Return one fact per order, adding date, hour, amount and counter columns."""
    return orders.withColumns(
        {
            "order_date": order_date(),
            "hour": F.hour("order_datetime"),
            "revenue": line_revenue(),
            "cost": line_cost(),
            "orders": F.lit(1),
            "dated_orders": _one_if(present("order_datetime")),
            "priced_orders": _one_if(present("unit_price", "quantity")),
            "express_orders": _one_if(is_express(express_mode)),
            "price_seq": seq_if_not_null("unit_price"),
        }
    )


def restock_facts(restocks: DataFrame) -> DataFrame:
    """Return one fact per restock."""
    return restocks.withColumns(
        {
            "stock_levels": F.col("new_warehouse_quantity"),
            "stock_seq": seq_if_not_null("new_warehouse_quantity"),
            "price_seq": seq_if_not_null("production_price"),
        }
    )


@dataclass(frozen=True, eq=False)
class Grain:
    """A level of detail at which facts are aggregated.

    `earliest` and `latest` hold (value column, sequence column) pairs.
    """

    name: str
    keys: Sequence[str]
    sums: Sequence[str]
    earliest: Sequence[tuple[str, str]] = ()
    latest: Sequence[tuple[str, str]] = ()

    def summarize(self, facts: DataFrame) -> DataFrame:
        """Aggregate to one fact per key. Null keys are kept because each report filters on its own keys."""
        return facts.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.sums),
            *(column for pair in self.earliest for column in first_by_seq(*pair)),
            *(column for pair in self.latest for column in last_by_seq(*pair)),
        )


BY_HOUR = Grain(
    "orders_per_hour", ["order_date", "hour"], ["orders", "priced_orders", "revenue"]
)
BY_CLIENT = Grain(
    "orders_per_client", CLIENT_KEY, ["dated_orders", "quantity", "revenue"]
)
BY_CHECKOUT = Grain(
    "orders_per_checkout", CHECKOUT_CHOICES, ["orders", "priced_orders", "revenue"]
)
BY_PRODUCT = Grain(
    "orders_per_product",
    PRODUCT_KEY,
    ["express_orders", "quantity", "revenue", "cost"],
    earliest=[("unit_price", "price_seq")],
)
RESTOCKS_BY_PRODUCT = Grain(
    "restocks_per_product",
    PRODUCT_KEY,
    ["stock_levels"],
    latest=[("new_warehouse_quantity", "stock_seq"), ("production_price", "price_seq")],
)

ORDER_GRAINS = (BY_HOUR, BY_CLIENT, BY_CHECKOUT, BY_PRODUCT)
