"""Allocate stock to requests in sequence order, without replenishment.

Allocation continues after a rejection, since a smaller request may still fit. A request is small if it
is for at most half of the stock. Each iteration uses a running sum to accept small requests and reject
large ones until a large one fits or a small one doesn't. After that cutoff, less than half of the stock
remains, so the number of iterations is logarithmic in the stock. Each iteration materializes the later
requests that could still fit. Once the stock is low, the remainder is allocated in a single step.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import top_per_group
from ordermill.operators.skew import SLICE, SlicedFrame
from ordermill.schemas import PRODUCT_KEY
from ordermill.sources.scratch import materialize

SMALL_STOCK = 256


def deplete_stock(
    valid_requests: SlicedFrame, small_stock_threshold: int = SMALL_STOCK
) -> DataFrame:
    """Return the requested and accepted `orders` and `units`, and the `first_refused_seq`, for each product.

    Each request must include its product's opening stock as `warehouse_quantity`.
    """
    stock = F.col("warehouse_quantity")
    iterations, waiting = [], valid_requests
    while True:
        iterations.append(materialize(_serve_until_halved(waiting)))
        remaining_stock = iterations[-1].where(
            F.col("turning_seq").isNotNull() & (stock > 0)
        )
        waiting = (
            waiting.transform(
                lambda df: df.select(*PRODUCT_KEY, SLICE, "seq", "quantity")
            )
            .join(
                remaining_stock.select(
                    *PRODUCT_KEY, "warehouse_quantity", "turning_seq"
                )
            )
            .where((F.col("seq") > F.col("turning_seq")) & (F.col("quantity") <= stock))
            .transform(materialize)
        )
        max_stock = waiting.rows.agg(F.max(stock)).first()[0] or 0
        if max_stock <= small_stock_threshold:
            break

    allocations = [*iterations, _allocate_small_stock(waiting.rows, max_stock)]
    accepted = (
        reduce(
            DataFrame.union,
            (
                df.select(*PRODUCT_KEY, "accepted_orders", "accepted_units")
                for df in allocations
            ),
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("accepted_orders").alias("accepted_orders"),
            F.sum("accepted_units").alias("accepted_units"),
        )
    )
    requested = iterations[0].select(
        *PRODUCT_KEY, "orders", "units", F.col("refused_seq").alias("first_refused_seq")
    )
    return requested.join(accepted, PRODUCT_KEY)


def _serve_until_halved(waiting: SlicedFrame) -> DataFrame:
    stock = F.col("warehouse_quantity")
    quantity = F.col("quantity")
    is_small = quantity <= F.shiftright(stock, 1)
    sum_exprs = {
        "wanted": quantity,
        "small_orders": is_small.cast("long"),
        "small_units": F.when(is_small, quantity),
    }
    orders = F.col("small_orders")
    units = F.col("small_units")

    is_cutoff = F.when(is_small, units > stock).otherwise(units + quantity <= stock)
    sign = F.when(is_small, -1).otherwise(1)
    adjusted_totals = F.struct(
        "seq", (orders + sign).alias("orders"), (units + sign * quantity).alias("units")
    )
    cutoff = F.min(F.when(is_cutoff, adjusted_totals))
    accepted_units = F.coalesce(cutoff["units"], F.max(units))
    return (
        waiting.with_running(sum_exprs)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.min(F.when(F.col("wanted") > stock, F.col("seq"))).alias("refused_seq"),
            F.coalesce(cutoff["orders"], F.max(orders)).alias("accepted_orders"),
            accepted_units.alias("accepted_units"),
            cutoff["seq"].alias("turning_seq"),
            (F.min(stock) - accepted_units).alias("warehouse_quantity"),
        )
    )


def _allocate_small_stock(waiting: DataFrame, max_stock: int) -> DataFrame:
    """Allocate stock sequentially. Only the first stock / q requests for q units can fit, so few are collected."""
    stock = F.col("warehouse_quantity")
    earliest_requests = top_per_group(
        waiting, [*PRODUCT_KEY, "quantity"], ["seq"], max_stock
    )
    queues = (
        earliest_requests.where(F.col("position") * F.col("quantity") <= stock)
        .groupBy(*PRODUCT_KEY, "warehouse_quantity")
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", "quantity")))["quantity"].alias(
                "queue"
            )
        )
    )

    def build_totals(orders: Column, units: Column) -> Column:
        return F.struct(
            orders.cast("long").alias("accepted_orders"),
            units.cast("long").alias("accepted_units"),
        )

    def allocate(acc: Column, quantity: Column) -> Column:
        units = acc["accepted_units"] + quantity
        return F.when(
            units <= stock, build_totals(acc["accepted_orders"] + 1, units)
        ).otherwise(acc)

    allocation = F.aggregate("queue", build_totals(F.lit(0), F.lit(0)), allocate)
    return queues.withColumn("served", allocation).select(*PRODUCT_KEY, "served.*")
