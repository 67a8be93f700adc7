"""Inventory turnover and time-weighted stock levels from the order and restock topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.money import ratio
from ordermill.functions.nulls import null_to_zero, present
from ordermill.functions.times import local_epoch_micros
from ordermill.operators.messages import valid_orders, valid_restocks
from ordermill.operators.reports import is_low_stock
from ordermill.operators.skew import slice_by_sorting
from ordermill.schemas import PRODUCT_KEY
from ordermill.sources.scratch import materialize

_EVENT_SORT_COLUMNS = ["time", "is_order", "seq"]


def inventory_turnover(
    order_messages: DataFrame, restock_messages: DataFrame
) -> DataFrame:
    """Compute each product's time-weighted `average_stock`, `low_share`, `sold_units` and `turnover`.

    `low_share` is the fraction of time with low stock. Each stock level applies until the product's
    next reading, with restocks sorted before orders on timestamp ties. The last level applies until
    the latest message of any kind. The averages are null if the elapsed time is zero.
    """
    event_time = local_epoch_micros(F.col("published_at"))
    stock = F.col("stock")
    publish_times = order_messages.select("published_at").union(
        restock_messages.select("published_at")
    )
    (end_time,) = publish_times.agg(F.max(event_time)).first()

    def to_events(
        df: DataFrame, is_order: bool, stock_col: str, sold_units: Column
    ) -> DataFrame:
        events = df.where(present(*PRODUCT_KEY)).select(
            *PRODUCT_KEY, event_time, F.lit(is_order), "seq", stock_col, sold_units
        )
        return events.toDF(*PRODUCT_KEY, *_EVENT_SORT_COLUMNS, "stock", "sold")

    orders = valid_orders(order_messages, "warehouse_quantity")
    restocks = valid_restocks(restock_messages)
    sales = to_events(
        orders, True, "warehouse_quantity", F.greatest("quantity", F.lit(0))
    )
    events = materialize(
        sales.union(to_events(restocks, False, "new_warehouse_quantity", F.lit(0)))
    )
    readings = slice_by_sorting(
        events.where(present("stock")), PRODUCT_KEY, _EVENT_SORT_COLUMNS
    ).with_previous("time", "stock")

    def time_weighted_mean(previous: Column, current: Column) -> Column:
        closed_intervals = F.sum(
            previous.cast("decimal(19,0)") * (F.col("time") - F.col("previous.time"))
        )
        open_interval = F.max_by(current, F.struct(*_EVENT_SORT_COLUMNS)).cast(
            "decimal(19,0)"
        ) * (F.lit(end_time) - F.max("time"))
        return ratio(
            null_to_zero(closed_intervals) + open_interval,
            F.lit(end_time) - F.min("time"),
        )

    stock_metrics = readings.groupBy(*PRODUCT_KEY).agg(
        time_weighted_mean(F.col("previous.stock"), stock).alias("average_stock"),
        time_weighted_mean(
            is_low_stock(F.col("previous.stock")), is_low_stock(stock)
        ).alias("low_share"),
    )
    sales_totals = events.groupBy(*PRODUCT_KEY).agg(total("sold").alias("sold_units"))
    avg_stock = F.col("average_stock")
    return stock_metrics.join(sales_totals, PRODUCT_KEY).withColumn(
        "turnover", F.when(avg_stock > 0, F.col("sold_units") / avg_stock)
    )
