"""Order fulfilment: which requests are fulfilled, and how they affect stock.

The rule is sequential. Per product and in arrival order, a request that exceeds the stock is rejected.
Any other is subtracted, and one lot is added if the stock then falls below the reorder point.

It can still be computed without a loop. After its first sale a product never stays below its reorder
point, which covers any valid request. So only requests before the first one that fits the opening
stock are out of stock, and from then on the stock is derived from the running sum of units sold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.nulls import null_to_zero, present
from ordermill.operators.catalog import Tariffs
from ordermill.operators.sizes import fits_broadcast
from ordermill.operators.skew import SLICE, HotKeys, SlicedFrame, slice_by_value
from ordermill.schemas import (
    CATALOG,
    ORDER_EVENT_SCHEMA,
    PRODUCT_KEY,
    RESTOCK_HISTORY_SCHEMA,
)
from ordermill.sources.scratch import materialize

OUT_OF_STOCK = "out_of_stock"


@dataclass(frozen=True)
class RestockPolicy:
    """The reorder point and lot size, as multiples of a product's order limit.

    The methods read the opening stock from `warehouse_quantity` and the limit from
    `max_order_quantity`.
    """

    reorder_factor: int = 100
    lot_factor: int = 1000

    def __post_init__(self) -> None:
        if not 1 <= self.reorder_factor <= self.lot_factor:
            raise ValueError("A restock policy needs 1 <= reorder_factor <= lot_factor")

    def reorder_point(self) -> Column:
        """Return the stock level below which a sale triggers a restock."""
        return F.col("max_order_quantity") * self.reorder_factor

    def lot_size(self) -> Column:
        """Return the number of units added by one restock."""
        return F.col("max_order_quantity") * self.lot_factor

    def lots_needed(self, units_sold: Column) -> Column:
        """Return the cumulative number of restocks after selling `units_sold` units."""
        shortfall = self.reorder_point() - (F.col("warehouse_quantity") - units_sold)
        num_lots = F.call_function("div", shortfall - 1, self.lot_size()) + 1
        return F.when((units_sold > 0) & (shortfall > 0), num_lots).otherwise(0)

    def units_added(self, units_sold: Column) -> Column:
        """Return the cumulative units restocked after selling `units_sold` units."""
        return F.when(
            units_sold > 0, self.lots_needed(units_sold) * self.lot_size()
        ).otherwise(0)

    def stock_after(self, units_sold: Column) -> Column:
        """Return the stock level after selling `units_sold` units, including any restocks."""
        return F.col("warehouse_quantity") - units_sold + self.units_added(units_sold)


SHOP_POLICY = RestockPolicy()


def _not_rejected() -> Column:
    return F.col("reason").isNull()


def _fits_opening_stock() -> Column:
    return F.col("quantity") <= F.col("warehouse_quantity")


def _with_shipping_prices(requests: DataFrame, tariffs: Tariffs) -> DataFrame:
    mode_prices = tariffs.ship_modes.select(
        "ship_mode", F.col("price").alias("ship_mode_price")
    )
    type_prices = tariffs.ship_types.select(
        "ship_type", F.col("price").alias("ship_type_price")
    )
    return requests.join(mode_prices, "ship_mode", "left").join(
        type_prices, "ship_type", "left"
    )


def _with_listed_flag(catalog: DataFrame) -> DataFrame:
    return catalog.select(*CATALOG.names, F.lit(True).alias("listed"))


def _with_rejection_reason(priced_requests: DataFrame) -> DataFrame:
    within_limit = F.coalesce(
        F.col("quantity").between(1, F.col("max_order_quantity")), F.lit(False)
    )
    reason = (
        F.when(~present("listed"), "unknown_product")
        .when(~present("warehouse_quantity", "max_order_quantity"), "not_stocked")
        .when(~present("ship_mode_price"), "unknown_ship_mode")
        .when(~present("ship_type_price"), "unknown_ship_type")
        .when(~within_limit, "bad_quantity")
    )
    return priced_requests.withColumn("reason", reason).drop("listed")


def validate_requests(
    requests: DataFrame, catalog: DataFrame, tariffs: Tariffs
) -> SlicedFrame:
    """Join each request to its catalog row and shipping prices, and set `reason` if it is invalid."""
    return (
        slice_by_value(requests, PRODUCT_KEY)
        .transform(lambda df: _with_shipping_prices(df, tariffs))
        .join(_with_listed_flag(catalog), "left")
        .transform(_with_rejection_reason)
    )


def _is_partially_fulfillable() -> Column:
    """Check whether the opening stock covers some valid requests but not all."""
    return F.col("warehouse_quantity").between(1, F.col("max_order_quantity") - 1)


def _with_out_of_stock_reason(validated: DataFrame) -> DataFrame:
    is_fulfilled = _fits_opening_stock() | F.coalesce(
        F.col("seq") > F.col("first_sale_seq"), F.lit(False)
    )
    return validated.withColumn(
        "reason", F.coalesce("reason", F.when(~is_fulfilled, OUT_OF_STOCK))
    ).drop("first_sale_seq")


def admit_requests(
    requests: DataFrame, catalog: DataFrame, tariffs: Tariffs
) -> DataFrame:
    """Join each request to its catalog row and shipping prices, and set `reason` if it is invalid or out of stock.

    This needs no sort, so jobs that only need totals or rejections use it instead of `settle_requests`.
    """
    listed_products = _with_listed_flag(catalog)
    hot_keys = (
        HotKeys(PRODUCT_KEY, {})
        if fits_broadcast(listed_products)
        else HotKeys.measure(requests, PRODUCT_KEY)
    )

    def join_and_validate(products: DataFrame, how: str) -> DataFrame:
        return _with_rejection_reason(
            _with_shipping_prices(
                hot_keys.salted_join(requests, products, ["seq"], how), tariffs
            )
        )

    # Materialize both steps so that Spark sees how small they are and doesn't shuffle the requests to join them.
    low_stock_products = listed_products.where(_is_partially_fulfillable())
    sales = join_and_validate(
        (
            low_stock_products
            if fits_broadcast(low_stock_products)
            else materialize(low_stock_products)
        ),
        "inner",
    )
    sales = sales.where(_not_rejected() & _fits_opening_stock()).groupBy(*PRODUCT_KEY)
    first_sales = materialize(sales.agg(F.min("seq").alias("first_sale_seq")))
    return _with_out_of_stock_reason(
        hot_keys.salted_join(
            join_and_validate(listed_products, "left"), first_sales, ["seq"], "left"
        )
    )


def _slice_opening_balances(validated: SlicedFrame) -> DataFrame:
    """Compute `first_sale_seq` and the units `sold_before` each slice of a hot or partially fulfillable product.

    One scan computes both. Requests are pre-aggregated before the shuffle, except those that exceed
    the product's opening stock, whose outcome depends on arrival order.
    """
    slice_key = [*PRODUCT_KEY, SLICE]
    fits_stock = _fits_opening_stock()
    is_fulfilled = ~present("doubtful_seq") | (
        F.col("doubtful_seq") > F.col("first_fit")
    )
    is_eligible = _not_rejected() & (F.col("warehouse_quantity") > 0)
    slice_totals = (
        validated.rows.where(
            is_eligible & (validated.hot.is_hot | _is_partially_fulfillable())
        )
        .groupBy(*slice_key, F.when(~fits_stock, F.col("seq")).alias("doubtful_seq"))
        .agg(
            F.sum("quantity").alias("units"),
            F.min(F.when(fits_stock, F.col("seq"))).alias("first_fit"),
        )
        .withColumn(
            "first_fit", F.min("first_fit").over(Window.partitionBy(*slice_key))
        )
        .groupBy(*slice_key, "first_fit")
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.when(is_fulfilled, F.col("units"))).alias("units_from_first_fit"),
        )
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy(SLICE)
    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    units_sold = F.when(
        F.min("first_fit").over(preceding_window).isNull(),
        F.col("units_from_first_fit"),
    ).otherwise(F.col("units"))
    opening_balances = slice_totals.withColumns(
        {"sold": units_sold, "first_sale_seq": F.min("first_fit").over(product_window)}
    )
    return materialize(
        opening_balances.select(
            *slice_key,
            "first_sale_seq",
            F.sum("sold").over(preceding_window).alias("sold_before")
        )
    )


def settle_requests(
    requests: DataFrame,
    catalog: DataFrame,
    tariffs: Tariffs,
    policy: RestockPolicy = SHOP_POLICY,
) -> DataFrame:
    """Return each request's outcome: the columns of `admit_requests` plus `old_stock`, `new_stock` and `restocked`.

    The requests are scanned three times: for sampling, for the slice totals and for the outcomes.
    """
    validated = validate_requests(requests, catalog, tariffs)
    opening_balances = _slice_opening_balances(validated).select(
        *validated.group, "first_sale_seq", "sold_before"
    )
    admitted = validated.transform(
        lambda df: _with_out_of_stock_reason(
            df.join(opening_balances, validated.group, "left")
        )
    )
    fulfilled_quantity = F.when(_not_rejected(), F.col("quantity")).otherwise(0)
    units_sold = F.col("sold")
    running_window = admitted.within_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        admitted.partitioned()
        .withColumn(
            "sold",
            null_to_zero("sold_before")
            + F.sum(fulfilled_quantity).over(running_window),
        )
        .withColumns(
            {
                "old_stock": policy.stock_after(units_sold - fulfilled_quantity),
                "new_stock": policy.stock_after(units_sold),
            }
        )
        .withColumn(
            "restocked",
            _not_rejected()
            & (F.col("new_stock") > F.col("old_stock") - fulfilled_quantity),
        )
        .drop("sold", "sold_before", SLICE)
    )


def stock_ledger(outcomes: DataFrame) -> DataFrame:
    """Return the stock before and after every valid request, including out-of-stock ones."""
    valid_requests = outcomes.where(_not_rejected() | (F.col("reason") == OUT_OF_STOCK))
    is_accepted = _not_rejected().alias("accepted")
    return valid_requests.select(
        "seq",
        *PRODUCT_KEY,
        "quantity",
        is_accepted,
        "old_stock",
        "new_stock",
        "restocked"
    )


def request_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each request's `outcome`, with prices and remaining stock if it was accepted."""
    source_columns = {
        "unit_price": "price",
        "production_price": "production_price",
        "warehouse_quantity": "new_stock",
    }
    accepted_values = (
        F.when(_not_rejected(), F.col(column)).alias(name)
        for name, column in source_columns.items()
    )
    return outcomes.select(
        "seq",
        "product",
        F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        *accepted_values
    )


def order_events(outcomes: DataFrame) -> DataFrame:
    """Return one priced event per accepted request, with the stock level after the order and any restock."""
    return (
        outcomes.where(_not_rejected())
        .withColumns(
            {"unit_price": F.col("price"), "warehouse_quantity": F.col("new_stock")}
        )
        .select("seq", *ORDER_EVENT_SCHEMA.names)
    )


def restock_events(outcomes: DataFrame) -> DataFrame:
    """Return one event per restock, with the stock before the triggering order and after both order and restock."""
    return (
        outcomes.where("restocked")
        .withColumnsRenamed(
            {
                "old_stock": "old_warehouse_quantity",
                "new_stock": "new_warehouse_quantity",
            }
        )
        .select(*RESTOCK_HISTORY_SCHEMA.names)
    )


def rejected_requests(admitted: DataFrame) -> DataFrame:
    """Return the rejected requests, with `available_stock` set for out-of-stock ones."""
    available_stock = F.when(
        F.col("reason") == OUT_OF_STOCK, F.col("warehouse_quantity")
    )
    return admitted.where(~_not_rejected()).withColumn(
        "available_stock", available_stock
    )


def with_units_sold(catalog: DataFrame, admitted: DataFrame) -> DataFrame:
    """Add `sold_units`, the total quantity of accepted requests, to every catalog row."""
    product_sales = (
        admitted.where(_not_rejected())
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("quantity").alias("sold_units"))
    )
    return catalog.join(product_sales, PRODUCT_KEY, "left").withColumn(
        "sold_units", null_to_zero("sold_units")
    )


def closing_stock(
    admitted: DataFrame, policy: RestockPolicy = SHOP_POLICY
) -> DataFrame:
    """Return the catalog rows of products with sales, with their stock after all requests."""
    product_sales = (
        admitted.where(_not_rejected())
        .groupBy(*CATALOG.names)
        .agg(F.sum("quantity").alias("sold"))
    )
    return product_sales.withColumn(
        "warehouse_quantity", policy.stock_after(F.col("sold"))
    ).drop("sold")
