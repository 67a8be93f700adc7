"""Build the product catalog and shipping tariffs from historical sales."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.aggregates import precise_mean
from ordermill.functions.money import is_finite, ratio, round_money
from ordermill.functions.nulls import present
from ordermill.operators.ranking import with_global_row_number
from ordermill.schemas import CATALOG, MONEY, PRODUCT_KEY, SHIP_TYPES
from ordermill.session import create_literal_df

# Opening stock as a multiple of the order limit, and production price as a share of the price.
STOCK_FACTOR = 100
COST_RATIO = 0.75

# Shipping prices per order: ship modes in order of first appearance, and ship types by name.
SHIP_MODE_PRICES = (3, 0, 7, 15)
SHIP_TYPE_PRICES = {"Courier": 10, "Parcel Machine": 0, "Pick-up Point": 0}

_VALUE_COLUMNS = [name for name in CATALOG.names if name not in PRODUCT_KEY]


class Tariffs(NamedTuple):
    """Shipping prices by ship mode and by ship type."""

    ship_modes: DataFrame
    ship_types: DataFrame


def with_unit_price(sales: DataFrame) -> DataFrame:
    """Add `price`, the line's amount per unit, or null if the quantity is 0."""
    return sales.withColumn("price", ratio(F.col("sales"), F.col("quantity")))


def product_stats(sales: DataFrame) -> DataFrame:
    """Return each product's maximum order quantity and the unweighted mean of its finite unit prices."""
    finite_price = F.when(is_finite(F.col("price")), F.col("price"))
    return (
        with_unit_price(sales.where(present(*PRODUCT_KEY)))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max("quantity").alias("max_order_quantity"),
            precise_mean(finite_price).alias("price"),
        )
    )


def price_catalog(
    stats: DataFrame, stock_factor: int = STOCK_FACTOR, cost_ratio: float = COST_RATIO
) -> DataFrame:
    """Convert `product_stats` output to catalog rows, deriving the production price from the rounded price."""
    # Cast to nine decimals first so floating-point error can't decide how an exact half cent is rounded.
    price = F.bround(F.col("price").try_cast("decimal(38,9)"), 2).try_cast(MONEY)
    return (
        stats.withColumn("price", price)
        .withColumn("warehouse_quantity", F.col("max_order_quantity") * stock_factor)
        .withColumn(
            "production_price",
            round_money(F.col("price").cast("double") * cost_ratio).try_cast(MONEY),
        )
        .select(*CATALOG.names)
    )


def build_catalog(
    sales: DataFrame, stock_factor: int = STOCK_FACTOR, cost_ratio: float = COST_RATIO
) -> DataFrame:
    """Build a catalog with one row per product in the sales lines."""
    return price_catalog(product_stats(sales), stock_factor, cost_ratio)


def distinct_ship_modes(sales: DataFrame) -> DataFrame:
    """Return each ship mode with the `seq` of its first line. `seq` may be of any orderable type."""
    return (
        sales.where(present("ship_mode"))
        .groupBy("ship_mode")
        .agg(F.min("seq").alias("first_seq"))
    )


def ship_mode_tariff(
    sales: DataFrame, prices: Sequence[float] | Mapping[str, float] = SHIP_MODE_PRICES
) -> DataFrame:
    """Assign prices to ship modes by order of first appearance or by name. Unmatched modes get a null price."""
    if isinstance(prices, Mapping):
        price_map = F.map_from_arrays(F.lit(list(prices)), F.lit(list(prices.values())))
        price = F.try_element_at(price_map, "ship_mode")
    else:
        price = F.try_element_at(F.lit(list(prices)), "position")
    modes = with_global_row_number(distinct_ship_modes(sales), ["first_seq"])
    return modes.withColumn("position", F.col("position").cast("int")).withColumn(
        "price", price.cast(MONEY)
    )


def ship_type_tariff(
    spark: SparkSession, prices: Mapping[str, float] = SHIP_TYPE_PRICES
) -> DataFrame:
    """Build the tariff for ship types (delivery locations), which don't appear in the sales data."""
    return create_literal_df(
        spark,
        [(name, Decimal(str(price))) for name, price in prices.items()],
        SHIP_TYPES,
    )


def merge_catalogs(live: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Upsert rebuilt prices and limits into the live catalog, recording the change type in `action`.

    Existing products keep their stock and any value that is missing from the rebuilt catalog.
    """
    old, new = F.col("old"), F.col("new")
    joined = _join_old_and_new(live, rebuilt)
    updated = _coalesce_values()
    merged = F.when(old.isNull(), new).otherwise(
        updated.withField("warehouse_quantity", old["warehouse_quantity"])
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(F.col("merged") == old, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("merged", merged).select(
        *PRODUCT_KEY, "merged.*", action.alias("action")
    )


def edit_catalog(live: DataFrame, edited: DataFrame) -> DataFrame:
    """Apply a manually edited catalog, recording the change type in `action`.

    Non-null edited values overwrite the live ones, including stock. Products missing from `edited`
    are marked as `removed`.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "removed")
        .when(old.isNull(), "inserted")
        .when(F.col("merged") == old, "unchanged")
        .otherwise("updated")
    )
    joined = _join_old_and_new(live, edited).withColumn("merged", _coalesce_values())
    return joined.select(*PRODUCT_KEY, "merged.*", action.alias("action"))


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    values = F.struct(*_VALUE_COLUMNS)
    return old.select(*PRODUCT_KEY, values.alias("old")).join(
        new.select(*PRODUCT_KEY, values.alias("new")), PRODUCT_KEY, "full"
    )


def _coalesce_values() -> Column:
    return F.struct(
        *(
            F.coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in _VALUE_COLUMNS
        )
    )
