"""Market basket analysis. A basket is the set of product names ordered by one client on one date."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.nulls import present
from ordermill.functions.times import order_date
from ordermill.operators.itemsets import frequent_pairs, frequent_sets
from ordermill.operators.skew import salted_join
from ordermill.schemas import CLIENT_KEY
from ordermill.sources.scratch import materialize, materialize_all


def products_bought_together(orders: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift."""
    baskets = _Baskets(orders)
    products, items = baskets.as_numbers(min_baskets)
    pairs = materialize(frequent_pairs(items, min_baskets))

    enriched = pairs
    for side, other_side in (("a", "b"), ("b", "a")):
        details = products.select(
            F.col("item").alias(f"item_{side}"),
            F.struct("product", "baskets").alias(side),
        )
        enriched = salted_join(
            enriched,
            details,
            [f"item_{side}"],
            salt=[f"item_{other_side}"],
            keyed_like=pairs,
        )
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    lift = (
        F.col("baskets").cast("double")
        * baskets.count
        / first["baskets"]
        / second["baskets"]
    )
    return enriched.select(
        first["product"].alias("product_a"),
        second["product"].alias("product_b"),
        F.col("baskets").alias("pair_baskets"),
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
        lift.alias("lift"),
    )


def frequent_baskets(
    orders: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return all frequent itemsets of two or more products that meet both thresholds, as bundle candidates."""
    baskets = _Baskets(orders)
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    products, items = baskets.as_numbers(min_count)

    exploded_itemsets = materialize(frequent_sets(items, min_count)).withColumn(
        "item", F.explode("items")
    )
    named_itemsets = (
        salted_join(
            exploded_itemsets,
            products.select("item", "product"),
            ["item"],
            salt=["items"],
        )
        .groupBy("items", "baskets")
        .agg(F.sort_array(F.collect_list("product")).alias("products"))
    )
    return named_itemsets.select(
        "products",
        F.size("products").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        F.try_divide("baskets", F.lit(baskets.count)).alias("support"),
    )


class _Baskets:
    """Orders grouped into baskets. Most baskets contain a single product and only contribute to counts."""

    def __init__(self, orders: DataFrame):
        # Include the first name's length so that different name pairs can't concatenate to the same key.
        basket_key = F.concat_ws(
            ":", F.unix_date(order_date()), F.octet_length("first_name"), *CLIENT_KEY
        )
        valid_orders = orders.where(present(*CLIENT_KEY, "product", "order_datetime"))
        self._contents = materialize(
            valid_orders.select(basket_key.alias("visit"), "product").distinct()
        )
        self._sizes, self._products = materialize_all(
            self._contents.groupBy("visit").agg(F.count("*").alias("size")),
            self._contents.groupBy("product").agg(F.count("*").alias("baskets")),
        )
        self.count = self._sizes.count()

    def as_numbers(self, min_baskets: int) -> tuple[DataFrame, DataFrame]:
        """Return products in at least `min_baskets` baskets, and their (basket, item) ids in multi-product baskets.

        `item` ids are assigned in ascending order of the product's basket count (`baskets`).
        """
        row_id = F.monotonically_increasing_id()
        frequent_products = self._products.where(F.col("baskets") >= min_baskets)
        products, multi_item_baskets = materialize_all(
            frequent_products.orderBy("baskets", "product").withColumn("item", row_id),
            self._sizes.where(F.col("size") > 1).select(
                "visit", row_id.alias("basket")
            ),
        )
        basket_products = salted_join(
            self._contents, multi_item_baskets, ["visit"], salt=["product"]
        )
        items = salted_join(
            basket_products,
            products,
            ["product"],
            salt=["basket"],
            keyed_like=self._contents,
        )
        return products, materialize(items.select("basket", "item"))
