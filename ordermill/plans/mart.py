"""Star schema for orders, giving dashboard tools the stable surrogate keys that the source data lacks."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.nulls import present
from ordermill.operators.arrivals import select_new_rows
from ordermill.operators.keys import compact_key
from ordermill.operators.ranking import with_global_row_number
from ordermill.operators.skew import salted_join
from ordermill.schemas import (
    CHECKOUT_CHOICES,
    CLIENT_KEY,
    INTEGER,
    ORDER_SCHEMA,
    PRODUCT_KEY,
    TEXT,
    struct_of,
)
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.stored import LogTable

# Maps each dimension's surrogate key column to its natural key columns.
DIMENSIONS = {
    "client_id": CLIENT_KEY,
    "product_id": PRODUCT_KEY,
    "checkout_id": CHECKOUT_CHOICES,
}

_MEASURES = ("order_datetime", "quantity", "unit_price", "production_price")
_FACT_SCHEMA = struct_of(
    **dict.fromkeys(["seq", *DIMENSIONS], INTEGER),
    **{name: ORDER_SCHEMA[name].dataType for name in _MEASURES},
)


class SalesMart:
    """One fact table and three dimension tables. Natural keys are null-safe, and surrogate keys never change."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.facts = LogTable(spark, f"{output}/facts", cluster_by=["seq"])
        self.facts.create(_FACT_SCHEMA)
        self.dimensions = {
            id_col: LogTable(spark, f"{output}/{id_col.removesuffix('_id')}")
            for id_col in DIMENSIONS
        }
        for id_col, table in self.dimensions.items():
            table.create(
                struct_of(
                    **{id_col: INTEGER}, **dict.fromkeys(DIMENSIONS[id_col], TEXT)
                )
            )

    def load(self, orders_df: DataFrame) -> None:
        """Loads orders with a new `seq`. Dimensions are written before facts, so an interrupted load can be retried."""
        with scratch_scope():
            if not (increment := select_new_rows(orders_df, self.facts, "orders")):
                return
            new_orders_df, progress = increment
            lookups = run_concurrently(
                self.spark,
                [partial(self._lookup, id_col, new_orders_df) for id_col in DIMENSIONS],
            )
            facts_df = keyed_df = new_orders_df.select(
                "seq", *_MEASURES, *(join_key for join_key, _ in lookups)
            )
            for id_col, (_, lookup_df) in zip(DIMENSIONS, lookups, strict=True):
                facts_df = salted_join(
                    facts_df,
                    lookup_df,
                    [f"{id_col}_key"],
                    salt=["seq"],
                    how="left",
                    keyed_like=keyed_df,
                )
            self.facts.append(
                facts_df.select(*_FACT_SCHEMA.names),
                progress,
                before_switch=_check_referential_integrity,
            )

    def _lookup(self, id_col: str, orders_df: DataFrame) -> tuple[Column, DataFrame]:
        """Returns a compact join key expression and a lookup table mapping it to the surrogate key.

        This avoids carrying the natural key's string columns through the fact join.
        """
        members_df = self._ids_for(id_col, orders_df).select("member.*", id_col)
        join_key = compact_key(members_df, DIMENSIONS[id_col]).alias(f"{id_col}_key")
        return join_key, materialize(members_df.select(join_key, id_col))

    def _ids_for(self, id_col: str, orders_df: DataFrame) -> DataFrame:
        """Inserts new dimension members with the next sequential surrogate keys.

        Returns each distinct `member` in the orders with its surrogate key.
        """
        table = self.dimensions[id_col]
        key_cols = DIMENSIONS[id_col]
        member = F.struct(*key_cols).alias("member")
        existing_df = table.read()
        members_df = materialize(
            orders_df.select(member)
            .distinct()
            .join(existing_df.select(member, id_col), "member", "left")
        )
        new_members_df = with_global_row_number(
            members_df.where(~present(id_col)).select("member.*"), key_cols
        )
        table.append(
            new_members_df.select(
                (F.col("position") + existing_df.count()).alias(id_col), *key_cols
            )
        )
        return members_df.where(present(id_col)).union(
            table.read_version().select(member, id_col)
        )


def _check_referential_integrity(facts: DataFrame) -> None:
    if orphan_count := facts.where(~present(*DIMENSIONS)).count():
        raise ValueError(
            f"{orphan_count} facts have no member in some dimension, so the load was discarded"
        )
