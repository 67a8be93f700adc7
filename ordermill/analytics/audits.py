"""Data quality checks for missing, duplicate, late or mispriced records in the order history and topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from ordermill.functions.aggregates import money_total, total
from ordermill.functions.money import line_revenue, ratio
from ordermill.functions.nulls import any_of, null_to_zero, present
from ordermill.functions.text import lower_trim
from ordermill.functions.times import order_date
from ordermill.operators.ledger import SHOP_POLICY, RestockPolicy
from ordermill.operators.ranking import with_global_row_number
from ordermill.operators.skew import HotKeys, salted_join, slice_by_value
from ordermill.schemas import (
    CLIENT_KEY,
    INTEGER,
    MONEY,
    ORDER_SCHEMA,
    PRODUCT_KEY,
    TEXT,
    TIME,
    struct_of,
)
from ordermill.session import create_literal_df
from ordermill.sources.scratch import materialize

# Required columns per revenue report. A report excludes orders with a null in any of them.
REVENUE_REPORT_KEYS = {
    "sales_by_product": ["product"],
    "revenue_by_product": ["product"],
    "sales_heatmap": ["order_datetime"],
    "revenue_by_day": ["order_datetime"],
    "client_stats": CLIENT_KEY,
    "revenue_by_sub_category": ["category", "sub_category"],
    "profit_by_product_category": PRODUCT_KEY,
}

_COLUMN_TYPES = {"text": TEXT, "integer": INTEGER, "money": MONEY, "time": TIME}


def history_quality_profile(orders: DataFrame) -> DataFrame:
    """Profile each order column: count nulls, distinct values (raw and lowercased/trimmed) and values <= 0."""

    def to_value_struct(field: StructField) -> Column:
        cols = (
            F.col(field.name) if dtype == field.dataType else F.lit(None).cast(dtype)
            for dtype in _COLUMN_TYPES.values()
        )
        aliased_cols = (
            col.alias(name) for name, col in zip(_COLUMN_TYPES, cols, strict=True)
        )
        return F.struct(F.lit(field.name).alias("column_name"), *aliased_cols)

    def is_of_type(*dtypes: DataType) -> Column:
        return F.col("column_name").isin(
            [field.name for field in ORDER_SCHEMA if field.dataType in dtypes]
        )

    counts = (
        orders.select(F.inline(F.array(*map(to_value_struct, ORDER_SCHEMA))))
        .groupBy("column_name", *_COLUMN_TYPES)
        .count()
    )
    has_value = any_of(map(present, _COLUMN_TYPES))
    row_count = F.col("count")
    profile = counts.groupBy("column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(~has_value, row_count)).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.count_distinct(lower_trim("text")).alias("folded_count"),
        F.sum(F.when((F.col("integer") <= 0) | (F.col("money") <= 0), row_count)).alias(
            "non_positive_count"
        ),
    )
    column_names = create_literal_df(
        orders.sparkSession,
        [[name] for name in ORDER_SCHEMA.names],
        struct_of(column_name=TEXT),
    )
    return column_names.join(profile, "column_name", "left").select(
        "column_name",
        *(
            null_to_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        F.when(is_of_type(TEXT), null_to_zero("folded_count")).alias("folded_count"),
        F.when(is_of_type(INTEGER, MONEY), null_to_zero("non_positive_count")).alias(
            "non_positive_count"
        ),
    )


def suspected_replays(orders: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier orders, such as those produced by a replay after a crash.

    A row hash first filters out orders that are certainly unique. The rest are compared on every order column.
    """
    hashed = orders.withColumn("digest", F.xxhash64(*ORDER_SCHEMA.names))
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().where(F.col("count") > 1)
    )
    hot_keys = HotKeys.measure(duplicate_hashes, ["digest"], weight="count")
    candidates = materialize(
        hot_keys.salted_join(hashed, duplicate_hashes, salt=["seq"], how="left_semi")
    )
    # Wrap the columns in a struct to make the comparison null-safe.
    order_struct = F.struct(*ORDER_SCHEMA.names).alias("order")
    sliced = slice_by_value(
        candidates.select("seq", "digest", order_struct), ["digest", "order"]
    )
    return (
        sliced.with_running(
            {"copy_number": F.lit(1)}, minima={"first_seq": F.col("seq")}
        )
        .where(F.col("copy_number") > 1)
        .select("seq", "first_seq", "copy_number", "order.*")
        .select(
            "seq",
            "first_seq",
            "copy_number",
            "product",
            line_revenue().cast("double").alias("revenue"),
        )
    )


def order_lateness(events: DataFrame) -> DataFrame:
    """Aggregate orders by calendar days from order date to publication, with the cumulative share of orders."""
    delays = materialize(
        events.where(present("order_datetime"))
        .groupBy(
            F.datediff(F.col("published_at").cast("date"), order_date()).alias(
                "days_late"
            )
        )
        .agg(
            F.count("*").alias("order_count"),
            money_total(line_revenue()).alias("total_revenue"),
        )
    )
    share = ratio(F.col("through"), delays.select(F.sum("order_count")).scalar())
    running_totals = with_global_row_number(
        delays, ["days_late"], through=F.col("order_count")
    )
    return running_totals.select(*delays.columns, share.alias("cumulative_share"))


def report_reconciliation(orders: DataFrame) -> DataFrame:
    """Return each revenue report's reported revenue, and the orders and revenue it drops due to null keys."""
    key_cols = sorted({name for keys in REVENUE_REPORT_KEYS.values() for name in keys})
    null_patterns = orders.groupBy(
        *(F.when(present(name), True).alias(name) for name in key_cols)
    ).agg(F.count("*").alias("orders"), F.sum(line_revenue()).alias("revenue"))
    report_totals = [
        F.struct(
            F.lit(report).alias("report"),
            money_total(F.when(present(*keys), F.col("revenue"))).alias(
                "reported_revenue"
            ),
            total(F.when(~present(*keys), F.col("orders"))).alias("dropped_orders"),
            money_total(F.when(~present(*keys), F.col("revenue"))).alias(
                "dropped_revenue"
            ),
        )
        for report, keys in REVENUE_REPORT_KEYS.items()
    ]
    return null_patterns.agg(F.array(*report_totals).alias("accounts")).select(
        F.inline("accounts")
    )


def stock_continuity_audit(
    events: DataFrame, catalog: DataFrame, policy: RestockPolicy = SHOP_POLICY
) -> DataFrame:
    """Detect lost or duplicate messages by checking each event's stock level against the product's previous event.

    `events` must include `warehouse_quantity`, which is dropped from the order history.
    """
    stock_levels = materialize(
        events.where(present(*PRODUCT_KEY, "quantity", "warehouse_quantity")).select(
            "seq",
            *PRODUCT_KEY,
            "quantity",
            F.col("warehouse_quantity").alias("reported_stock"),
        )
    )
    order_limits = catalog.where(present("max_order_quantity")).select(
        *PRODUCT_KEY, "max_order_quantity"
    )
    balance = F.try_subtract("previous_stock", "quantity")
    return (
        slice_by_value(stock_levels, PRODUCT_KEY)
        .join(order_limits)
        .with_previous("seq", "reported_stock")
        .withColumns(
            {
                "previous_seq": F.col("previous.seq"),
                "previous_stock": F.col("previous.reported_stock"),
            }
        )
        .withColumn(
            "expected_stock",
            F.when(
                balance < policy.reorder_point(), balance + policy.lot_size()
            ).otherwise(balance),
        )
        .where(
            present("previous_seq")
            & ~F.col("expected_stock").eqNullSafe(F.col("reported_stock"))
        )
        .select(
            "seq",
            *PRODUCT_KEY,
            "previous_seq",
            "previous_stock",
            "expected_stock",
            "reported_stock",
        )
    )


def order_price_audit(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find orders whose prices don't match the catalog or are below cost, reporting the first failed check."""
    catalog_prices = catalog.select(
        *PRODUCT_KEY,
        F.col("price").alias("catalog_price"),
        F.col("production_price").alias("catalog_cost"),
        F.lit(True).alias("listed"),
    )
    price = F.col("unit_price")
    cost = F.col("production_price")
    finding = (
        F.when(~present("listed"), "unknown_product")
        .when(
            ~present("unit_price", "production_price", "catalog_price", "catalog_cost"),
            "missing_price",
        )
        .when(price != F.col("catalog_price"), "price_differs")
        .when(cost != F.col("catalog_cost"), "cost_differs")
        .when(price < cost, "below_cost")
    )
    overcharge = (
        ((price - F.col("catalog_price")) * F.col("quantity"))
        .cast("double")
        .alias("overcharge")
    )
    order_prices = materialize(
        orders.select("seq", *PRODUCT_KEY, "quantity", price, cost)
    )
    return (
        salted_join(order_prices, catalog_prices, PRODUCT_KEY, salt=["seq"], how="left")
        .select(
            "seq",
            "product",
            finding.alias("finding"),
            price,
            cost,
            "catalog_price",
            overcharge,
        )
        .where(present("finding"))
    )
