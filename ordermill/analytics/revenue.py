"""Revenue by product hierarchy, month, week, day, checkout choice and shipping.

Orders are pre-aggregated by period, so window sizes depend on the number of periods rather than orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import money_total, total
from ordermill.functions.money import CENT, line_revenue, ratio
from ordermill.functions.nulls import null_to_zero, present
from ordermill.functions.times import (
    latest_order_date,
    order_date,
    order_month,
    order_week,
)
from ordermill.operators.catalog import Tariffs
from ordermill.operators.facts import BY_CHECKOUT, Grain, order_facts
from ordermill.operators.reports import mean_order_value, total_profit
from ordermill.schemas import CHECKOUT_CHOICES, CLIENT_KEY, PRODUCT_KEY
from ordermill.session import estimate_num_partitions


def _aggregate_category_revenue(orders: DataFrame, period: Column) -> DataFrame:
    valid_orders = orders.where(present("category", "order_datetime"))
    return valid_orders.groupBy("category", period).agg(
        total(line_revenue()).alias("revenue")
    )


def _total_revenue() -> Column:
    return F.col("revenue").cast("double").alias("total_revenue")


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, revenue, profit and margin by product (depth 3), sub-category, category and overall (0)."""
    grain = Grain("products", PRODUCT_KEY, ["orders", "revenue", "cost"])
    rollup = (
        grain.summarize(order_facts(orders.where(present(*PRODUCT_KEY))))
        .rollup(*PRODUCT_KEY)
        .agg(
            (len(PRODUCT_KEY) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("orders").alias("order_count"),
            money_total("revenue").alias("total_revenue"),
            total_profit().cast("double").alias("profit"),
        )
    )
    margin = ratio(F.col("profit"), F.col("total_revenue")).alias("margin")
    return rollup.select(
        "depth", *PRODUCT_KEY, "order_count", "total_revenue", "profit", margin
    )


def weekly_category_trend(orders: DataFrame) -> DataFrame:
    """Compute each category's weekly revenue, share of the weekly total and week-over-week growth."""
    weekly = _aggregate_category_revenue(orders, order_week().alias("week_start"))
    weekly_totals = weekly.groupBy("week_start").agg(
        F.sum("revenue").alias("week_revenue")
    )
    previous_week_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    revenue = F.col("revenue")
    previous_revenue = F.col("previous")
    return (
        weekly.withColumn(
            "previous", null_to_zero(F.sum("revenue").over(previous_week_window))
        )
        .join(weekly_totals, "week_start")
        .select(
            "category",
            "week_start",
            _total_revenue(),
            ratio(revenue, F.col("week_revenue")).alias("revenue_share"),
            previous_revenue.cast("double").alias("previous_revenue"),
            F.when(
                previous_revenue > 0,
                ratio(revenue - previous_revenue, previous_revenue),
            ).alias("growth"),
        )
    )


def revenue_moving_average(orders: DataFrame, days: int = 7) -> DataFrame:
    """Build a gap-filled daily revenue series per category, with a trailing average and running total."""
    date_window = Window.partitionBy("category").orderBy("order_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("order_date").over(date_window), 1), "order_date"
    )
    series = (
        _aggregate_category_revenue(orders, order_date().alias("order_date"))
        .withColumn("until", fill_end_date)
        .select(
            "category",
            "revenue",
            F.posexplode(F.sequence("order_date", "until")).alias(
                "offset", "order_date"
            ),
        )
        .withColumn(
            "revenue", F.when(F.col("offset") == 0, F.col("revenue")).otherwise(0)
        )
    )
    trailing_window = date_window.rowsBetween(1 - days, Window.currentRow)
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return series.select(
        "category",
        "order_date",
        _total_revenue(),
        ratio(
            F.sum("revenue").over(trailing_window), F.count("*").over(trailing_window)
        ).alias("moving_average"),
        F.sum("revenue")
        .over(cumulative_window)
        .cast("double")
        .alias("running_revenue"),
    )


def daily_revenue_anomalies(orders: DataFrame, tolerance: float = 5) -> DataFrame:
    """Flag daily revenue more than `tolerance` median absolute deviations from its category and weekday median."""
    weekday_window = Window.partitionBy("category", "weekday")
    # Whole cents and their medians are exactly representable as doubles, which avoids rounding error in the comparison.
    return (
        _aggregate_category_revenue(orders, order_date().alias("order_date"))
        .withColumns(
            {
                "weekday": F.weekday("order_date"),
                "cents": (F.col("revenue") * 100).cast("double"),
            }
        )
        .withColumn("usual", F.median("cents").over(weekday_window))
        .withColumn("deviation", F.abs(F.col("cents") - F.col("usual")))
        .withColumn("usual_deviation", F.median("deviation").over(weekday_window))
        .select(
            "category",
            "order_date",
            _total_revenue(),
            (F.col("usual") / 100).alias("usual_revenue"),
            (F.col("usual_deviation") / 100).alias("spread"),
            (F.col("deviation") > tolerance * F.col("usual_deviation")).alias(
                "is_anomaly"
            ),
        )
    )


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four additive effects.

    For products sold in both months, the volume effect is the change in units at the previous month's
    average price, and the price effect is the remainder. Products sold in only one of the two months
    count as gained or lost. Returns are excluded.
    """
    monthly = (
        orders.where(
            present(*PRODUCT_KEY, "order_datetime", "unit_price")
            & (F.col("quantity") > 0)
        )
        .groupBy(*PRODUCT_KEY, order_month().alias("month"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )

    def get_lagged(lag_months: int, col_name: str) -> Column:
        return F.max(F.when(F.col("age") == lag_months, F.col(col_name)))

    month_over_month = (
        monthly.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(*PRODUCT_KEY, F.add_months("month", "age").alias("order_month"))
        .agg(
            get_lagged(0, "revenue").alias("new"),
            get_lagged(1, "revenue").alias("old"),
            ratio(
                get_lagged(0, "units") - get_lagged(1, "units"), get_lagged(1, "units")
            ).alias("growth"),
        )
        .where(F.col("order_month") <= latest_order_date(orders))
    )
    current_revenue = F.col("new")
    previous_revenue = F.col("old")
    volume_effect = F.rint(
        (previous_revenue * 100).cast("double") * F.col("growth")
    ).cast("long") * F.lit(CENT)
    return month_over_month.groupBy("category", "order_month").agg(
        money_total(previous_revenue).alias("previous_revenue"),
        money_total(volume_effect).alias("volume_effect"),
        money_total(current_revenue - previous_revenue - volume_effect).alias(
            "price_effect"
        ),
        money_total(F.when(previous_revenue.isNull(), current_revenue)).alias(
            "gained_products_effect"
        ),
        money_total(F.when(current_revenue.isNull(), -previous_revenue)).alias(
            "lost_products_effect"
        ),
        money_total(current_revenue).alias("total_revenue"),
    )


def checkout_mix(orders: DataFrame) -> DataFrame:
    """Compute order count, distinct clients and average order value for every combination of checkout choices.

    A null choice means all values. A `cube` over the orders would shuffle each client once per combination.
    Instead, each client's few distinct choices are repartitioned by client once, then expanded and counted
    within the partition. Spark would size those partitions by their input, so the partition count is set
    explicitly from the maximum expanded row count.
    """
    valid_orders = orders.where(present(*CHECKOUT_CHOICES))
    client_choices = (
        valid_orders.where(present(*CLIENT_KEY))
        .select(*CLIENT_KEY, *CHECKOUT_CHOICES)
        .distinct()
    )
    num_partitions = estimate_num_partitions(
        orders.sparkSession, valid_orders.count() * 2 ** len(CHECKOUT_CHOICES)
    )
    expanded = _expand_grouping_sets(
        client_choices.repartition(num_partitions, *CLIENT_KEY)
    )
    client_counts = expanded.distinct().groupBy(*CHECKOUT_CHOICES).count()
    return (
        _expand_grouping_sets(BY_CHECKOUT.summarize(order_facts(valid_orders)))
        .unionByName(client_counts, allowMissingColumns=True)
        .groupBy(*CHECKOUT_CHOICES)
        .agg(
            F.sum("orders").alias("order_count"),
            total("count").alias("client_count"),
            mean_order_value().alias("avg_order_value"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per grouping set of the checkout choices, with null for omitted columns."""
    for col_name in CHECKOUT_CHOICES:
        df = df.withColumn(col_name, F.explode(F.array(col_name, F.lit(None))))
    return df


def shipping_revenue(events: DataFrame, tariffs: Tariffs) -> DataFrame:
    """Compare actual shipping revenue with the amount expected from the tariffs, per shipping mode and type.

    `events` must include `ship_mode_price` and `ship_type_price`, which are dropped from the order history.
    """
    group_cols = ["ship_mode", "ship_type"]
    charges = (
        events.where(present(*group_cols))
        .groupBy(*group_cols, "ship_mode_price", "ship_type_price")
        .agg(F.count("*").alias("orders"), F.sum(line_revenue()).alias("revenue"))
        .join(
            tariffs.ship_modes.select("ship_mode", F.col("price").alias("mode_tariff")),
            "ship_mode",
            "left",
        )
        .join(
            tariffs.ship_types.select("ship_type", F.col("price").alias("type_tariff")),
            "ship_type",
            "left",
        )
    )
    order_count = F.col("orders")
    mode_tariff = F.col("mode_tariff")
    type_tariff = F.col("type_tariff")
    has_price_mismatch = (F.col("ship_mode_price") != mode_tariff) | (
        F.col("ship_type_price") != type_tariff
    )
    off_tariff_count = F.when(
        present("mode_tariff", "type_tariff"),
        F.when(has_price_mismatch, order_count).otherwise(0),
    )
    return charges.groupBy(*group_cols).agg(
        F.sum(order_count).alias("order_count"),
        money_total("revenue").alias("goods_revenue"),
        money_total(
            order_count
            * (null_to_zero("ship_mode_price") + null_to_zero("ship_type_price"))
        ).alias("shipping_revenue"),
        F.sum(order_count * (mode_tariff + type_tariff))
        .cast("double")
        .alias("tariff_revenue"),
        F.sum(off_tariff_count).alias("off_tariff_orders"),
    )
