"""Product rankings, ABC classification and price history."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions.aggregates import money_total, total
from ordermill.functions.money import line_revenue, ratio
from ordermill.functions.nulls import null_to_zero, present
from ordermill.functions.times import order_week
from ordermill.operators.facts import order_facts
from ordermill.operators.keys import compact_key
from ordermill.operators.pagerank import pagerank
from ordermill.operators.ranking import top_per_group, with_global_row_number
from ordermill.operators.reports import total_profit
from ordermill.operators.skew import SLICE, slice_by_sorting, slice_by_value
from ordermill.schemas import CLIENT_KEY, PRODUCT_KEY
from ordermill.sources.scratch import materialize

# A product is in class A (or B) if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def trending_products(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top `k` product names by week-over-week increase in units sold."""
    sales = orders.where(present("product", "order_datetime") & (F.col("quantity") > 0))
    weekly = sales.groupBy("product", order_week().alias("week_start")).agg(
        F.sum("quantity").alias("units")
    )
    window = Window.partitionBy("product").orderBy("week_start")
    sold_previous_week = F.lag("week_start").over(window) == F.date_sub("week_start", 7)
    growing_products = (
        weekly.withColumn(
            "previous_units",
            null_to_zero(F.when(sold_previous_week, F.lag("units").over(window))),
        )
        .withColumn("gain", F.col("units") - F.col("previous_units"))
        .where(F.col("gain") > 0)
    )
    top_products = top_per_group(
        growing_products, ["week_start"], [F.desc("gain"), "product"], k
    )
    return top_products.select(
        "week_start", "position", "product", "units", "previous_units", "gain"
    )


def top_products_per_sub_category(orders: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most profitable products per sub-category, breaking ties by ascending product name."""
    products = (
        order_facts(orders.where(present(*PRODUCT_KEY)))
        .groupBy(*PRODUCT_KEY)
        .agg(
            money_total("revenue").alias("total_revenue"),
            total_profit().alias("profit"),
        )
    )
    top_products = top_per_group(
        products, ["category", "sub_category"], [F.desc("profit"), "product"], k
    )
    profit = F.col("profit").cast("double")
    return top_products.select(
        "category", "sub_category", "position", "product", "total_revenue", profit
    )


def product_abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = F.col("revenue")
    cumulative_revenue = F.col("through")
    products = materialize(
        orders.where(present(*PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum(line_revenue()).alias("revenue"))
        .where(revenue > 0)
    )
    ranked = with_global_row_number(
        products.withColumn("descending", -revenue),
        ["descending", *PRODUCT_KEY],
        through=revenue,
    )
    grand_total = F.col("overall")
    scaled_preceding_revenue = (cumulative_revenue - revenue) * 100
    abc_class = (
        F.when(scaled_preceding_revenue < grand_total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "overall", products.select(F.sum("revenue")).scalar()
    ).select(
        *PRODUCT_KEY,
        revenue.cast("double").alias("total_revenue"),
        "position",
        ratio(cumulative_revenue, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def product_price_history(orders: DataFrame) -> DataFrame:
    """Return each product's price periods: maximal runs of consecutive orders (by arrival) at the same unit price.

    Runs are computed within each slice. Only runs at a slice boundary can extend into an adjacent
    slice, so only those are shuffled by product and merged.
    """
    sliced = slice_by_value(
        orders.where(present(*PRODUCT_KEY, "unit_price")), PRODUCT_KEY
    )
    single_order_runs = sliced.partitioned().withColumns(
        {
            "from_seq": F.col("seq"),
            "next_seq": F.lead("seq").over(sliced.within_slice),
            "previous_price": F.lag("unit_price").over(sliced.within_slice),
            "order_count": F.lit(1),
            "total_quantity": F.col("quantity"),
        }
    )
    runs = _merge_adjacent_runs(single_order_runs, sliced.group, sliced.within_slice)
    return _merge_runs_across_slices(materialize(runs)) if sliced.hot.slices else runs


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    is_boundary = (F.col(SLICE) > 0) & ~present("previous_price", "next_seq")
    window = Window.partitionBy(*PRODUCT_KEY).orderBy("from_seq")
    boundary_runs = runs.where(is_boundary).withColumns(
        {
            "next_seq": F.coalesce("next_seq", F.lead("from_seq").over(window)),
            "previous_price": F.coalesce(
                "previous_price", F.lag("unit_price").over(window)
            ),
        }
    )
    return _merge_adjacent_runs(boundary_runs, PRODUCT_KEY, window).unionByName(
        runs.where(~is_boundary).drop(SLICE)
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: list[str], window: WindowSpec
) -> DataFrame:
    """Merge consecutive runs that have the same unit price."""
    start_seq = F.when(
        ~F.col("unit_price").eqNullSafe(F.col("previous_price")), F.col("from_seq")
    )
    period = F.max(start_seq).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    periods = (
        runs.withColumn("period", period)
        .groupBy(*keys, "period")
        .agg(
            F.max_by("next_seq", "from_seq").alias("next_seq"),
            F.min("unit_price").alias("unit_price"),
            F.min_by("previous_price", "from_seq").alias("previous_price"),
            F.sum("order_count").alias("order_count"),
            total("total_quantity").alias("total_quantity"),
        )
    )
    return periods.withColumnRenamed("period", "from_seq")


def next_purchase_rank(orders: DataFrame) -> DataFrame:
    """Rank product names by PageRank over the transitions between each client's consecutive orders.

    There are nearly as many edges as orders, so edges use compact keys and product names are joined back last.
    """
    valid_orders = orders.where(present(*CLIENT_KEY, "product", "order_datetime"))
    product_names = materialize(valid_orders.select("product").distinct())
    node = compact_key(product_names, ["product"]).alias("node")
    purchases = valid_orders.select(*CLIENT_KEY, "order_datetime", "seq", node)
    edges = (
        slice_by_sorting(purchases, CLIENT_KEY, ["order_datetime", "seq"])
        .with_previous("node")
        .select(F.col("previous.node").alias("source"), F.col("node").alias("target"))
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return (
        product_names.select("product", node)
        .join(pagerank(product_names.select(node), edges), "node")
        .drop("node")
    )
