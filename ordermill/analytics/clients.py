"""Client value, retention and identity. Clients are keyed by first and last name, except in identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import money_total
from ordermill.functions.money import line_revenue, ratio
from ordermill.functions.nulls import present
from ordermill.functions.text import lower_trim
from ordermill.functions.times import order_date, order_month
from ordermill.operators.components import connected_components
from ordermill.operators.ranking import with_global_row_number
from ordermill.operators.skew import salted_join
from ordermill.schemas import CLIENT_KEY
from ordermill.sources.scratch import materialize

RFM_LEVELS = 5
MIN_PHONE_DIGITS = 7


def client_activity(orders: DataFrame) -> DataFrame:
    """Compute `recency_days`, `order_count` and `total_revenue` per client, excluding orders with no timestamp."""
    clients = materialize(
        orders.where(present(*CLIENT_KEY, "order_datetime"))
        .groupBy(*CLIENT_KEY)
        .agg(
            F.max(order_date()).alias("last_date"),
            F.count("*").alias("order_count"),
            money_total(line_revenue()).alias("total_revenue"),
        )
    )
    recency = F.datediff(clients.select(F.max("last_date")).scalar(), "last_date")
    return clients.select(
        *CLIENT_KEY, recency.alias("recency_days"), "order_count", "total_revenue"
    )


def client_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the share of clients who rank strictly lower.

    Ranks are computed over distinct values and reduced to a minimum threshold per score. This avoids
    the skew that the many single-order clients would cause in a join or window.
    """
    clients = client_activity(orders)
    metrics = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("order_count").cast("double"),
        "spend_score": F.col("total_revenue"),
    }
    metric_values = clients.withColumns(metrics).unpivot(
        [], list(metrics), "name", "merit"
    )
    histogram = materialize(
        metric_values.groupBy("name", "merit").agg(F.count("*").alias("clients"))
    )

    # The three histograms are ranked together. Each sums to `total_clients`, so the modulo resets the count per metric.
    total_clients = F.col("everyone")
    clients_below = (F.col("through") - F.col("clients")) % total_clients
    thresholds = (
        with_global_row_number(histogram, ["name", "merit"], through=F.col("clients"))
        .withColumn("everyone", clients.select(F.count("*")).scalar())
        .groupBy(
            "name",
            (
                F.call_function("div", clients_below * RFM_LEVELS, total_clients) + 1
            ).alias("score"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = (
            F.when(metrics[name] >= row.lowest, row.score)
            for row in thresholds
            if row.name == name
        )
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return clients.withColumns({name: compute_score(name) for name in metrics})


def client_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, where a client's cohort is their first order month."""
    client_months = (
        orders.where(present(*CLIENT_KEY, "order_datetime"))
        .groupBy(*CLIENT_KEY, order_month().alias("month"))
        .agg(F.sum(line_revenue()).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*CLIENT_KEY))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = client_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_clients"),
        money_total("revenue").alias("total_revenue"),
    )
    cohort_size = F.min_by("active_clients", "months_since").over(
        Window.partitionBy("cohort_month")
    )
    retention = ratio(F.col("active_clients"), F.col("cohort_size")).alias("retention")
    return cohorts.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_clients",
        "cohort_size",
        retention,
        "total_revenue",
    )


def client_identity_groups(requests: DataFrame) -> DataFrame:
    """Group requests into connected components linked by shared emails and phone numbers.

    Each email or phone number is represented by its anchor, the first request that used it. The graph
    only links anchors, so it stays small regardless of how often a client orders.
    """
    anchored = materialize(_with_identity_anchors(requests))
    edges = (
        anchored.where(F.col("anchor") != F.col("phone_anchor"))
        .select("anchor", "phone_anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "anchor")
    members = materialize(
        anchored.groupBy("anchor")
        .agg(F.count("*").alias("requests"))
        .join(components, "anchor", "left")
        .withColumn("component", F.coalesce("component", "anchor"))
    )
    groups = members.groupBy("component").agg(
        F.min("anchor").alias("group_seq"), F.sum("requests").alias("group_size")
    )
    anchor_groups = salted_join(members, groups, ["component"], salt=["anchor"])
    return salted_join(anchored, anchor_groups, ["anchor"], salt=["seq"]).select(
        "seq", "group_seq", "group_size"
    )


def _with_identity_anchors(requests: DataFrame) -> DataFrame:
    """Return each request's `phone_anchor` and `anchor` (first non-null of email anchor, phone anchor and `seq`)."""
    digits = F.col("digits")
    contacts = materialize(
        requests.withColumn(
            "digits", F.regexp_replace("phone_number", "[^0-9]+", "")
        ).select(
            "seq",
            F.when(F.col("email").contains("@"), lower_trim("email")).alias("email"),
            F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits).alias("phone"),
        )
    )
    anchored = contacts
    for join_key in ("email", "phone"):
        first_seen = (
            contacts.where(present(join_key))
            .groupBy(join_key)
            .agg(F.min("seq").alias(f"{join_key}_anchor"))
        )
        anchored = salted_join(
            anchored,
            first_seen,
            [join_key],
            salt=["seq"],
            how="left",
            keyed_like=contacts,
        )
    return anchored.select(
        "seq",
        F.coalesce("email_anchor", "phone_anchor", "seq").alias("anchor"),
        "phone_anchor",
    )
