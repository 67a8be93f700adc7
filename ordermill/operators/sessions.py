"""Sessionization of each client's orders by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import line_revenue
from ordermill.functions.nulls import present
from ordermill.functions.times import local_epoch_seconds
from ordermill.schemas import CLIENT_KEY

SESSION_GAP_MINUTES = 30


def session_fragments(
    orders: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate each client's orders into tumbling windows of `gap_minutes`.

    Orders in one window always share a session. The row count per client is bounded by the time range
    regardless of order volume, which keeps the window partitions in `merge_sessions` small.
    """
    time_bucket = F.floor(
        local_epoch_seconds(F.col("order_datetime")) / (gap_minutes * 60)
    )
    return (
        orders.where(present(*CLIENT_KEY, "order_datetime"))
        .groupBy(*CLIENT_KEY, time_bucket.alias("interval"))
        .agg(
            F.min("order_datetime").alias("session_start"),
            F.max("order_datetime").alias("session_end"),
            F.count("*").alias("order_count"),
            F.sum(line_revenue()).alias("revenue"),
        )
        .drop("interval")
    )


def merge_sessions(
    stored_sessions: DataFrame,
    new_fragments: DataFrame,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Return the upserts and deletes that merge `new_fragments` into `stored_sessions`.

    Emits every session that contains a new fragment, and a tombstone (null `order_count`) for each stored
    session merged into one that starts earlier. A gap of exactly `gap_minutes` doesn't split a session.
    """
    fragments = new_fragments.withColumn("is_fresh", F.lit(True)).union(
        stored_sessions.select(*new_fragments.columns, F.lit(False))
    )
    client_window = Window.partitionBy(*CLIENT_KEY).orderBy("session_start", "is_fresh")
    previous_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("session_start") <= previous_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    session_boundary = F.when(
        ~F.coalesce(is_within_gap, F.lit(False)), F.col("session_start")
    )
    latest_boundary = F.max("opening").over(
        client_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sessionized = fragments.withColumn("opening", session_boundary).withColumn(
        "start", latest_boundary
    )

    measures = ["order_count", "revenue"]
    merged_start = F.col("start").alias("session_start")
    null_measures = [F.lit(None).alias(name) for name in measures]
    contribution = F.struct(
        merged_start, "session_end", *measures, F.col("is_fresh").alias("changed")
    )
    tombstone = F.struct(
        "session_start", "session_end", *null_measures, F.lit(True).alias("changed")
    )
    is_superseded = ~F.col("is_fresh") & (F.col("session_start") != F.col("start"))
    changes = F.when(is_superseded, F.array(contribution, tombstone)).otherwise(
        F.array(contribution)
    )
    return (
        sessionized.select(*CLIENT_KEY, F.inline(changes))
        .groupBy(*CLIENT_KEY, "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.max("changed").alias("changed"),
        )
        .where("changed")
        .drop("changed")
    )
