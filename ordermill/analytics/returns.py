"""Analysis of returns, which are stored in the order history as orders with a negative quantity."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import line_revenue
from ordermill.functions.nulls import present
from ordermill.functions.times import order_date
from ordermill.operators.skew import salted_join, slice_by_sorting
from ordermill.schemas import CLIENT_KEY
from ordermill.sources.scratch import materialize

RETURN_DAYS = 30

_CLIENT_PRODUCT_KEY = [*CLIENT_KEY, "product"]


def return_matches(orders: DataFrame, return_days: int = RETURN_DAYS) -> DataFrame:
    """Match each return to the client's most recent prior purchase of that product name, and assign a `finding`.

    The finding is the first match among `no_purchase`, `more_than_bought`, `dearer_than_bought` and `late`,
    defaulting to `ok`. `more_than_bought` compares the purchased quantity with the cumulative units returned
    since that purchase, regardless of those returns' findings. Orders with a null client, product or
    timestamp can't be matched and are excluded.
    """
    quantity = F.col("quantity")
    purchase = F.col("purchase")
    transactions = orders.where(
        present(*_CLIENT_PRODUCT_KEY, "order_datetime") & (quantity != 0)
    ).select("seq", *_CLIENT_PRODUCT_KEY, "order_datetime", "quantity", "unit_price")
    # Returns are rare, so filter to client/product pairs that have a return before sorting.
    return_keys = materialize(
        transactions.where(quantity < 0).select(*_CLIENT_PRODUCT_KEY).distinct()
    )
    candidates = materialize(
        salted_join(
            transactions,
            return_keys,
            _CLIENT_PRODUCT_KEY,
            salt=["seq"],
            how="left_semi",
        )
    )

    purchase_struct = F.when(
        quantity > 0,
        F.struct("order_datetime", "seq", "quantity", "unit_price", "returned"),
    )
    days_since_purchase = F.datediff(
        order_date(), purchase["order_datetime"].cast("date")
    )
    finding = (
        F.when(purchase.isNull(), "no_purchase")
        .when(
            F.col("returned") - purchase["returned"] > purchase["quantity"],
            "more_than_bought",
        )
        .when(F.col("unit_price") > purchase["unit_price"], "dearer_than_bought")
        .when(days_since_purchase > return_days, "late")
        .otherwise("ok")
    )
    sliced = slice_by_sorting(
        candidates, _CLIENT_PRODUCT_KEY, ["order_datetime", "seq"]
    )
    running_totals = sliced.with_running({"returned": F.when(quantity < 0, -quantity)})
    return (
        replace(sliced, rows=materialize(running_totals))
        .with_running(maxima={"purchase": purchase_struct})
        .where(quantity < 0)
        .select(
            "seq",
            *_CLIENT_PRODUCT_KEY,
            (-line_revenue()).cast("double").alias("refund"),
            purchase["seq"].alias("purchase_seq"),
            days_since_purchase.alias("days_kept"),
            finding.alias("finding"),
        )
    )
