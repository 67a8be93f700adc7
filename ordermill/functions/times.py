"""Date and time expressions in the shop's local time.

Timestamps are timezone-naive and are never converted through the session time zone, so an order at
02:30 keeps that time even if it falls in a daylight saving gap in the cluster's time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import TIME

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
_ISO_SECONDS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def parse_order_time(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` timestamp, returning null if the format or value is invalid."""
    return F.when(text.rlike(_ISO_SECONDS_PATTERN), text.try_cast(TIME))


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss`. Unlike `date_format`, this doesn't use the session time zone."""
    return F.replace(
        F.substring_index(time.cast("string"), ".", 1), F.lit(" "), F.lit("T")
    )


def order_date() -> Column:
    """Return the calendar date of `order_datetime`."""
    return F.col("order_datetime").cast("date")


def order_week() -> Column:
    """Return the Monday of the order's week."""
    return F.trunc(order_date(), "week")


def order_month() -> Column:
    """Return the first day of the order's month."""
    return F.trunc(order_date(), "month")


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name, such as `Monday`."""
    return F.date_format(date, "EEEE")


def local_epoch_micros(time: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00 local time."""
    elapsed = time - F.lit("1970-01-01").cast(TIME)
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("long")


def local_epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00 local time."""
    days = F.unix_date(time.cast("date")).cast("long")
    return ((days * 24 + F.hour(time)) * 60 + F.minute(time)) * 60 + F.second(time)


def latest_order_date(orders: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery. Analyses use it as the as-of date."""
    return orders.select(F.max(order_date())).scalar()
