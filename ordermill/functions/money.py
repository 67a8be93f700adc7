"""Monetary amounts, ratios and rounding. Amounts stay decimal until they are reported."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT = Decimal("0.01")


def line_revenue() -> Column:
    """Return an order's revenue excluding shipping, or null if its price or quantity is null."""
    return F.col("unit_price") * F.col("quantity")


def line_cost() -> Column:
    """Return an order's production cost, or null if its production price or quantity is null."""
    return F.col("production_price") * F.col("quantity")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_money(value: Column) -> Column:
    """Round to two decimal places as NumPy and pandas do: scale the double, round half to even, scale back.

    Spark's `round` and `bround` use the decimal string representation instead, so they differ near ties.
    """
    return F.rint(value * 100) / 100


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")
