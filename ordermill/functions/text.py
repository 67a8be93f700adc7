"""String comparison and strict parsing of external input into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ordermill.functions.nulls import empty_as_null
from ordermill.functions.times import parse_order_time
from ordermill.schemas import INTEGER, MONEY, TEXT, TIME

EXPRESS_MODE = "same day"

_WHOLE_NUMBER = r"\A([+-]?\d+)(?:\.0*)?\z"
_WHOLE_CENTS = r"\A[+-]?(?=\.?\d)\d*(?:\.\d{0,2}0*)?\z"


def lower_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def is_express(mode: str = EXPRESS_MODE) -> Column:
    """Check whether `ship_mode` is the express mode. The comparison is case-insensitive but doesn't trim."""
    return F.lower("ship_mode") == mode.lower()


def parse_whole_number(text: Column) -> Column:
    """Parse an integer such as `3` or `3.0`, returning null for values that would need rounding."""
    return empty_as_null(F.regexp_extract(text, _WHOLE_NUMBER, 1)).try_cast(INTEGER)


def parse_money(text: Column) -> Column:
    """Parse a decimal amount, returning null unless it is a whole number of cents and fits a price column."""
    return F.when(text.rlike(_WHOLE_CENTS), text.try_cast(MONEY))


_PARSERS = {
    TEXT: empty_as_null,
    INTEGER: parse_whole_number,
    MONEY: parse_money,
    TIME: parse_order_time,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as one of the four supported column types, returning null if it is invalid."""
    return _PARSERS[data_type](text)
