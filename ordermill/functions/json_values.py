"""Strict parsing and type validation of JSON objects.

A typed `from_json` is fast but lenient: it coerces any value to a string, rounds numbers, and can't
distinguish a missing field from an explicit null. Parsing a field as a VARIANT preserves those
distinctions but is several times slower. Objects therefore take the typed fast path first, and are
reparsed as variants only when it is inconclusive.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from ordermill.schemas import INTEGER, MONEY, TEXT

# The fast path parses money as a double because a decimal would also accept quoted numbers.
FAST_PATH_TYPES = {TEXT: TEXT, INTEGER: INTEGER, MONEY: DoubleType()}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The sentinel value is randomly generated per process, so a producer can't spoof it.
_END_MARK = "end_of_payload"
_END_VALUE = secrets.token_hex(16)
_MONEY_LIMIT = 10 ** (MONEY.precision - MONEY.scale)

# Leading characters and pattern of an object, array, boolean or number that was coerced to a string.
_OTHER_VALUE_STARTS = '{["tf-0123456789'
_OTHER_VALUE = r'\A(?:[\[{"]|(?:true|false|[-+.\dEe]+)\z)'

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"\A-?(\d+)\.?(\d*)[eE]?([-+]?\d*)\z"
# Matches a number in any field that has an exponent or more decimal places than the money type.
_HIGH_PRECISION_NUMBER = r":\s*+-?\d++(?:\.\d{3}|(?:\.\d++)?[eE])"
# Spark's parser fails on numbers of over 1,000 characters. Three runs of this many digits stay below that.
_MAX_DIGIT_RUN = 300

# Type names that `schema_of_variant` returns for a JSON null and for decimals that fit a price column.
_NULL = "VOID"
_PRICE_DECIMALS = r"\ADECIMAL\((?:\d,[012]|10,[012]|11,[12]|12,2)\)\z"


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse `text` with `schema`, returning null unless the entire string is exactly one JSON object.

    Spark stops after the first value and ignores trailing content, so the text is parsed as
    `[text, sentinel]` and the sentinel must be the second element.
    """

    def extract_payload(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)[_END_MARK] == _END_VALUE),
            F.get(values, 0),
        )

    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_MARK}":"{_END_VALUE}"}}]')
    )
    array_schema = ArrayType(StructType(list(schema)).add(_END_MARK, TEXT))
    return evaluate_once(
        F.from_json(wrapped_json, array_schema, _STRICT_JSON_OPTIONS), extract_payload
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating the expensive `expr` only once however often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def passes_fast_type_check(
    data_type: DataType, field_name: str, parsed: Column, text: Column
) -> Column:
    """Return true if the fast-path parse of `text` proves the field has `data_type`, otherwise false or null."""
    value = parsed[field_name]
    if data_type == TEXT:
        return ~(
            F.lit(_OTHER_VALUE_STARTS).contains(F.substring(value, 1, 1))
            & value.rlike(_OTHER_VALUE)
        )
    if data_type == MONEY:
        # A double loses precision beyond 15 digits, so check the raw text as well.
        return (F.abs(value) < _MONEY_LIMIT) & ~text.rlike(_HIGH_PRECISION_NUMBER)
    return value.isNotNull()


def is_null_or_type(data_type: DataType, variant: Column) -> Column:
    """Check whether the variant is an explicit null, or a text, integer or money value that casts losslessly."""
    variant_type = F.schema_of_variant(variant)
    if data_type == TEXT:
        return variant_type.isin("STRING", _NULL)
    if data_type == INTEGER:
        return variant_type.isin("BIGINT", _NULL)
    if data_type == MONEY:
        # Integers may overflow, and numbers with an exponent (parsed as doubles) may have too many decimal places.
        is_lossless = (
            variant.try_cast(MONEY)
            .cast("double")
            .eqNullSafe(variant.try_cast("double"))
        )
        return variant_type.rlike(_PRICE_DECIMALS) | (
            variant_type.isin("BIGINT", "DOUBLE", _NULL) & is_lossless
        )
    raise ValueError(f"Messages carry no values of type {data_type.simpleString()}")


def truncate_long_numbers(text: Column) -> Column:
    """Truncate overlong digit runs outside strings, so that an unused field can't make parsing fail."""
    return F.regexp_replace(
        text, rf'("{_STRING_BODY}"?)|(\d{{{_MAX_DIGIT_RUN}}})\d++', "$1$2"
    )


def quote_numbers(text: Column) -> Column:
    """Quote every number in a valid JSON string so it can be parsed without losing precision."""
    return F.regexp_replace(text, rf'"({_STRING_BODY})"|(-?\d[-+.\dEe]*+)', '"$1$2"')


def is_whole_cents(number: Column) -> Column:
    """Check whether a JSON number string has only zeros after the second decimal place. Null for null input."""
    integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER, group) for group in (1, 2, 3)
    )
    significant_digits = F.length(F.rtrim(F.concat(integer_part, fraction), F.lit("0")))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("double"))
    is_exact = (significant_digits - F.length(integer_part) - shift <= MONEY.scale) & (
        F.abs(shift) < _MAX_DIGIT_RUN / 2
    )
    return (significant_digits == 0) | is_exact
