"""Encoding, validation and decoding of the two topics' JSON messages, for batch and streaming."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VariantType

from ordermill.functions.json_values import (
    FAST_PATH_TYPES,
    evaluate_once,
    is_null_or_type,
    passes_fast_type_check,
    is_whole_cents,
    parse_object,
    quote_numbers,
    truncate_long_numbers,
)
from ordermill.functions.nulls import all_of, empty_as_null
from ordermill.functions.times import ISO_SECONDS, parse_order_time
from ordermill.schemas import (
    MONEY,
    ORDER_SCHEMA,
    ORDER_EVENT_SCHEMA,
    RESTOCK_SCHEMA,
    TEXT,
    struct_of,
)

_FIELDS_COLUMN = "fields"
_MAX_NUMBER_LENGTH = 1000
_COLUMN_TO_FIELD = {"order_datetime": "date_of_order"}


@dataclass(frozen=True)
class Topic:
    """A topic with its event schema and the record schema of its history table."""

    name: str
    event: StructType
    record: StructType

    @property
    def required(self) -> list[str]:
        """The required message fields, one for each column of the history record."""
        return [_COLUMN_TO_FIELD.get(name, name) for name in self.record.names]

    def type_of(self, field: str) -> DataType:
        return self.event[field].dataType


ORDERS = Topic("orders-topic", ORDER_EVENT_SCHEMA, ORDER_SCHEMA)
RESTOCKS = Topic("warehouse_topic", RESTOCK_SCHEMA, RESTOCK_SCHEMA)


def encode(events: DataFrame) -> DataFrame:
    """Serialize events or history rows to `seq` and a JSON `payload` of all other columns, including nulls."""
    fields = [
        F.col(name).alias(_COLUMN_TO_FIELD.get(name, name))
        for name in events.columns
        if name != "seq"
    ]
    payload = F.to_json(
        F.struct(*fields),
        {"ignoreNullFields": "false", "timestampNTZFormat": ISO_SECONDS},
    )
    return events.select("seq", payload.alias("payload"))


def decode(
    messages: DataFrame, topic: Topic, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse payloads into the topic's history columns and add a rejection `reason`.

    The reason is the first of `malformed`, `missing_field` and `wrong_type` that applies, and null
    for a valid message. Explicit nulls and additional fields are accepted; empty strings and unparsable
    timestamps become null. `extra_fields` names optional event fields to decode as well; they are null
    if missing or of the wrong type.
    """
    fast_path_types = {
        name: FAST_PATH_TYPES[topic.type_of(name)] for name in topic.required
    }
    fields = parse_object(
        _parsable_payload(),
        struct_of(**fast_path_types, **dict.fromkeys(extra_fields, VariantType())),
    )
    # A generator is evaluated once. A plain column would be parsed again by every filter on it.
    parsed = messages.withColumn(_FIELDS_COLUMN, F.explode_outer(F.array(fields)))
    return parsed.select(
        *messages.columns,
        *(_history_value(column).alias(column.name) for column in topic.record),
        *(_optional_value(topic.event[name]).alias(name) for name in extra_fields),
        _rejection_reason(topic).alias("reason"),
    )


def _parsable_payload() -> Column:
    payload = F.col("payload")
    return F.when(
        F.octet_length(payload) > _MAX_NUMBER_LENGTH, truncate_long_numbers(payload)
    ).otherwise(payload)


def _history_value(column: StructField) -> Column:
    if column.name in _COLUMN_TO_FIELD:
        return parse_order_time(F.col(_FIELDS_COLUMN)[_COLUMN_TO_FIELD[column.name]])
    value = F.col(_FIELDS_COLUMN)[column.name].try_cast(column.dataType)
    return empty_as_null(value) if column.dataType == TEXT else value


def _optional_value(field: StructField) -> Column:
    return F.when(
        is_null_or_type(field.dataType, F.col(_FIELDS_COLUMN)[field.name]),
        _history_value(field),
    )


@cache
def _rejection_reason(topic: Topic) -> Column:
    """Return a message's first validation error. Cached to avoid rebuilding the large expression per micro-batch."""

    def find_first_error(variants: Column) -> Column:
        def all_match_type(data_type: DataType) -> Column:
            values = [
                variants[name]
                for name in topic.required
                if topic.type_of(name) == data_type
            ]
            return F.forall(
                F.array(*values), lambda value: is_null_or_type(data_type, value)
            )

        # `from_json` treats a field with a malformed string as missing, whereas `json_object_keys` returns null.
        return (
            F.when(
                variants.isNull() | F.json_object_keys(payload).isNull(), "malformed"
            )
            .when(
                F.exists(
                    F.array(*(variants[name] for name in topic.required)), F.isnull
                ),
                "missing_field",
            )
            .when(
                ~all_of(map(all_match_type, FAST_PATH_TYPES))
                | ~evaluate_once(raw_prices, all_whole_cents),
                "wrong_type",
            )
        )

    def all_whole_cents(prices: Column) -> Column:
        return F.forall(
            F.array(*(prices[name] for name in price_fields)), is_whole_cents
        )

    payload = _parsable_payload()
    price_fields = {
        name: TEXT for name in topic.required if topic.type_of(name) == MONEY
    }
    raw_prices = F.from_json(quote_numbers(F.col("payload")), struct_of(**price_fields))
    passes_fast_path = all_of(
        passes_fast_type_check(
            topic.type_of(name), name, F.col(_FIELDS_COLUMN), payload
        )
        for name in topic.required
    )
    variant_fields = parse_object(
        payload, struct_of(**dict.fromkeys(topic.required, VariantType()))
    )
    return F.when(passes_fast_path, None).otherwise(
        evaluate_once(variant_fields, find_first_error)
    )


def select_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the valid messages from the output of `decode`, without their payloads."""
    return decoded.where(F.col("reason").isNull()).drop("payload", "reason")


def select_invalid_messages(
    decoded: DataFrame, topic: Topic, *extra_columns: Column
) -> DataFrame:
    """Return the invalid messages from the output of `decode` as quarantine rows."""
    invalid = decoded.where(F.col("reason").isNotNull())
    return invalid.select(
        F.lit(topic.name).alias("topic"), "seq", "reason", "payload", *extra_columns
    )


def with_numbers_unquoted(messages: DataFrame, topic: Topic) -> DataFrame:
    """Convert quoted numbers such as `"3"` or `"12,50"` to JSON numbers. Ambiguous values are left unchanged."""
    numeric_fields = "|".join(
        name for name in topic.required if topic.type_of(name) != TEXT
    )
    pattern_prefix = rf'([{{,]\s*"(?:{numeric_fields})"\s*:\s*)"(-?\d+)'
    integers_unquoted = F.regexp_replace("payload", pattern_prefix + '"', "$1$2")
    return messages.withColumn(
        "payload",
        F.regexp_replace(
            integers_unquoted, pattern_prefix + r'[.,](\d\d?)"', "$1$2.$3"
        ),
    )


def valid_orders(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode valid order messages, including any `extra_fields` that the history table omits."""
    return select_valid_messages(decode(messages, ORDERS, extra_fields))


def valid_restocks(messages: DataFrame) -> DataFrame:
    """Decode valid restock messages."""
    return select_valid_messages(decode(messages, RESTOCKS))
