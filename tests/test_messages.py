import gzip
import json
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordermill.operators.messages import ORDERS, decode, encode, valid_orders
from ordermill.plans.histories import republish
from ordermill.queries.histories import republish_histories
from ordermill.schemas import INTEGER, TEXT
from ordermill.sources.topics import FileBroker, from_kafka_records, to_kafka_records
from tests import builders
from tests.builders import payload
from tests.comparison import assert_rows, collect_sorted_rows
from tests.faults import stopping_at


def _build_payload_with_literal(field: str, literal: str) -> str:
    return payload(**{field: "@"}).replace('"@"', literal)


def test_decode_assigns_rejection_reasons(spark):
    # Synthetic, deliberately corrupted payloads.
    valid = payload()
    cases = {
        None: [
            valid,
            f" \n{valid}\t",
            payload(
                quantity=None,
                product="",
                date_of_order="soon",
                warehouse_quantity="many",
            ),
            payload(origin={"quantity": "nested"}, end_of_payload="any"),
            *(
                _build_payload_with_literal("note", text)
                for text in ("7" * 1200, f"-0.{'7' * 1200}e5", f'["{"7" * 1200}"]')
            ),
            *(
                _build_payload_with_literal("unit_price", text)
                for text in ("0e-400", "100e-4", "1.5" + "0" * 50)
            ),
            json.dumps(
                json.loads(valid), indent=2, sort_keys=True, separators=(" ,", " : ")
            ),
            *(
                payload(product=text)
                for text in ("7", "-1e5", "true", "null", "{}", "[1]", '"')
            ),
            *(
                _build_payload_with_literal("quantity", text)
                for text in ("-0", str(2**63 - 1), str(-(2**63)))
            ),
            *(
                _build_payload_with_literal("unit_price", text)
                for text in ("3", "0.05", "1.500", "1.25e1", "-9999999999.99", "0.0")
            ),
        ],
        "malformed": [
            *(
                None,
                "",
                "ping",
                "null",
                "7",
                '"text"',
                "[]",
                f"[{valid}]",
                valid[:-1],
                valid.replace('"', "'"),
            ),
            *(
                valid + suffix
                for suffix in (
                    " x",
                    "}",
                    ",",
                    "]",
                    valid,
                    f",{valid}",
                    ',{"end_of_payload":1}] junk',
                )
            ),
            *(
                _build_payload_with_literal("quantity", text)
                for text in ("NaN", "01", "1,")
            ),
        ],
        "missing_field": [
            "{}",
            valid.replace('"quantity"', '"Quantity"'),
            f'{{"order": {valid}, "product": 1}}',
        ],
        "wrong_type": [
            *(payload(product=value) for value in (1, -0.5, True, False, [], {})),
            _build_payload_with_literal("product", "1e999"),
            *(
                _build_payload_with_literal("unit_price", text)
                for text in ("29.359999999999999", '"NaN"', '""')
            ),
            payload(origin={"unit_price": 1.5}, unit_price=1.005),
            payload(origin={"unit_price": 1.5}, unit_price="@").replace(
                '"@"', "1.0000000000000000001"
            ),
            *(
                _build_payload_with_literal("unit_price", text)
                for text in ("1e-400", "1.0000000000000000001e0", f"1.{'0' * 1200}1")
            ),
            *(
                _build_payload_with_literal(field, "7" * 1200)
                for field in ("quantity", "unit_price", "product")
            ),
            *(
                _build_payload_with_literal("quantity", text)
                for text in ('"1"', "1.0", "1e2", "[1]", str(2**63))
            ),
            *(
                _build_payload_with_literal("unit_price", text)
                for text in ('"1.5"', "1.005", "1e-3", "1e400", "true")
            ),
            *(
                _build_payload_with_literal("unit_price", text)
                for text in ("10000000000", "10000000000.0", "10000000000.25")
            ),
        ],
    }
    expected = [
        (text, reason) for reason, payloads in cases.items() for text in payloads
    ]
    messages = builders.build_messages(spark, *(text for text, _ in expected))
    assert_rows(decode(messages, ORDERS).select("payload", "reason"), expected)


def _get_expected_rejection_reason(text: str) -> str | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def matches_type(value: object, data_type) -> bool:
        if value is None or data_type == TEXT:
            return value is None or isinstance(value, str)
        if data_type == INTEGER:
            return type(value) is int and -(2**63) <= value < 2**63
        return (
            type(value) in (int, Decimal)
            and abs(value) < 10**10
            and value * 100 % 1 == 0
        )

    try:
        event = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not event.keys() >= set(ORDERS.required):
        return "missing_field"
    return (
        None
        if all(
            matches_type(event[name], ORDERS.type_of(name)) for name in ORDERS.required
        )
        else "wrong_type"
    )


def test_decode_matches_json_module_on_single_character_mutations(spark):
    # Synthetic, deliberately corrupted payloads in the standard layout.
    fields = json.loads(
        payload(product='é "a"\\', quantity=10**18 - 1, unit_price=9_999_999_999.5)
    )
    original = json.dumps({name: fields.get(name) for name in ORDERS.event.names})
    edits = [
        (pos, delete_count, char)
        for pos in range(len(original))
        for delete_count in (0, 1)
        for char in ["", *'"\\09.e-,} \n']
    ]
    payloads = [
        original[:pos] + char + original[pos + delete_count :]
        for pos, delete_count, char in edits
    ]

    decoded = decode(builders.build_messages(spark, *payloads), ORDERS)
    assert_rows(
        decoded.select("payload", "reason"),
        [(text, _get_expected_rejection_reason(text)) for text in payloads],
    )
    valid_events = [
        json.loads(text, parse_float=Decimal)
        for text in payloads
        if _get_expected_rejection_reason(text) is None
    ]
    assert_rows(
        decoded.where("reason IS NULL").select("product", "quantity", "unit_price"),
        [
            (event["product"], event["quantity"], Decimal(f"{event['unit_price']:.2f}"))
            for event in valid_events
        ],
    )


def test_only_valid_timestamps_in_expected_format_are_parsed(spark):
    timestamps = {
        text: datetime.fromisoformat(text)
        for text in ("2025-03-09T02:30:00", "2024-02-29T23:59:59")
    }
    invalid = [
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "2025-1-1T0:0:0",
        "2025-01-01",
    ]
    invalid += [f"2025-01-01T00:00:00{suffix}" for suffix in ("Z", ".5", "\n")] + [
        "2025-01-01 00:00:00",
        "",
    ]
    timestamps |= dict.fromkeys(invalid)
    orders = valid_orders(
        builders.build_messages(
            spark, *(payload(date_of_order=text) for text in timestamps)
        )
    )
    assert_rows(
        orders.select("seq", "order_datetime"), enumerate(timestamps.values(), 1)
    )


def test_non_empty_strings_are_preserved_and_invalid_optional_fields_become_null(spark):
    message = payload(
        first_name="",
        last_name="NA",
        product=' "é"\n🌿 ',
        warehouse_quantity="7",
        ship_mode_price=1.5,
    )
    orders = valid_orders(
        builders.build_messages(spark, message),
        "warehouse_quantity",
        "ship_mode_price",
        "ship_type_price",
    )
    assert_rows(
        orders.select(
            "first_name",
            "last_name",
            "product",
            "warehouse_quantity",
            "ship_mode_price",
            "ship_type_price",
        ),
        [(None, "NA", ' "é"\n🌿 ', None, Decimal("1.5"), None)],
    )


def test_duplicate_json_keys_use_last_value(spark):
    message = '{"quantity": "many", "unit_price": 1, "product": [], ' + payload(
        quantity=2
    ).removeprefix("{")
    orders = valid_orders(builders.build_messages(spark, message))
    assert_rows(
        orders.select("quantity", "unit_price", "product"),
        [(2, Decimal(10), "Stapler")],
    )


def test_orders_round_trip_through_file_broker_and_publish_is_idempotent(
    spark, tmp_path
):
    orders = builders.orders(
        spark,
        {
            "product": '"a",\\\r\n \x00é🌿' * 3000,
            "order_datetime": datetime(2025, 3, 9, 2, 30),
        },
        {
            "first_name": None,
            "quantity": None,
            "unit_price": 0,
            "production_price": None,
            "order_datetime": None,
        },
    )
    broker = FileBroker(spark, str(tmp_path))
    broker.publish(ORDERS, encode(orders), 1, builders.NOON)
    broker.publish(ORDERS, encode(orders), 1, builders.NOON)
    received = valid_orders(broker.read(ORDERS)).where("published_at IS NOT NULL")
    assert_rows(received.drop("published_at"), collect_sorted_rows(orders))


def test_corrupt_line_in_topic_file_is_rejected_with_raw_content(spark, tmp_path):
    # Synthetic, deliberately truncated JSON line.
    line = '{"seq":1,"published_at":"2025-05-05T12:00:00","payload":{"product":"Stap'
    (tmp_path / ORDERS.name).mkdir()
    (tmp_path / ORDERS.name / "part.json").write_text(line)
    received = decode(FileBroker(spark, str(tmp_path)).read(ORDERS), ORDERS)
    assert_rows(received.select("payload", "reason"), [(line, "malformed")])


def test_republished_messages_match_history_rows(spark, data_dir):
    expected = {}
    for topic, table in (
        ("orders-topic", "order_history"),
        ("warehouse_topic", "restock_history"),
    ):
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            if "order_datetime" in row:
                timestamp = row.pop("order_datetime")
                row["date_of_order"] = timestamp and timestamp.isoformat()
            expected[topic, row.pop("seq")] = row

    messages = collect_sorted_rows(republish_histories(spark, data_dir))
    assert len(messages) == len(expected)
    assert {
        (topic, seq): json.loads(text, parse_float=Decimal)
        for topic, seq, text in messages
    } == expected


def test_republished_history_is_stored_as_gzipped_json_lines(spark, tmp_path):
    orders = builders.orders(spark, *({"product": f"Größe {n}"} for n in range(2000)))
    republish(orders, builders.restocks(spark), FileBroker(spark, str(tmp_path)))
    compressed = b"".join(
        part.read_bytes() for part in (tmp_path / ORDERS.name).glob("*/part-*")
    )
    lines = gzip.decompress(compressed).decode()
    products_by_seq = {
        message["seq"]: message["payload"]["product"]
        for message in map(json.loads, lines.splitlines())
    }
    assert products_by_seq == {n + 1: f"Größe {n}" for n in range(2000)}
    assert 5 * len(compressed) < len(lines)


def test_republish_sends_only_new_rows_after_interruption(spark, tmp_path):
    orders = builders.orders(spark, {}, {}, {})
    restocks = builders.restocks(spark)
    broker = FileBroker(spark, str(tmp_path))
    with stopping_at(f"{ORDERS.name}/history-", after=True):
        republish(orders.where("seq = 2"), restocks, broker)
    for _ in range(2):
        republish(orders, restocks, broker)
    assert_rows(broker.read(ORDERS).select("seq"), [(1,), (2,), (3,)])


def test_kafka_records_preserve_seq_or_derive_it_from_offset(spark):
    messages = builders.build_messages(spark, payload(product="é")).withColumn(
        "seq", F.lit(-5)
    )
    broker_fields = {
        "partition": F.lit(3),
        "offset": F.lit(2).cast("long"),
        "timestamp": F.current_timestamp(),
    }
    records = to_kafka_records(messages).withColumns(
        {"value": F.col("value").cast("binary"), **broker_fields}
    )
    headerless_records = records.withColumn("headers", F.lit(None))
    received = from_kafka_records(records.union(headerless_records)).select(
        "seq", "payload"
    )
    assert_rows(
        received, [(-5, payload(product="é")), (2 * 65536 + 3, payload(product="é"))]
    )
