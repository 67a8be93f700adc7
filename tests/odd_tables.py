"""Edge-case rows for every input table. All names, contact details and malformed messages are synthetic."""

import csv
import io
import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill import schemas
from ordermill.sources.workbooks import SALES_HEADERS
from tests import builders

# The last two names sort differently in code point order and UTF-16 order.
_EDGE_CASE_NAMES = [
    "Ada",
    "ada",
    " Ada",
    "NA",
    "",
    'a,"b"\\\r\n',
    "\uffee",
    "\U0001f33f",
]
_CATEGORY_PAIRS = [
    ("Office", "Tools"),
    ("Garden", "Tools"),
    ("Garden", "null"),
    ("\U0001f33f", " "),
    ("\uffee", "x"),
]
_PRODUCTS = [
    (*category_pair, name)
    for category_pair in _CATEGORY_PAIRS
    for name in ["Stapler", "stapler ", "7", *_EDGE_CASE_NAMES[5:]]
]
_PRICES = [
    Decimal(text) for text in ("0.00", "0.01", "0.46", "19.99", "-2.50", "99999999.99")
]
_STOCK_LEVELS = [-1, 0, 2, 99, 100, 301]
# Year boundaries, daylight saving transitions, a leap day, and a date long before the others.
_BOUNDARY_TIMESTAMPS = [
    "2024-12-29T23:30",
    "2024-12-31T23:30",
    "2025-03-09T01:30",
    "2024-11-03T00:30",
    "2024-02-29",
    "1969-12-31",
]
_VALUES_BY_COLUMN = {
    "first_name": _EDGE_CASE_NAMES,
    "last_name": ["Reed", "NA", ""],
    "address": ["1 Elm Row\nOakham", ""],
    "email": ["a@x.example", " A@X.example", "none", "b@x.example"],
    "phone_number": ["555 0100", "(555) 01-00", "12", "555 0199"],
    "quantity": [-2, 0, 1, 1, 1, 2, 3, 40],
    "sales": [0.0, 0.015, 0.46, 1.005, 19.99, -7.5, 1e-9, float("nan"), float("inf")],
    "method_of_payment": ["Card", "card", "Cash"],
    "ship_mode": [
        "Same Day",
        "Same Day",
        "SAME DAY",
        "Same Day ",
        "Economy",
        "Economy",
    ],
    "ship_type": ["Courier", "Courier", "Locker", "Locker", "Drone"],
    "max_order_quantity": [0, 1, 1, 2, 3, 40],
    **dict.fromkeys(
        [
            "price",
            "unit_price",
            "production_price",
            "ship_mode_price",
            "ship_type_price",
        ],
        _PRICES,
    ),
    **dict.fromkeys(
        ["warehouse_quantity", "old_warehouse_quantity", "new_warehouse_quantity"],
        _STOCK_LEVELS,
    ),
}
_HOT_PRODUCT = dict(zip(schemas.PRODUCT_KEY, _PRODUCTS[0], strict=True))
_HOT_CLIENT = {"first_name": "Ada", "last_name": "Reed"}
_NULL_FRACTION = 0.06


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in schemas.TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows with nulls, duplicates and boundary values. A hot product and a hot client each get a third."""
    rng = random.Random(seed)
    catalog = [
        _generate_row(rng) | dict(zip(schemas.PRODUCT_KEY, key, strict=True))
        for key in _PRODUCTS[:-3]
    ]
    catalog[0] |= {"max_order_quantity": 3, "warehouse_quantity": 1}
    return {
        "order_history": _generate_sequenced_rows(rng, 600),
        "restock_history": _generate_sequenced_rows(rng, 100),
        "order_requests": _generate_sequenced_rows(rng, 600),
        "past_sales": _generate_sequenced_rows(rng, 200),
        "order_messages": _generate_messages(
            rng, 300, schemas.ORDER_EVENT_SCHEMA.names
        ),
        "restock_messages": _generate_messages(rng, 300, schemas.RESTOCK_SCHEMA.names),
        "sales_workbooks": [
            {"path": f"{i}.xlsx", "content": _generate_workbook(rng, i)}
            for i in range(9)
        ],
        "order_log_files": [
            _generate_log_file(rng, i, schemas.ORDER_SCHEMA.names) for i in range(9)
        ],
        "restock_log_files": [
            _generate_log_file(rng, i, schemas.RESTOCK_SCHEMA.names) for i in range(9)
        ],
        "product_catalog": catalog,
        "ship_modes": [
            {"ship_mode": "Same Day", "price": _PRICES[3]},
            {"ship_mode": "Economy", "price": _PRICES[0]},
        ],
        "ship_types": [
            {"ship_type": "Courier", "price": _PRICES[2]},
            {"ship_type": "Locker", "price": _PRICES[0]},
        ],
    }


def _generate_row(rng: random.Random) -> dict:
    """Generate a row with a random value for every column across the tables."""
    timestamp = datetime.fromisoformat(rng.choice(_BOUNDARY_TIMESTAMPS))
    timestamp += timedelta(
        days=rng.choice([0, 0, 7, 28]),
        minutes=30 * rng.randrange(5),
        seconds=rng.randrange(2),
    )
    row = {name: rng.choice(values) for name, values in _VALUES_BY_COLUMN.items()}
    row |= dict(zip(schemas.PRODUCT_KEY, rng.choice(_PRODUCTS), strict=True))
    row |= {
        "order_datetime": timestamp,
        "date_of_order": timestamp.isoformat() if rng.random() < 0.9 else "yesterday",
    }
    for hot_key in (_HOT_PRODUCT, _HOT_CLIENT):
        row |= hot_key if rng.random() < 1 / 3 else {}
    return {
        name: None if rng.random() < _NULL_FRACTION else value
        for name, value in row.items()
    }


def _generate_sequenced_rows(rng: random.Random, count: int) -> list[dict]:
    """Generate unordered rows with 10% duplicates and sparse positive and negative `seq` values."""
    rows = [_generate_row(rng) for _ in range(count)]
    rows[: count // 10] = rng.choices(rows[-5:], k=count // 10)
    return [
        row | {"seq": seq}
        for row, seq in zip(
            rows, rng.sample(range(-(2**61), 2**61), count), strict=True
        )
    ]


def _generate_workbook(rng: random.Random, count: int) -> bytes:
    sheet_rows = [
        SALES_HEADERS,
        *(
            [row[name] for name in schemas.SALES_LINE.names]
            for row in _generate_sequenced_rows(rng, count)
        ),
    ]
    return (
        builders.build_workbook(
            builders.build_sheet_xml(dict(enumerate(sheet_rows, 1)))
        )
        if count
        else b"not a workbook"
    )


def _generate_log_file(rng: random.Random, count: int, fields: Sequence[str]) -> dict:
    content = io.StringIO()
    writer = csv.DictWriter(content, fields, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(
        row | {"order_datetime": row["date_of_order"]}
        for row in _generate_sequenced_rows(rng, count)
    )
    return {"path": f"{count}.csv", "content": content.getvalue()}


def _generate_messages(
    rng: random.Random, count: int, fields: Sequence[str]
) -> list[dict]:
    def build_payload(row: dict) -> str | None:
        event = {
            name: float(row[name]) if isinstance(row[name], Decimal) else row[name]
            for name in fields
        }
        if rng.random() < 0.7:
            return json.dumps(event)
        corrupt_field = rng.choice(fields)
        partial_event = {
            name: value
            for name, value in reversed(event.items())
            if name != corrupt_field
        }
        mistyped = [
            json.dumps(partial_event | {corrupt_field: value})
            for value in ("3", 1.005, True, {"a": [1]}, 2)
        ]
        all_quoted = json.dumps({name: str(value) for name, value in event.items()})
        return rng.choice(
            [
                None,
                "",
                "[]",
                json.dumps(event)[:-1],
                json.dumps(partial_event),
                all_quoted,
                *mistyped,
            ]
        )

    start = datetime(2025, 3, 9, 1, 30)
    ordered_rows = enumerate(
        sorted(_generate_sequenced_rows(rng, count), key=lambda row: row["seq"])
    )
    return [
        row
        | {
            "published_at": start + timedelta(seconds=20 * i),
            "payload": build_payload(row),
        }
        for i, row in ordered_rows
    ]
