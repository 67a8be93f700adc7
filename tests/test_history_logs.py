import csv
import io
import random
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ordermill.plans.logs import (
    LOG_REPLACED,
    LOG_MODIFIED,
    LOG_TRUNCATED,
    ImportedLogs,
    export_log,
)
from ordermill.queries.histories import import_order_logs, import_restock_logs
from ordermill.schemas import INTEGER, ORDER_SCHEMA, RESTOCK_SCHEMA, TABLES, TEXT, TIME
from ordermill.session import create_literal_df
from ordermill.sources.csv_files import CsvExporter
from ordermill.sources.history import OrderHistoryTable
from ordermill.sources.history_logs import parse_log_files
from ordermill.sources.tables import NOT_READ_REASON
from tests import builders
from tests.comparison import assert_rows, read_csv_rows

HEADER = ",".join(ORDER_SCHEMA.names)


def _value(text: str, data_type):
    if data_type == TEXT:
        return text or None
    if data_type == TIME:
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        return (
            timestamp
            if timestamp.replace(tzinfo=None).isoformat(timespec="seconds") == text
            else None
        )
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    number = Decimal(text)
    if data_type == INTEGER:
        return int(number) if number == int(number) and abs(number) < 2**63 else None
    return (
        number if number * 100 == int(number * 100) and abs(number) < 10**10 else None
    )


def _parse_with_csv_module(
    path: str, content: str, schema=ORDER_SCHEMA
) -> Iterator[tuple]:
    records = filter(None, csv.reader(io.StringIO(content, newline="")))
    if next(records, None) == schema.names:
        for position, fields in enumerate(records, 1):
            padded = fields + [""] * len(schema)
            yield path, position, *(
                _value(text, column.dataType) for text, column in zip(padded, schema)
            )


def _files(spark, contents: dict[str, str]):
    return create_literal_df(spark, contents.items(), TABLES["order_log_files"])


def test_parsing_fuzzed_files_matches_csv_module(spark):
    # Synthetic, deliberately corrupted values.
    values = [
        "",
        " ",
        "NA",
        "a,b",
        '"',
        'say "x"',
        "\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "\n",
        " é🌿 ",
        "#",
        "x" * 20_000,
    ]
    values += [
        "3",
        "3.0",
        "3.5",
        "-0.10",
        "1.005",
        "1.500",
        ".5",
        "12345678901",
        "9" * 20,
        "3\n",
        "many",
    ]
    values += [
        "2025-03-09T02:30:00",
        "2025-02-30T00:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00Z",
    ]
    rng = random.Random(1)
    contents = {}
    for row_count in range(30):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(ORDER_SCHEMA.names)
        writer.writerows(
            rng.choices(values, k=rng.choice([0, 1, 5, 12, 12, 12, 14]))
            for _ in range(row_count)
        )
        contents[f"{row_count}.csv"] = buffer.getvalue() + rng.choice(
            ["", "Ada,Re", 'Ada,"cut, off']
        )

    expected = [
        row
        for path, content in contents.items()
        for row in _parse_with_csv_module(path, content)
    ]
    assert_rows(parse_log_files(_files(spark, contents), ORDER_SCHEMA), expected)


@pytest.mark.parametrize(
    ("query", "table", "schema"),
    [
        (import_order_logs, "order_log_files", ORDER_SCHEMA),
        (import_restock_logs, "restock_log_files", RESTOCK_SCHEMA),
    ],
)
def test_parsing_sample_logs_matches_csv_module(
    spark, large_data_dir, query, table, schema
):
    files = pq.read_table(f"{large_data_dir}/{table}.parquet").to_pylist()
    expected = [
        row for file in files for row in _parse_with_csv_module(**file, schema=schema)
    ]
    assert_rows(query(spark, large_data_dir), expected)


def test_export_limits_records_per_file_and_preserves_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ordermill.plans.logs.RECORDS_PER_LOG_FILE", 2)
    orders = builders.orders(
        spark, *({"seq": -i, "first_name": str(i)} for i in range(5))
    )
    export_log(orders, "orders", CsvExporter(spark, str(tmp_path)))
    assert (
        max(
            len(part.read_text().splitlines())
            for part in tmp_path.glob("orders.csv/*.csv")
        )
        == 1 + 2
    )
    assert [row[0] for row in read_csv_rows(tmp_path / "orders.csv")] == [
        "first_name",
        *"43210",
    ]


def test_import_is_idempotent_and_preserves_file_order(spark, tmp_path):
    initial_files = {
        "c.csv": f"\ufeff{HEADER}\nCy",
        "b.csv": f"{HEADER}\nAda\nBo\n",
        "other.csv": f"{HEADER},more\nEd",
    }
    imported = ImportedLogs(spark, str(tmp_path / "logs"))
    history = OrderHistoryTable(spark, str(tmp_path / "history"))
    for contents in (initial_files, initial_files | {"a.csv": f"{HEADER}\nDi"}):
        imported.add(_files(spark, contents))
        imported.append_to(history)

    assert_rows(imported.skipped_files.read(), [("other.csv", "unexpected header")])
    assert [row.first_name for row in history.arrivals().orderBy("seq").collect()] == [
        "Ada",
        "Bo",
        "Cy",
        "Di",
    ]


def test_incremental_import_has_no_duplicate_or_partial_records(spark, tmp_path):
    full_content = f'{HEADER}\r\nAda\r\n"B\no"\nCy'
    polls = [
        (HEADER, "no header yet"),
        (f"{HEADER}\r\nAda\r", None),
        (f'{HEADER}\r\nAda\r\n"B\n', None),
        (full_content, None),
        (f"{HEADER}\nAda\n", LOG_TRUNCATED),
        (f"{HEADER}\nAda\nBob\nCy\n", LOG_MODIFIED),
    ]
    imported = ImportedLogs(spark, str(tmp_path / "logs"))
    history = OrderHistoryTable(spark, str(tmp_path / "history"))
    for content, reason in polls:
        imported.add(_files(spark, {"orders.csv": content}), finished=False)
        assert_rows(
            imported.skipped_files.read(), [("orders.csv", reason)] if reason else []
        )
    imported.append_to(history)
    for content in (full_content, f"{HEADER}\nDi"):
        imported.add(_files(spark, {"orders.csv": content}))
    imported.append_to(history)

    assert_rows(imported.skipped_files.read(), [("orders.csv", LOG_REPLACED)])
    expected = [("Ada", 1, 3), ("B\no", 2, 4), ("Cy", 3, 7), ("Di", 1, 8)]
    assert_rows(imported.read().select("first_name", "position", "poll"), expected)
    assert [row.first_name for row in history.arrivals().orderBy("seq").collect()] == [
        name for name, *_ in expected
    ]


def test_every_file_in_folder_is_imported_or_reported_as_skipped(spark, tmp_path):
    ignored_files = ["_q1.csv", ".hidden/a.csv", "notes.txt"]
    for name in ["a.csv", "B.CSV", "_year=2023/c.csv", "empty.csv", *ignored_files]:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(
            "" if name == "empty.csv" else f"{HEADER}\nAda"
        )
    imported = ImportedLogs(spark, str(tmp_path / "logs"))
    imported.add_folder(str(tmp_path / "in"))
    assert_rows(
        imported.read().select("path"), [("a.csv",), ("B.CSV",), ("_year=2023/c.csv",)]
    )
    assert_rows(
        imported.skipped_files.read(),
        [("empty.csv", "empty"), *((name, NOT_READ_REASON) for name in ignored_files)],
    )


def test_import_preserves_order_beyond_1000_part_files(spark, tmp_path):
    parts = [(0, i) for i in range(1003)] + [(99_999, 0), (100_000, 0)]
    files = {
        f"part-{task:05d}-3f-c7-c{file:03d}.csv": f"{HEADER}\n{row}"
        for row, (task, file) in enumerate(parts)
    }
    imported = ImportedLogs(spark, str(tmp_path / "logs"))
    history = OrderHistoryTable(spark, str(tmp_path / "history"))
    imported.add(_files(spark, files))
    imported.append_to(history)
    assert [
        int(row.first_name) for row in history.arrivals().orderBy("seq").collect()
    ] == list(range(len(parts)))
