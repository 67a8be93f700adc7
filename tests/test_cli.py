from decimal import Decimal
from unittest.mock import MagicMock, call

import pytest

from ordermill import cli
from ordermill.cli import main
from ordermill.operators.messages import ORDERS, RESTOCKS, valid_orders
from ordermill.plans.catalog import CatalogFolder
from ordermill.plans.dashboard import Dashboard
from ordermill.plans.fulfilment import Fulfilment
from ordermill.plans.histories import Histories
from ordermill.schemas import ORDER_SCHEMA, RESTOCK_SCHEMA
from ordermill.sources.topics import FileBroker
from ordermill.sources.workbooks import SALES_HEADERS
from tests import builders
from tests.comparison import assert_rows, read_csv_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def _write(path, content: bytes) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content)


def _read_csv_column(export_path, column_name: str) -> list[str]:
    header, *rows = read_csv_rows(export_path)
    return [row[header.index(column_name)] for row in rows]


def _write_workbook(path, ship_modes: list[str]) -> None:
    rows = [
        SALES_HEADERS,
        *([mode, "Office", "Tools", "Stapler", 20, 2] for mode in ship_modes),
    ]
    _write(
        path,
        builders.build_workbook(builders.build_sheet_xml(dict(enumerate(rows, 1)))),
    )


def test_end_to_end_from_workbooks_and_legacy_logs_to_dashboard(spark, tmp_path, run):
    _write_workbook(
        tmp_path / "books/sales.xlsx", ["Standard", "Second", "First", "Same Day"]
    )
    _write(
        tmp_path / "logs/orders.csv",
        f"{','.join(ORDER_SCHEMA.names)}\nBo,Lane,Stapler,Office,Tools,1,4.0,3.0".encode(),
    )
    _write(
        tmp_path / "logs/restocks.csv",
        f"{','.join(RESTOCK_SCHEMA.names)}\nOffice,Tools,Stapler,3.0,1,50".encode(),
    )
    builders.requests(spark, {"quantity": 2}, {}).write.parquet(
        str(tmp_path / "requests")
    )

    for command in (
        "prepare-catalog @books @dims",
        "import-logs @logs @histories",
        "import-logs @logs @histories --restocks",
        "fulfil @requests @dims/catalog.csv @dims/ship_modes.csv @dims/ship_types.csv @served",
        "export-catalog @served @closing",
        "ingest @served/topics @histories",
        "compact @histories",
        "refresh @histories/orders @histories/restocks @dashboard",
    ):
        assert run(command) == 0, command

    dashboard = Dashboard(spark, str(tmp_path / "dashboard"))
    assert_rows(dashboard.read("sales_by_product"), [("Stapler", 4, 34.0, 4.0)])
    assert_rows(
        dashboard.read("warehouse_summary"), [("Office", "Tools", "Stapler", 2248, 7.5)]
    )
    assert_rows(
        CatalogFolder(spark, str(tmp_path / "closing"))
        .read_catalog()
        .select("warehouse_quantity"),
        [(2197,)],
    )


def test_live_tables_consume_fulfilment_events(spark, tmp_path, run):
    job = Fulfilment(
        str(tmp_path / "served"), builders.catalog(spark, {}), builders.tariffs(spark)
    )
    job.run(builders.requests(spark, {"quantity": 2}, {}))
    for table in ("live_stock", "restock_triggers"):
        assert run(f"follow {table} @served/topics @{table}") == 0
        assert run(f"export-live {table} @{table} @csv") == 0
    assert _read_csv_column(tmp_path / "csv/live_stock.csv", "live_stock") == ["2197"]
    assert _read_csv_column(tmp_path / "csv/restock_triggers.csv", "order_seq") == ["1"]


def test_stored_histories_are_merged_exported_and_republished_in_arrival_order(
    spark, tmp_path, run
):
    orders = Histories(spark, str(tmp_path / "histories")).orders
    for source, order in {
        "old": {"seq": 9, "unit_price": 4},
        "new": {"seq": 1},
    }.items():
        orders.catch_up(builders.orders(spark, order), source)
        assert run("top-up @histories @reports") == 0
    assert run("top-up @histories @reports") == 0
    assert run("export-logs @histories/orders @histories/restocks @logs") == 0
    assert run("republish @histories/orders @histories/restocks @topics") == 0

    assert read_csv_rows(tmp_path / "reports/csv/sales_by_product.csv")[1:] == [
        ["Stapler", "2", "14.0", "4.0"]
    ]
    assert _read_csv_column(tmp_path / "logs/orders.csv", "unit_price") == [
        "4.00",
        "10.00",
    ]
    received = valid_orders(FileBroker(spark, str(tmp_path / "topics")).read(ORDERS))
    assert_rows(
        received.select("seq", "unit_price"), [(1, Decimal(4)), (2, Decimal(10))]
    )


def test_skipped_tariff_export_fails_command_but_still_writes_catalog(tmp_path, run):
    _write_workbook(tmp_path / "books/sales.xlsx", ["Same Day"])
    assert run("prepare-catalog @books @dims") == 1
    assert {path.name for path in (tmp_path / "dims").glob("*.csv")} == {
        "catalog.csv",
        "ship_types.csv",
    }


def test_follow_logs_ingests_incrementally_into_both_histories(spark, tmp_path, run):
    _write(
        tmp_path / "orders/log.csv", f"{','.join(ORDER_SCHEMA.names)}\nAda\nBo".encode()
    )
    _write(
        tmp_path / "restocks/log.csv",
        f"{','.join(RESTOCK_SCHEMA.names)}\nOffice\n".encode(),
    )
    histories = Histories(spark, str(tmp_path / "histories"))
    for option, expected_order_count in (("", 1), ("--finished", 2)):
        assert run(f"follow-logs @orders @restocks @histories {option}") == 0
        assert (histories.orders.read().count(), histories.restocks.read().count()) == (
            expected_order_count,
            1,
        )


def test_kafka_ingest_subscribes_from_earliest_offsets_with_batch_limit(
    run, monkeypatch
):
    session = MagicMock()
    stubs = {
        "build_session": lambda **_: session,
        "Histories": MagicMock(),
        "ingest_topics": MagicMock(),
    }
    for name, stub in stubs.items():
        monkeypatch.setattr(cli, name, stub)
    assert run("ingest kafka://broker.example:9092 histories --max-batch 500") == 0

    session.readStream.format.assert_called_with("kafka")
    options = session.readStream.format.return_value.options
    options.assert_called_with(
        **{
            "kafka.bootstrap.servers": "broker.example:9092",
            "maxOffsetsPerTrigger": 500,
        }
    )
    assert options.return_value.load.call_args_list == [
        call(subscribe=topic.name, startingOffsets="earliest", includeHeaders=True)
        for topic in (ORDERS, RESTOCKS)
    ]


def test_file_topic_ingest_respects_batch_limit(spark, tmp_path, run):
    (tmp_path / "topics").mkdir()
    for seq in (1, 2):
        _write(
            tmp_path / f"topics/{ORDERS.name}/{seq}.json",
            f'{{"seq":{seq},"payload":{builders.payload()}}}'.encode(),
        )
    assert run("ingest @topics @histories --max-batch 1") == 0
    assert_rows(
        Histories(spark, str(tmp_path / "histories"))
        .orders.read()
        .groupBy("append")
        .count()
        .drop("append"),
        [(1,), (1,)],
    )


def test_named_query_result_is_saved_as_parquet(spark, data_dir, tmp_path, run):
    assert run(f"query orders_by_hour {data_dir} --save @hours") == 0
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 24
