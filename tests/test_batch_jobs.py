from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ordermill.operators import reports
from ordermill.operators.messages import ORDERS, RESTOCKS
from ordermill.operators.skew import salted_join
from ordermill.plans.dashboard import Dashboard
from ordermill.plans.fulfilment import Fulfilment, update_catalog_stock, saved_catalog
from ordermill.plans.incremental import DailyMetrics, ProductSales
from ordermill.plans.mart import SalesMart
from ordermill.plans.shop import ShopPipeline
from ordermill.sources.csv_files import CsvExporter
from ordermill.sources.stored import SourceProgress
from tests import builders
from tests.comparison import assert_rows, read_csv_rows, collect_sorted_rows
from tests.faults import stopping_at

REPORTS_BY_NAME = {report.name: report for report in reports.REPORTS}


def test_fulfilment_recovers_interrupted_run_before_processing_new_requests(
    spark, tmp_path
):
    def create_job() -> Fulfilment:
        return Fulfilment(
            str(tmp_path), builders.catalog(spark, {}), builders.tariffs(spark)
        )

    requests = builders.requests(
        spark, {"quantity": 2}, {"quantity": 9}, {"quantity": 1}
    )
    with stopping_at(ORDERS.name):
        create_job().run(requests.where("seq < 3"))
    create_job().run(requests)
    job = create_job()
    job.run(requests)

    orders, restocks = (job.broker.read_events(topic) for topic in (ORDERS, RESTOCKS))
    assert_rows(orders.select("seq", "warehouse_quantity"), [(1, 2198), (3, 2197)])
    assert_rows(restocks.select("seq", "old_warehouse_quantity"), [(1, 200)])
    assert_rows(job.rejects.read().select("seq", "reason"), [(2, "bad_quantity")])
    assert_rows(job.catalog.read().select("warehouse_quantity"), [(2197,)])


def test_catalog_stock_update_is_atomic_and_idempotent(spark, tmp_path):
    catalog_table = saved_catalog(spark, str(tmp_path))
    requests = builders.requests(spark, {})
    catalog_table.seed(builders.catalog(spark, {}))
    with stopping_at(catalog_table.folder.path):
        update_catalog_stock(catalog_table, requests, builders.tariffs(spark))
    assert_rows(catalog_table.read().select("warehouse_quantity"), [(200,)])
    for _ in range(2):
        update_catalog_stock(catalog_table, requests, builders.tariffs(spark))
    assert_rows(catalog_table.read().select("warehouse_quantity"), [(2199,)])


def test_late_and_duplicate_requests_are_processed_exactly_once(spark, tmp_path):
    requests = builders.requests(spark, {}, {}, {}, {})
    catalog = builders.catalog(spark, {})
    tariffs = builders.tariffs(spark)
    job = Fulfilment(str(tmp_path / "events"), catalog, tariffs)
    catalog_table = saved_catalog(spark, str(tmp_path / "stock"))
    catalog_table.seed(catalog)
    for batch in (requests.where("seq IN (1, 3)"), requests.union(requests)):
        job.run(batch)
        update_catalog_stock(catalog_table, batch, tariffs)
    events = job.broker.read_events(ORDERS).select("seq", "warehouse_quantity")
    assert_rows(events, [(1, 2199), (3, 2198), (2, 2197), (4, 2196)])
    assert_rows(catalog_table.read().select("warehouse_quantity"), [(2196,)])
    with pytest.raises(ValueError, match="no seq"):
        job.run(builders.requests(spark, {"seq": None}))


def test_catalog_change_preserves_stock_and_edit_is_applied_once(spark, tmp_path):
    requests = builders.requests(
        spark, {}, {}, {"product": "New"}, {}, {"product": "New"}, {}
    )
    new_catalog = builders.catalog(spark, {"price": 12}, {"product": "New"})
    edit = builders.catalog(spark, {"price": None, "warehouse_quantity": 500})
    runs = [
        (1, builders.catalog(spark, {}), None),
        (3, new_catalog, None),
        (5, new_catalog, edit),
        (6, new_catalog, edit),
    ]
    for last_seq, catalog, catalog_edit in runs:
        job = Fulfilment(str(tmp_path), catalog, builders.tariffs(spark))
        if catalog_edit:
            job.apply_edit(catalog_edit)
        job.run(requests.where(F.col("seq") <= last_seq))
    accepted = [(1, 10, 2199), (2, 12, 2198), (3, 10, 2199), (4, 12, 499), (6, 12, 498)]
    assert_rows(
        job.read_outcomes().select(
            "seq", "outcome", "unit_price", "warehouse_quantity"
        ),
        [
            (5, "unknown_product", None, None),
            *(
                (seq, "accepted", Decimal(price), stock)
                for seq, price, stock in accepted
            ),
        ],
    )


@pytest.mark.parametrize("collides", [False, True])
def test_facts_join_dimensions_on_hashed_key_unless_hashes_collide(
    spark, tmp_path, monkeypatch, collides
):
    if collides:
        monkeypatch.setattr(
            "ordermill.operators.keys._digest", lambda columns: F.xxhash64(columns[-1])
        )
    names = [(None, "A"), ("A", None), ("", "A"), (None, None), ("", "A")]
    orders = builders.orders(
        spark, *({"first_name": first, "last_name": last} for first, last in names)
    )
    mart = SalesMart(spark, str(tmp_path))
    with patch("ordermill.plans.mart.salted_join", wraps=salted_join) as join_spy:
        mart.load(orders)
    assert (
        any(
            "string" in call.args[0].schema.simpleString()
            for call in join_spy.call_args_list
        )
        == collides
    )
    clients = mart.facts.read().join(mart.dimensions["client_id"].read(), "client_id")
    assert_rows(
        clients.select("seq", "first_name", "last_name"),
        [(seq, *name) for seq, name in enumerate(names, 1)],
    )


def test_mart_preserves_surrogate_keys_and_orders_after_interrupted_load(
    spark, tmp_path
):
    orders = builders.orders(
        spark,
        {},
        {"first_name": None},
        {"first_name": ""},
        {"first_name": None, "product": "A"},
    )
    mart = SalesMart(spark, str(tmp_path))
    mart.load(orders.where("seq <= 2"))
    initial_facts = collect_sorted_rows(mart.facts.read())
    with stopping_at("facts"):
        mart.load(orders)
    for _ in range(2):
        mart.load(orders)

    joined = mart.facts.read()
    assert_rows(joined.where("seq <= 2"), initial_facts)
    for join_key, dimension in mart.dimensions.items():
        joined = joined.join(dimension.read(), join_key)
    assert_rows(joined.select(*orders.columns), collect_sorted_rows(orders))
    assert [dimension.read().count() for dimension in mart.dimensions.values()] == [
        3,
        2,
        1,
    ]


def test_exporter_restores_backup_after_crash(spark, tmp_path, monkeypatch):
    for version in (1, 2):
        CsvExporter(spark, str(tmp_path)).replace(
            "report", spark.range(version, version + 1, numPartitions=1)
        )
    with monkeypatch.context() as patcher, stopping_at("report.csv"):
        patcher.setattr(CsvExporter, "_restore", lambda *_: None)
        CsvExporter(spark, str(tmp_path)).replace("report", spark.range(1))
    assert not (tmp_path / "report.csv").exists()
    CsvExporter(spark, str(tmp_path))
    assert read_csv_rows(tmp_path / "report.csv") == [["id"], ["2"]]


def test_shop_pipeline_rerun_after_interruption_creates_no_duplicates(spark, tmp_path):
    inputs = builders.sales(spark, {"sales": 20.0, "quantity": 2}), builders.requests(
        spark, {"quantity": 2}, {}
    )
    with stopping_at(f"quarantine/{ORDERS.name}"):
        ShopPipeline(str(tmp_path), builders.tariffs(spark)).run(*inputs)
    pipeline = ShopPipeline(str(tmp_path), builders.tariffs(spark))
    assert pipeline.run(*inputs) == []
    assert_rows(
        pipeline.product_overview(),
        [("Office", "Tools", "Stapler", 22.5, 30.0, 7.5, 2198, 2198)],
    )
    assert pipeline.histories.quarantine(ORDERS).read().count() == 0


def test_reports_are_exported_sorted_and_registered_in_database(
    spark, tmp_path, at_any_size
):
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    dashboard = Dashboard(
        spark,
        str(tmp_path),
        "shop",
        [REPORTS_BY_NAME["revenue_by_product"], REPORTS_BY_NAME["orders_by_ship_type"]],
    )
    orders = builders.orders(
        spark, *({"product": name, "ship_type": name} for name in "cbca")
    )
    assert dashboard.refresh(orders, builders.restocks(spark)) == []

    revenue_rows = read_csv_rows(tmp_path / "csv/revenue_by_product.csv")
    assert revenue_rows == [
        ["product", "total_revenue"],
        ["a", "10.0"],
        ["b", "10.0"],
        ["c", "20.0"],
    ]
    assert [
        row[0] for row in read_csv_rows(tmp_path / "csv/orders_by_ship_type.csv")
    ] == ["ship_type", "c", "a", "b"]
    assert_rows(
        spark.table("shop.revenue_by_product"), [("a", 10.0), ("b", 10.0), ("c", 20.0)]
    )


def test_failed_report_keeps_previous_rows_and_does_not_block_other_reports(
    spark, tmp_path
):
    def revenue_by_product(facts):
        return reports.revenue_by_product(facts).where(
            F.assert_true(F.col("product") != "b", "simulated").isNull()
        )

    working_reports = [
        REPORTS_BY_NAME["revenue_by_product"],
        REPORTS_BY_NAME["sales_by_product"],
    ]
    reports_with_failure = [
        replace(working_reports[0], build=revenue_by_product),
        working_reports[1],
    ]
    orders = builders.orders(spark, {"product": "a"}, {"product": "b"})
    restocks = builders.restocks(spark)
    dashboard = Dashboard(spark, str(tmp_path), reports=reports_with_failure)
    assert dashboard.refresh(orders.where("seq = 1"), restocks) == []
    assert dashboard.refresh(orders, restocks) == ["revenue_by_product"]
    assert_rows(spark.table("dashboard_revenue_by_product"), [("a", 10.0)])
    assert len(read_csv_rows(tmp_path / "csv/revenue_by_product.csv")) == 2

    assert (
        Dashboard(spark, str(tmp_path), reports=working_reports).refresh(
            orders, restocks
        )
        == []
    )
    status = dashboard.status.read()
    assert_rows(
        status.where("report = 'revenue_by_product'").select(
            "refresh", "status", "visible_rows"
        ),
        [(1, "ok", 1), (2, "failed", 1), (3, "ok", 2)],
    )
    assert_rows(
        status.where("report = 'sales_by_product' AND refresh = 2").select(
            "visible_rows"
        ),
        [(2,)],
    )
    assert status.where(F.col("error").contains("simulated")).count() == 1


def test_product_sales_merge_is_idempotent_and_keeps_first_price(spark, tmp_path):
    report = ProductSales(spark, str(tmp_path))
    report.build(
        builders.orders(
            spark,
            {"seq": 50},
            {"product": "Cable", "unit_price": None},
            {"product": "Idle"},
        )
    )
    batch = builders.orders(
        spark,
        {"unit_price": 3},
        {"product": "Cable", "unit_price": 2},
        {"product": "New"},
    )
    for _ in range(2):
        report.merge(batch, SourceProgress("topic", 0))
    expected = [
        ("Stapler", 2, 13.0, 10.0),
        ("Cable", 2, 2.0, 2.0),
        ("Idle", 1, 10.0, 10.0),
        ("New", 1, 10.0, 10.0),
    ]
    assert_rows(report.read(), expected)


def test_backfill_writes_only_affected_dates(spark, tmp_path):
    def order_on_day(day: int, **fields) -> dict:
        return {"order_datetime": datetime(2025, 5, day), **fields}

    metrics = DailyMetrics(spark, str(tmp_path))
    metrics.build(builders.orders(spark, order_on_day(1), order_on_day(2)))
    late_orders = builders.orders(
        spark,
        order_on_day(2, quantity=2),
        order_on_day(3, unit_price=None),
        {"order_datetime": None},
    )
    for _ in range(2):
        metrics.merge(late_orders, SourceProgress("topic", 0))
    assert_rows(
        metrics.read(),
        [
            (date(2025, 5, 1), 1, 0, 10.0, 10.0, "kept"),
            (date(2025, 5, 2), 2, 1, 30.0, 15.0, "corrected"),
            (date(2025, 5, 3), 1, 1, 0.0, None, "new"),
        ],
    )
    assert metrics.table.read_version().count() == 2
