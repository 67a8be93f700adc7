import csv
from decimal import Decimal

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordermill.operators import catalog
from ordermill.plans.catalog import (
    CatalogFolder,
    upsert_catalog,
    write_ship_mode_tariff,
)
from ordermill.schemas import PRODUCT_KEY
from ordermill.sources.csv_files import SHIP_MODES_CSV, read_dimension
from ordermill.sources.stored import KeyedTable
from tests import builders
from tests.comparison import assert_rows, collect_sorted_rows
from tests.faults import stopping_at


def test_prices_are_unweighted_means_of_valid_sales_lines(spark):
    lines = [
        ("Stapler", 20.0, 2),
        ("Stapler", 8.0, 1),
        ("Stapler", 5.0, 0),
        ("Stapler", float("inf"), 1),
        ("Stapler", float("nan"), 1),
        ("Stapler", None, 3),
        ("Cable", 0.46, 1),
        ("Cable", -1.84, -4),
        ("Half a cent", 2.67, 1),
        ("Half a cent", 2.68, 1),
        ("Unknown", None, None),
        (None, 1.0, 1),
    ]
    sales = builders.sales(
        spark, *(dict(zip(["product", "sales", "quantity"], line)) for line in lines)
    )
    assert_rows(
        catalog.build_catalog(sales).drop("category", "sub_category"),
        [
            ("Stapler", 3, Decimal("9.00"), 300, Decimal("6.75")),
            ("Cable", 1, Decimal("0.46"), 100, Decimal("0.34")),
            ("Half a cent", 1, Decimal("2.68"), 100, Decimal("2.01")),
            ("Unknown", None, None, None, None),
        ],
    )


def test_production_prices_match_numpy_rounding_for_prices_up_to_1000(spark):
    keys = {name: F.lit("x") for name in PRODUCT_KEY}
    stats = spark.range(1, 100_001).withColumns(
        {**keys, "price": F.col("id") / 100, "max_order_quantity": F.lit(1)}
    )
    prices = (
        catalog.price_catalog(stats)
        .select("price", "production_price")
        .toArrow()
        .to_pandas()
        .astype(float)
    )
    assert np.array_equal(
        prices["production_price"], np.round(prices["price"] * 0.75, 2)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_mean_price_rounds_half_to_even_for_high_volume_products(spark, partitions):
    amount = F.when(F.col("id") % 2 == 0, 1000.005).otherwise(1000.015)
    columns = {
        **dict.fromkeys(PRODUCT_KEY, amount.cast("string")),
        "sales": amount,
        "quantity": F.lit(1),
    }
    prices = catalog.build_catalog(
        spark.range(4_000_000, numPartitions=partitions).withColumns(columns)
    )
    assert_rows(
        prices.select("product", "price"),
        [("1000.005", Decimal("1000.00")), ("1000.015", Decimal("1000.02"))],
    )


def test_interrupted_export_preserves_previous_export(spark, tmp_path):
    output = CatalogFolder(spark, str(tmp_path))
    output.write_catalog(builders.catalog(spark, {"product": "Old"}))
    with stopping_at("catalog.csv"):
        output.write_catalog(builders.catalog(spark, {"product": "New"}))
    assert_rows(output.read_catalog().select("product"), [("Old",)])


def test_ship_modes_are_priced_by_first_appearance_or_by_name(spark):
    sales = builders.sales(
        spark, *({"ship_mode": mode} for mode in [None, "c", "a", "c", "b"])
    )
    by_position = catalog.ship_mode_tariff(sales, [1.5, 0])
    assert_rows(
        by_position,
        [("c", 2, 1, Decimal("1.5")), ("a", 3, 2, Decimal(0)), ("b", 5, 3, None)],
    )
    by_name = catalog.ship_mode_tariff(sales, {"b": 2}).select("ship_mode", "price")
    assert_rows(by_name, [("c", None), ("a", None), ("b", Decimal(2))])


def test_tariff_export_is_skipped_when_mode_and_price_counts_differ(
    spark, tmp_path, caplog
):
    output = CatalogFolder(spark, str(tmp_path))

    def export_tariff(modes: str) -> bool:
        sales = builders.sales(spark, *({"ship_mode": mode} for mode in modes))
        return write_ship_mode_tariff(catalog.ship_mode_tariff(sales), output)

    assert export_tariff("dcba")
    assert not export_tariff("abcde")
    assert "5 modes for 4 prices" in caplog.text
    (part_file,) = (tmp_path / "ship_modes.csv").glob("*.csv")
    assert part_file.read_text().splitlines() == [
        "Ship Mode,Price",
        "d,3.00",
        "c,0.00",
        "b,7.00",
        "a,15.00",
    ]


def test_csv_export_round_trips_special_characters_and_replaces_previous_export(
    spark, tmp_path
):
    names = [
        'Desk, 48" Oak',
        '"',
        '""',
        "a\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        " pad ",
        " ",
        "NA",
        "null",
        "#1",
        "小🌿",
    ]
    rows = [{"category": name, "product": name, "price": None} for name in names]
    input_catalog = builders.catalog(spark, *rows, {"sub_category": ""})
    output = CatalogFolder(spark, str(tmp_path))
    output.write_catalog(builders.catalog(spark, {"product": "Outdated"}))
    output.write_all(input_catalog, builders.tariffs(spark))

    assert_rows(
        output.read_catalog(),
        collect_sorted_rows(builders.catalog(spark, *rows, {"sub_category": None})),
    )
    output.verify_tariffs(builders.tariffs(spark))
    exported_categories = []
    for part_file in sorted(tmp_path.rglob("catalog.csv/*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            exported_categories += [
                record["Category"] for record in csv.DictReader(csv_file)
            ]
    assert exported_categories == sorted([*names, "Office"])


def test_export_from_previous_run_is_backed_up(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("left by somebody else")
    output = CatalogFolder(spark, str(tmp_path))
    output.write_catalog(builders.catalog(spark, {}))
    assert output.read_catalog().count() == 1
    backup_paths = tmp_path.glob("_replaced/catalog/*/catalog.csv")
    assert [path.read_text() for path in backup_paths] == ["left by somebody else"]


def test_reads_tariff_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "modes.csv").write_bytes(b"Ship Mode,Price\r\nSame Day,15\r\n")
    assert_rows(
        read_dimension(spark, str(tmp_path / "modes.csv"), SHIP_MODES_CSV),
        [("Same Day", Decimal(15))],
    )


@pytest.mark.parametrize(
    "content", ["Ship Type,Price\nCourier,1\n", "Ship Mode,Price\nSame Day,free\n"]
)
def test_read_dimension_fails_on_invalid_headers_or_values(spark, tmp_path, content):
    (tmp_path / "modes.csv").write_text(content)
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_dimension(spark, str(tmp_path / "modes.csv"), SHIP_MODES_CSV).collect()


def test_upsert_preserves_stock_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PRODUCT_KEY)
    table.seed(
        builders.catalog(
            spark,
            {"warehouse_quantity": None},
            {"product": "Idle"},
            {"product": "Unpriced"},
        )
    )
    sales = builders.sales(
        spark,
        {"sales": 12.0},
        {"product": "New"},
        {"product": "Unpriced", "quantity": None},
    )

    actions = dict(
        collect_sorted_rows(upsert_catalog(table, sales).select("product", "action"))
    )
    assert actions == {
        "Stapler": "updated",
        "New": "inserted",
        "Idle": "unchanged",
        "Unpriced": "unchanged",
    }
    assert_rows(
        upsert_catalog(table, sales).select("action").distinct(), [("unchanged",)]
    )
    assert_rows(
        table.read().select(
            "product", F.col("price").cast("int"), "warehouse_quantity"
        ),
        [
            ("Stapler", 12, None),
            ("New", 10, 100),
            ("Idle", 10, 200),
            ("Unpriced", 10, 200),
        ],
    )
