"""Catalog jobs that build fulfilment's CSV inputs from sales workbooks and apply later updates."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.catalog import (
    SHIP_MODE_PRICES,
    Tariffs,
    build_catalog,
    merge_catalogs,
    ship_mode_tariff,
    ship_type_tariff,
    with_unit_price,
)
from ordermill.schemas import PRODUCT_KEY
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import (
    CATALOG_CSV,
    SHIP_MODES_CSV,
    SHIP_TYPES_CSV,
    CsvExporter,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.stored import KeyedTable, VersionedTable
from ordermill.sources.workbooks import (
    decode_workbooks,
    read_workbook_files,
    get_sales_lines,
    get_skipped_workbooks,
)

log = logging.getLogger(__name__)


class CatalogFolder:
    """Output folder holding the catalog and tariff CSV exports and their source sales lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.exports = CsvExporter(spark, path)
        self.decoded = VersionedTable(spark, f"{path}/sales")
        self.skipped_files = VersionedTable(spark, f"{path}/skipped_files")

    def write_catalog(self, catalog: DataFrame) -> None:
        """Overwrite the catalog export, sorted by product."""
        self.exports.replace_dimension(CATALOG_CSV, catalog.orderBy(*PRODUCT_KEY))

    def write_all(self, catalog: DataFrame, tariffs: Tariffs) -> None:
        """Overwrite the catalog export and both tariff exports."""
        export_tasks = [
            lambda: self.write_catalog(catalog),
            lambda: self.exports.replace_dimension(SHIP_MODES_CSV, tariffs.ship_modes),
            lambda: self.exports.replace_dimension(SHIP_TYPES_CSV, tariffs.ship_types),
        ]
        run_concurrently(self.spark, export_tasks)

    def read_sales(self) -> DataFrame:
        return get_sales_lines(self.decoded.read())

    def read_catalog(self) -> DataFrame:
        return self.exports.read_dimension(CATALOG_CSV)

    def read_tariffs(self) -> Tariffs:
        return Tariffs(
            self.exports.read_dimension(SHIP_MODES_CSV),
            self.exports.read_dimension(SHIP_TYPES_CSV),
        )

    def verify_tariffs(self, expected: Tariffs) -> None:
        """Read both tariffs back and raise `ValueError` if an expected price is missing or different."""
        expected_df, actual_df = (
            DataFrame.union(*tariffs).fillna("")
            for tariffs in (expected, self.read_tariffs())
        )
        if not expected_df.exceptAll(actual_df).isEmpty():
            raise ValueError(
                f"The tariffs in {self.exports.folder.path} differ from those that were exported"
            )


def load_sales(files: DataFrame, output: CatalogFolder) -> DataFrame:
    """Store and return the sales lines of workbooks given as `path` and `content`, recording skipped files."""
    output.decoded.replace(with_unit_price(decode_workbooks(files)))
    output.skipped_files.replace(get_skipped_workbooks(output.decoded.read()))
    return output.read_sales()


def write_ship_mode_tariff(
    tariff: DataFrame, output: CatalogFolder, prices: Sequence[float] = SHIP_MODE_PRICES
) -> bool:
    """Export a tariff whose prices were assigned by position, and return whether it was written.

    If the mode and price counts differ, the mapping is ambiguous, so an error is logged
    and any existing tariff is left in place.
    """
    mode_count = tariff.count()
    if mode_count != len(prices):
        log.error(
            "The ship-mode tariff is withheld: the sales have %d modes for %d prices",
            mode_count,
            len(prices),
        )
        return False
    output.exports.replace_dimension(
        SHIP_MODES_CSV, tariff.coalesce(1).sortWithinPartitions("position")
    )
    return True


def prepare_catalog(
    files: DataFrame,
    output: CatalogFolder,
    mode_prices: Sequence[float] = SHIP_MODE_PRICES,
) -> bool:
    """Build the catalog and both tariffs from workbooks. Return False if the ship-mode tariff was skipped."""
    sales = load_sales(files, output).withColumn("seq", F.struct("path", "sheet_row"))
    export_tasks = [
        lambda: write_ship_mode_tariff(
            ship_mode_tariff(sales, mode_prices), output, mode_prices
        ),
        lambda: output.exports.replace_dimension(
            SHIP_TYPES_CSV, ship_type_tariff(output.spark).coalesce(1)
        ),
        lambda: output.write_catalog(build_catalog(sales)),
    ]
    tariff_written, *_ = run_concurrently(output.spark, export_tasks)
    return tariff_written


def prepare_catalog_from_folder(
    spark: SparkSession, workbooks_path: str, output: str
) -> bool:
    """Run `prepare_catalog` on a folder of `.xlsx` files."""
    return prepare_catalog(
        read_workbook_files(spark, workbooks_path), CatalogFolder(spark, output)
    )


def upsert_catalog(catalog_table: KeyedTable, sales: DataFrame) -> DataFrame:
    """Merge a catalog rebuilt from sales into the stored one, writing only changed rows.

    Return the merged catalog with each row's `action`.
    """
    merged_df = materialize(merge_catalogs(catalog_table.read(), build_catalog(sales)))
    catalog_table.upsert(merged_df.where(F.col("action") != "unchanged").drop("action"))
    return merged_df
