"""Queries that build, export and update the catalog and tariffs."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import catalog
from ordermill.plans import catalog as jobs
from ordermill.queries.inputs import read_catalog, read_tariffs
from ordermill.schemas import PRODUCT_KEY
from ordermill.sources.scratch import materialize, create_scratch_dir
from ordermill.sources.stored import KeyedTable
from ordermill.sources.tables import read_table


def _scratch_catalog_folder(spark: SparkSession) -> jobs.CatalogFolder:
    return jobs.CatalogFolder(spark, create_scratch_dir(spark, "catalog"))


def read_sales_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the sales workbooks into a typed table and returns the line items with their unit price."""
    return jobs.load_sales(
        read_table(spark, data_dir, "sales_workbooks"), _scratch_catalog_folder(spark)
    )


def prepare_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the catalog and both tariff CSV files from the sales workbooks, then reads the catalog back."""
    catalog_folder = _scratch_catalog_folder(spark)
    jobs.prepare_catalog(read_table(spark, data_dir, "sales_workbooks"), catalog_folder)
    return catalog_folder.read_catalog()


def catalog_from_past_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derives order limits, prices and opening stock from the `past_sales` table."""
    return catalog.build_catalog(read_table(spark, data_dir, "past_sales"))


def ship_mode_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigns prices to ship modes in order of first appearance. Exports the tariff if every price has a mode."""
    tariff_df = materialize(
        catalog.ship_mode_tariff(read_table(spark, data_dir, "past_sales"))
    )
    jobs.write_ship_mode_tariff(tariff_df, _scratch_catalog_folder(spark))
    return tariff_df


def catalog_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the catalog and both tariffs as CSV, verifies them, and reads the catalog back."""
    catalog_folder = _scratch_catalog_folder(spark)
    tariffs = read_tariffs(spark, data_dir)
    catalog_folder.write_all(read_catalog(spark, data_dir), tariffs)
    catalog_folder.verify_tariffs(tariffs)
    return catalog_folder.read_catalog()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds the catalog table, upserts products from past sales, and returns each row with its merge action."""
    catalog_table = KeyedTable(spark, create_scratch_dir(spark, "catalog"), PRODUCT_KEY)
    catalog_table.seed(read_catalog(spark, data_dir))
    return jobs.upsert_catalog(catalog_table, read_table(spark, data_dir, "past_sales"))
