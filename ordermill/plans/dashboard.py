"""Publish the sixteen reports as tables and CSV files."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ordermill.functions.nulls import null_to_zero
from ordermill.operators.facts import (
    ORDER_GRAINS,
    RESTOCKS_BY_PRODUCT,
    Grain,
    order_facts,
    restock_facts,
)
from ordermill.operators.reports import REPORTS, Report
from ordermill.schemas import INTEGER, TEXT, struct_of
from ordermill.session import create_literal_df, run_concurrently
from ordermill.sources.csv_files import CsvExporter
from ordermill.sources.folders import HadoopPath
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.stored import LogTable, SourceProgress, VersionedTable

log = logging.getLogger(__name__)

_REFRESH_SOURCE = "refreshes"
_PUBLISH_RESULT_SCHEMA = struct_of(
    report=TEXT, error=TEXT, visible_rows=INTEGER, total=DoubleType()
)


class _PublishResult(NamedTuple):
    """The result of publishing a report, with the row count and total currently visible to readers."""

    report: str
    error: str | None
    visible_rows: int | None = 0
    total: float = 0.0


class Dashboard:
    """The published reports: `tables/<name>`, `csv/<name>.csv`, and a `status` log of refreshes.

    Each report is also registered as a view for SQL and BI tools: `<database>.<name>` in the
    metastore, or the temporary view `dashboard_<name>` if no database is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        database: str | None = None,
        reports: Sequence[Report] = REPORTS,
    ):
        self.spark = spark
        self.database = database
        self.reports = reports
        self.tables = {
            report.name: VersionedTable(spark, f"{output}/tables/{report.name}")
            for report in reports
        }
        self.exports = CsvExporter(spark, f"{output}/csv")
        self.status = LogTable(spark, f"{output}/status")

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a report."""
        return self.tables[name].read()

    def refresh(self, orders: DataFrame, restocks: DataFrame) -> list[str]:
        """Rebuild every report from the full histories and return the names of those that failed.

        The histories are aggregated into five shared summaries. A DataFrame lists its files when
        it is created, so all reports see the same snapshot even during concurrent ingestion.
        """
        facts = dict.fromkeys(ORDER_GRAINS, order_facts(orders)) | {
            RESTOCKS_BY_PRODUCT: restock_facts(restocks)
        }
        with scratch_scope():
            return self.publish(
                lambda grain: materialize(grain.summarize(facts[grain]))
            )

    def publish(self, summarize: Callable[[Grain], DataFrame]) -> list[str]:
        """Rebuild each report from the summary at its grain and return the names of those that failed.

        A failed report is logged and keeps its previous contents without blocking the others.
        """
        grains = dict.fromkeys(report.grain for report in self.reports)
        grain_results = run_concurrently(
            self.spark,
            [partial(self._publish_grain, grain, summarize) for grain in grains],
        )
        results = [result for group in grain_results for result in group]
        self._log_refresh(results)
        return [result.report for result in results if result.error]

    def totals(self) -> DataFrame:
        """Return control totals for the last refresh: each report's `row_count` and its main metric's `total`."""
        latest_df = self.status.read_version().where(
            F.col("refresh") == self.status.head().positions[_REFRESH_SOURCE]
        )
        return latest_df.select(
            "report", null_to_zero("visible_rows").alias("row_count"), "total"
        )

    def _publish_grain(
        self, grain: Grain, summarize: Callable[[Grain], DataFrame]
    ) -> list[_PublishResult]:
        reports = [report for report in self.reports if report.grain is grain]
        try:
            summary = summarize(grain)
        except Exception as error:
            log.exception("Summary %s could not be built", grain.name)
            return [self._failure(report, error) for report in reports]
        return run_concurrently(
            self.spark,
            [partial(self._publish_report, report, summary) for report in reports],
        )

    def _publish_report(self, report: Report, summary: DataFrame) -> _PublishResult:
        """Publish a report, collecting control totals during the write to avoid a second scan."""
        try:
            observation = Observation()
            report_df = report.build(summary).observe(observation, *_controls(report))
            self.tables[report.name].replace(
                report_df, before_switch=partial(self._export, report)
            )
            self._register_view(report.name)
        except Exception as error:
            log.exception("Report %s could not be published", report.name)
            return self._failure(report, error)
        return _PublishResult(report.name, None, **observation.get)

    def _failure(self, report: Report, error: Exception) -> _PublishResult:
        is_visible = self.tables[report.name].exists()
        control_totals = (
            self.read(report.name).agg(*_controls(report)).first()
            if is_visible
            else [None]
        )
        return _PublishResult(
            report.name, f"{type(error).__name__}: {error}", *control_totals
        )

    def _export(self, report: Report, report_df: DataFrame) -> None:
        """Write sorted CSV part files. Adaptive query execution coalesces a small report into one file."""
        self.exports.replace(report.name, report_df.orderBy(*report.export_order()))

    def _register_view(self, name: str) -> None:
        table = self.tables[name]
        if self.database is None:
            table.read().createOrReplaceTempView(f"dashboard_{name}")
            return
        location = HadoopPath(
            self.spark, table.version_path(table.head().version)
        ).uri()
        view = f"{_quote_identifier(self.database)}.{name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{_quote_identifier(location)}"
        )

    def _log_refresh(self, results: Sequence[_PublishResult]) -> None:
        refresh_id = self.status.head().positions.get(_REFRESH_SOURCE, 0) + 1
        status_df = create_literal_df(
            self.spark, results, _PUBLISH_RESULT_SCHEMA
        ).select(
            F.lit(refresh_id).alias("refresh"),
            "report",
            F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("status"),
            "visible_rows",
            "total",
            "error",
            F.current_timestamp().alias("finished_at"),
        )
        self.status.append(
            status_df.coalesce(1), SourceProgress(_REFRESH_SOURCE, refresh_id)
        )


def _controls(report: Report) -> list[Column]:
    return [
        F.count("*").alias("visible_rows"),
        null_to_zero(F.sum(report.figure)).cast("double").alias("total"),
    ]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
