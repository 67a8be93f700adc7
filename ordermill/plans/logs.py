"""Jobs that export history tables to CSV log files and import them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.nulls import null_to_zero, present
from ordermill.operators.ranking import with_global_row_number
from ordermill.operators.skew import salted_join
from ordermill.schemas import INTEGER, ORDER_SCHEMA, TEXT, struct_of
from ordermill.session import run_concurrently
from ordermill.sources import history_logs
from ordermill.sources.csv_files import CsvExporter
from ordermill.sources.history import HistoryTable
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.stored import LogTable, SourceProgress, VersionedTable

# Imports read each file whole, so limit exported files to a few tens of megabytes.
RECORDS_PER_LOG_FILE = 250_000

LOG_TRUNCATED = "shorter than what was imported"
LOG_MODIFIED = "imported records were replaced by others"
LOG_REPLACED = "replaces an earlier log of this name; imported from its start"

_POLL_SOURCE = "polls"


def export_log(history_df: DataFrame, name: str, exporter: CsvExporter) -> None:
    """Overwrites the CSV export of a history table. `ImportedLogs` reads it back in the same order."""
    exporter.replace(name, history_logs.to_log_format(history_df), RECORDS_PER_LOG_FILE)


class ImportedLogs:
    """Incrementally imports orders or restocks from CSV log files that may still be appended to.

    A log is identified by its path and first record. If the previously imported records are still a prefix
    of the file, the remaining records are appended. Otherwise the file is being rewritten or was modified,
    and is skipped. `skipped_files` lists every file that the last poll skipped or found replaced, with the reason.
    """

    SOURCE = "logs"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = ORDER_SCHEMA
    ):
        self.spark = spark
        self.schema = schema
        self.rows = LogTable(
            spark, f"{path}/rows", cluster_by=["poll", "path", "position"]
        )
        self.skipped_files = VersionedTable(spark, f"{path}/skipped_files")
        metadata_schema = struct_of(checksum=INTEGER, opening=INTEGER, poll=INTEGER)
        self.rows.create(
            StructType(
                [*struct_of(path=TEXT, position=INTEGER), *schema, *metadata_schema]
            )
        )

    def read(self) -> DataFrame:
        """Returns the typed records with their `path`, `position` and the number of the `poll` that imported them."""
        return self.rows.read().drop("checksum", "opening")

    def add(self, files_df: DataFrame, finished: bool = True) -> None:
        """Imports new records from a DataFrame of files with `path` and `content` columns.

        If `finished` is False, a final record with no trailing newline is deferred to the next poll.
        """
        progress = SourceProgress(
            _POLL_SOURCE, self.rows.head().positions.get(_POLL_SOURCE, 0) + 1
        )
        with scratch_scope():
            logs_df = self._compared(
                history_logs.split_log_records(files_df, self.schema, finished)
            )
            importable_df = logs_df.where(
                ~present("reason") | (F.col("reason") == LOG_REPLACED)
            )
            new_df = history_logs.parse_log_records(
                importable_df, self.schema, F.col("imported"), "opening"
            )
            write_tasks = [
                lambda: self.rows.append(
                    new_df.withColumn("poll", F.lit(progress.position).cast(INTEGER)),
                    progress,
                ),
                lambda: self.skipped_files.replace(
                    logs_df.where(present("reason")).select("path", "reason")
                ),
            ]
            run_concurrently(self.spark, write_tasks)

    def add_folder(self, folder: str, finished: bool = True) -> None:
        """Recursively reads the CSV files under `folder` and imports them with `add`."""
        self.add(history_logs.read_log_files(self.spark, folder), finished)

    def append_to(self, history: HistoryTable) -> None:
        """Appends records not yet in the history table, ordered by poll, path and position."""
        progress = SourceProgress(
            self.SOURCE, self.rows.head().positions.get(_POLL_SOURCE, 0)
        )
        if not (head := history.head()).covers(progress):
            with scratch_scope():
                history.add(
                    _with_seq(
                        self.read().where(
                            F.col("poll") > head.positions.get(self.SOURCE, 0)
                        )
                    ),
                    progress,
                )

    def _compared(self, logs_df: DataFrame) -> DataFrame:
        """Compares each log with its previously imported records.

        Adds `opening` (the hash of the first record), `imported` (the number of records already imported)
        and a `reason` if the log was truncated, modified or replaced.
        """
        records = F.col("records")
        prior_state = F.col("known")
        state_agg = F.struct(
            F.max("position").alias("count"), F.bit_xor("checksum").alias("checksum")
        )
        state_by_path_df = (
            self.rows.read()
            .groupBy("path", "opening")
            .agg(state_agg.alias("state"))
            .groupBy("path")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("opening", "state"))).alias(
                    "editions"
                )
            )
        )
        change_reason = (
            F.when(~present("editions"), None)
            .when(F.size(records) == 0, LOG_TRUNCATED)
            .when(prior_state.isNull(), LOG_REPLACED)
            .when(F.size(records) < prior_state["count"], LOG_TRUNCATED)
            .when(
                history_logs.prefix_checksum(records, prior_state["count"])
                != prior_state["checksum"],
                LOG_MODIFIED,
            )
        )
        return (
            logs_df.withColumn("opening", F.xxhash64(F.get(records, 0)))
            .join(materialize(state_by_path_df), "path", "left")
            .withColumn("known", F.try_element_at("editions", "opening"))
            .withColumns(
                {
                    "imported": null_to_zero(prior_state["count"]),
                    "reason": F.coalesce("reason", change_reason),
                }
            )
        )


def _with_seq(df: DataFrame) -> DataFrame:
    """Adds a global `seq` column by adding a per-poll, per-file offset to each record's position."""
    file_stats_df = df.groupBy("poll", "path").agg(
        F.count("*").alias("records"), F.max("position").alias("last")
    )
    cumulative_df = with_global_row_number(
        file_stats_df.withColumn("order", history_logs.export_order(F.col("path"))),
        ["poll", "order"],
        through=F.col("records"),
    )
    offsets_df = cumulative_df.select(
        "poll", "path", (F.col("through") - F.col("last")).alias("shift")
    )
    joined_df = salted_join(df, offsets_df, ["poll", "path"], salt=["position"])
    return joined_df.withColumn("seq", F.col("shift") + F.col("position"))
