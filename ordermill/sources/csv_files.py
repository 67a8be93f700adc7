"""CSV export of reports and dimensions, with lossless round trips for dimensions."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.functions.nulls import empty_as_null
from ordermill.sources.folders import HadoopPath

# Standard CSV: quotes are escaped by doubling; backslashes and surrounding whitespace are preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class DimensionCsvSpec:
    """CSV layout of a dimension table (the catalog or a shipping rate table)."""

    name: str
    schema: StructType
    headers: Sequence[str]


CATALOG_CSV = DimensionCsvSpec(
    "catalog",
    schemas.CATALOG,
    [
        "Category",
        "Sub-Category",
        "Product Name",
        "Max Order Quantity",
        "Price",
        "Warehouse Quantity",
        "Production Price",
    ],
)
SHIP_MODES_CSV = DimensionCsvSpec(
    "ship_modes", schemas.SHIP_MODES, ["Ship Mode", "Price"]
)
SHIP_TYPES_CSV = DimensionCsvSpec(
    "ship_types", schemas.SHIP_TYPES, ["Ship Type", "Price"]
)


def read_dimension(
    spark: SparkSession, path: str, dimension: DimensionCsvSpec
) -> DataFrame:
    """Read a dimension from a CSV file or directory, failing on header or type mismatches."""
    csv_schema = schemas.struct_of(
        **{
            header: field.dataType
            for header, field in zip(dimension.headers, dimension.schema, strict=True)
        }
    )
    reader = spark.read.schema(csv_schema).options(**CSV_DIALECT)
    df = reader.csv(
        path, header=True, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    string_cols = [
        field.name for field in dimension.schema if field.dataType == schemas.TEXT
    ]
    return df.toDF(*dimension.schema.names).withColumns(
        {name: empty_as_null(F.col(name)) for name in string_cols}
    )


class CsvExporter:
    """Manages CSV exports. Each `<name>.csv` is a directory of part files that is always replaced as a whole.

    Exports from earlier runs are backed up to `_replaced` instead of being deleted. If a run was killed
    between the backup and publishing the new export, the backup is restored on initialization.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = HadoopPath(spark, path)
        self._written: set[str] = set()
        self._replaced = self.folder / "_replaced"
        for name in self._replaced.children():
            self._restore(name)

    def path(self, name: str) -> str:
        return f"{self.folder.path}/{name}.csv"

    def replace(self, name: str, rows: DataFrame, max_rows_per_file: int = 0) -> None:
        """Overwrite an export, preserving row order, with a header in every file. A row limit of 0 means unlimited."""
        target = HadoopPath(self.folder.spark, self.path(name))
        with self.folder.staging() as staging_dir:
            staging_dir.writer(rows).save(
                format="csv",
                header=True,
                maxRecordsPerFile=max_rows_per_file,
                **CSV_DIALECT,
            )
            with self._set_aside(name, target) if target.exists() else nullcontext():
                staging_dir.publish_as(target)
        self._written.add(name)

    def replace_dimension(self, dimension: DimensionCsvSpec, rows: DataFrame) -> None:
        self.replace(
            dimension.name,
            rows.select(*dimension.schema.names).toDF(*dimension.headers),
        )

    def read_dimension(self, dimension: DimensionCsvSpec) -> DataFrame:
        return read_dimension(self.folder.spark, self.path(dimension.name), dimension)

    @contextmanager
    def _set_aside(self, name: str, target: HadoopPath) -> Iterator[None]:
        """Move the current export to a backup directory and restore it unless the block publishes a new one."""
        last_backup = (self._replaced / name).last_child("*")
        backup_number = (
            int(last_backup.path.rpartition("/")[2].partition("-")[0]) + 1
            if last_backup
            else 1
        )
        backup_dir = (self._replaced / name).new_child(f"{backup_number:010d}")
        target.move_to(backup_dir / f"{name}.csv")
        try:
            yield
        finally:
            self._restore(name)
        if name in self._written:
            backup_dir.remove()

    def _restore(self, name: str) -> None:
        target = HadoopPath(self.folder.spark, self.path(name))
        backup_dir = (
            None if target.exists() else (self._replaced / name).last_child("*")
        )
        if backup_dir and (backup_dir / f"{name}.csv").exists():
            (backup_dir / f"{name}.csv").move_to(target)
