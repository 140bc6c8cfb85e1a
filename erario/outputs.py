"""The layout of an output folder: all datasets that the scheduled jobs write and share."""

from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erario.folders import list_entries, new_temp_path
from erario.reports.cohort import COHORT_SCHEMA
from erario.reports.focus import AGENCY_REPORT_COLUMNS, SECTOR_REPORT_COLUMNS
from erario.reports.transfers import STORED_TRANSFERS_SCHEMA
from erario.schemas import FILE_YEAR, INPUT_SCHEMAS, STAMP, build_schema
from erario.sinks.csv_snapshot import CsvSnapshot
from erario.sinks.load_log import LoadLog
from erario.sinks.tables import BulkTable, PartitionedTable, Table
from erario.sources.csv_files import CsvFiles
from erario.sources.landing import LandingFolder
from erario.sources.staged import StagedLedger


def _extract_folder_name(dataset: str) -> str:
    """Return an extract's folder name, URL-encoding `dataset` because it comes from input data."""
    return f"dataset={quote(dataset, safe='')}"


class Outputs:
    """The output tables under `folder`, which defaults to a new shared temporary folder.

    `previous_loads` is an existing load log that this folder's log extends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        previous_loads: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder or new_temp_path(spark, "outputs")
        self.log = LoadLog(spark, f"{self.folder}/load_log", previous_loads)
        self.current_stamp_file = f"{self.folder}/current_stamp.txt"

        sector = (*SECTOR_REPORT_COLUMNS, STAMP)
        agency = (*AGENCY_REPORT_COLUMNS, STAMP)
        self.sector_report = self.snapshot("sector_report", build_schema(*sector))
        self.agency_report = self.snapshot("agency_report", build_schema(*agency))
        self.sector_history = self.partitioned(
            "sector_history", build_schema(FILE_YEAR, *sector)
        )
        self.agency_history = self.partitioned(
            "agency_history", build_schema(FILE_YEAR, *agency)
        )
        self.transfers = self.partitioned("transfers", STORED_TRANSFERS_SCHEMA)
        self.cohort = self.table("cohort", COHORT_SCHEMA)
        self.ledger = self.partitioned(
            "ledger", INPUT_SCHEMAS["ledger"], by="ano_eje", bulk=True
        )
        self.staged_ledger = StagedLedger(spark, f"{self.folder}/ingested_ledger")

    def snapshot(self, name: str, schema: StructType | None = None) -> CsvSnapshot:
        """Return the named CSV snapshot."""
        return CsvSnapshot(self.spark, f"{self.folder}/{name}", schema)

    def table(self, name: str, schema: StructType) -> Table:
        """Return the named unpartitioned Parquet table."""
        return Table(self.spark, f"{self.folder}/{name}", schema)

    def partitioned(
        self, name: str, schema: StructType, by: str = FILE_YEAR, bulk: bool = False
    ) -> PartitionedTable:
        """Return the named Parquet table, partitioned on the `by` column.

        Set `bulk` for tables with a few large partitions, to write them without sorting.
        """
        table_cls = BulkTable if bulk else PartitionedTable
        return table_cls(self.spark, f"{self.folder}/{name}", schema, by)

    def publish(
        self, name: str, df: DataFrame, by: str | None = None, bulk: bool = False
    ) -> DataFrame:
        """Overwrite the named table, optionally partitioned on `by`, and read it back."""
        schema = df.schema
        table = (
            self.partitioned(name, schema, by, bulk) if by else self.table(name, schema)
        )
        table.overwrite(df)
        return table.read()

    def registry_extract(
        self, dataset: str, schema: StructType | None = None
    ) -> CsvSnapshot:
        """Return the CSV snapshot that holds a registry dataset's extract."""
        return self.snapshot(f"registry/{_extract_folder_name(dataset)}", schema)

    def registry_extract_files(self, datasets: Iterable[str]) -> CsvFiles:
        """Return the extract files for `datasets`, treating each extract's folder as a source."""
        extracts = LandingFolder(self.spark, f"{self.folder}/registry")
        return extracts.of_sources(
            [_extract_folder_name(dataset) for dataset in datasets]
        )

    def extracted_datasets(self) -> list[str]:
        """List the registry datasets that have a complete extract."""
        folders = list_entries(self.spark, f"{self.folder}/registry")
        datasets = (unquote(folder.removeprefix("dataset=")) for folder in folders)
        return [
            dataset for dataset in datasets if self.registry_extract(dataset).exists()
        ]
