"""Stage landed CSV files as Parquet: a typed ledger table and a long-format registry table."""

from pyspark.sql import DataFrame, SparkSession

from erario.outputs import Outputs
from erario.sources.catalog import read_table
from erario.sources.csv_files import CsvFiles, CsvTable
from erario.sources.registry_files import cells
from erario.sources.staged import StagedLedger


def ingest_ledger(files: CsvFiles, outputs: Outputs) -> StagedLedger:
    """Stage a full delivery of ledger files in the output directory, replacing any earlier one."""
    outputs.staged_ledger.overwrite(files)
    return outputs.staged_ledger


def ingest_registry(files: CsvFiles, outputs: Outputs) -> DataFrame:
    """Stage registry files in the output directory, one row per field, partitioned by source."""
    return outputs.publish("registry_cells", cells(files), by="source_name")


def ledger_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform ledger CSV files with schema drift to one typed table and return it."""
    files = CsvTable(read_table(spark, data_dir, "ledger_files"))
    return ingest_ledger(files, Outputs(spark, output_dir)).typed()


def ledger_file_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the ledger CSV files and return the quarantined records for upstream correction."""
    files = CsvTable(read_table(spark, data_dir, "ledger_files"))
    return ingest_ledger(files, Outputs(spark, output_dir)).quarantined()


def registry_file_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage registry files of any schema and return one long-format table keyed by project."""
    files = CsvTable(read_table(spark, data_dir, "registry_files"))
    return ingest_registry(files, Outputs(spark, output_dir))
