"""Full-table exports for the reporting tool."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from erario.analytics.projects import build_portfolio
from erario.analytics.sketches import estimate_distinct_counts, build_yearly_sketches
from erario.concurrency import run_concurrently
from erario.functions.money import cast_decimals_to_double
from erario.jobs.history import HistoryLoader
from erario.jobs.transfers import regional_transfer_refresh
from erario.operators.numbering import with_block_numbers
from erario.outcomes import raise_on_spark_errors
from erario.outputs import Outputs
from erario.presets import CURRENT_YEAR
from erario.reports import focus, transfers
from erario.reports.dimensions import labelled_ledger, build_name_history
from erario.schemas import FILE_YEAR, MEASURES
from erario.sinks.csv_snapshot import CsvSnapshot
from erario.sources.catalog import read_table
from erario.sources.yearly import LedgerTable


def _with_reporting_schema(export: CsvSnapshot) -> CsvSnapshot:
    """Return a snapshot of the same files with measures as doubles and other columns as strings."""
    fields = (
        StructField(name, DoubleType() if name in MEASURES else StringType())
        for name in export.schema.names
    )
    return CsvSnapshot(export.spark, export.path, StructType(list(fields)))


def export_history(outputs: Outputs) -> tuple[CsvSnapshot, CsvSnapshot]:
    """Export the sector and agency history as CSV, using the schemas of their daily reports."""
    sector_export = outputs.snapshot("sector_history_csv", outputs.sector_report.schema)
    agency_export = outputs.snapshot("agency_history_csv", outputs.agency_report.schema)
    run_concurrently(
        outputs.spark,
        lambda: sector_export.overwrite(outputs.sector_history.read()),
        lambda: agency_export.overwrite(outputs.agency_history.read()),
    )
    return sector_export, agency_export


def export_transfers(outputs: Outputs) -> CsvSnapshot:
    """Export all stored years of the transfer report as CSV, globally sorted across files."""
    report = outputs.transfers.read().drop(FILE_YEAR)
    export = outputs.snapshot("transfers_csv", report.schema)
    export.overwrite(transfers.in_reading_order(report))
    return export


def report_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sector report for all years as CSV and read it back with the reporting schema.

    Dimensions are returned as strings, with `''` for null, and measures as doubles.
    """
    report = focus.sector_report(read_table(spark, data_dir, "ledger"))
    export = Outputs(spark, output_dir).snapshot(
        "sector_report_all_years", report.schema
    )
    export.overwrite(focus.sort_report(report))
    return _with_reporting_schema(export).read().fillna("")


def history_csv_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2027, 1, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Load pending closed years, export all history and read it back with the reporting schema."""
    outputs = Outputs(spark, output_dir)
    ledger = LedgerTable(read_table(spark, data_dir, "ledger"))
    loader = HistoryLoader(
        ledger, read_table(spark, data_dir, "source_manifest"), outputs
    )
    raise_on_spark_errors(loader.load_pending(as_of))
    exports = map(_with_reporting_schema, export_history(outputs))
    return focus.union_reports(*(export.read().fillna("") for export in exports))


def transfer_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the transfer report, export it sorted and read it back with the reporting schema.

    `block_no` reflects the row order in the files: it increments whenever a sort column changes.
    """
    outputs = Outputs(spark, output_dir)
    regional_transfer_refresh(spark, data_dir, outputs.folder)
    export = _with_reporting_schema(export_transfers(outputs))
    df = export.read_with_places().fillna("")
    numbered = with_block_numbers(df, "block_no", F.struct(*transfers.SORT_COLUMNS))
    return numbered.select("block_no", *export.schema.names)


def labelled_ledger_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full ledger with labels and calendar columns, partitioned by year."""
    df = labelled_ledger(read_table(spark, data_dir, "ledger"))
    return Outputs(spark, output_dir).publish(
        "labelled_ledger", df, by="ano_eje", bulk=True
    )


def code_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the name history of each code, so that labels can be joined across years."""
    name_history = build_name_history(read_table(spark, data_dir, "ledger"))
    return Outputs(spark, output_dir).publish("code_names", name_history)


def project_portfolio(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one row per active project: spending, cost, progress, latest stage and closure."""
    portfolio = build_portfolio(
        ledger=read_table(spark, data_dir, "ledger"),
        detail=read_table(spark, data_dir, "registry_detail"),
        components=read_table(spark, data_dir, "registry_components"),
        status=read_table(spark, data_dir, "registry_status"),
        closure=read_table(spark, data_dir, "registry_closure"),
        year=year,
    )
    return cast_decimals_to_double(
        Outputs(spark, output_dir).publish("project_portfolio", portfolio)
    )


def approx_distinct_projects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sketches by function and year, and estimate distinct projects and goals from them."""
    sketches = build_yearly_sketches(read_table(spark, data_dir, "ledger"))
    return estimate_distinct_counts(
        Outputs(spark, output_dir).publish("function_sketches", sketches)
    )
