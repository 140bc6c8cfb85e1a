"""The daily pipeline: reports, then transfers and the cohort, then the registry extracts.

Each stage compares its inputs with its last load, so rerunning after an interruption or with
unchanged inputs skips the work that is already complete.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.errors import SourceError
from erario.functions.money import cast_decimals_to_double, sum_or_zero
from erario.jobs.open_years import RefreshResult, refresh_open_years
from erario.jobs.registry import DatasetOutcome, all_failed, extract_registry
from erario.jobs.transfers import Transfers
from erario.operators.control import create_small_table
from erario.outcomes import YearOutcome, raise_on_spark_errors
from erario.outputs import Outputs
from erario.presets import COHORT_ENTITIES
from erario.reports.cohort import get_active_projects
from erario.schemas import build_schema
from erario.sinks.load_log import (
    COHORT_JOB,
    SUMMARY_JOB,
    TRANSFERS_JOB,
    LoadRecord,
    get_loaded_versions,
    filter_successful_loads,
)
from erario.sources.catalog import read_table
from erario.sources.csv_files import CsvFiles, CsvTable
from erario.sources.manifest import Source
from erario.sources.yearly import LedgerTable, YearlyLedger

_MEASURES = ("pim", "devengado")


@dataclass(frozen=True)
class DailyRunResult:
    """The result of each stage of a daily run."""

    reports: RefreshResult
    transfers: list[YearOutcome] = field(default_factory=list)
    cohort_rebuilt: bool = False
    extracts: list[DatasetOutcome] = field(default_factory=list)

    @property
    def failed(self) -> bool:
        """Whether any transfer load or every registry extract failed. False if nothing ran."""
        if not self.reports.sources:
            return False
        return any(outcome.failed for outcome in self.transfers) or all_failed(
            self.extracts
        )


def _refresh_transfers(
    ledger: YearlyLedger, sources: Mapping[int, Source], outputs: Outputs
) -> list[YearOutcome]:
    """Load transfers for open years whose logged version differs from the reports' version."""
    versions = get_loaded_versions(outputs.log.read(), TRANSFERS_JOB)
    stale = {
        year: src for year, src in sources.items() if versions.get(year) != src.version
    }
    return Transfers(ledger, outputs).refresh(stale, force=stale)


def refresh_cohort(outputs: Outputs, entities: Collection[str]) -> bool:
    """Rebuild the cohort from the stored sector report's latest year, unless it is up to date.

    Return whether it was rebuilt. If there is no complete report, raise `SourceError` without
    writing anything.
    """
    log = outputs.log.read()
    report_load = (
        filter_successful_loads(log, SUMMARY_JOB)
        .orderBy(F.desc("run_id"), F.desc("load_unit"))
        .first()
    )
    if not report_load or not outputs.sector_report.exists():
        raise SourceError("there is no sector report to derive the cohort from")
    year = int(report_load.load_unit)
    load_unit = f"{year}:{','.join(sorted(entities))}"
    successful_loads = filter_successful_loads(log, SUMMARY_JOB, COHORT_JOB)
    latest_load = successful_loads.orderBy(F.desc("run_id")).first()
    if (
        latest_load
        and latest_load.load_unit == load_unit
        and outputs.cohort.is_complete()
    ):
        return False
    outputs.cohort.overwrite(
        get_active_projects(outputs.sector_report.read(), year, entities)
    )
    outputs.log.record(COHORT_JOB, [LoadRecord(load_unit, version=None)])
    return True


def run_daily_jobs(
    ledger: YearlyLedger,
    registry_files: CsvFiles,
    manifest: DataFrame,
    outputs: Outputs,
    as_of: date,
    entities: Collection[str] = COHORT_ENTITIES,
) -> DailyRunResult:
    """Run all daily jobs, or skip them all if an open year's source version is unknown."""
    reports = refresh_open_years(ledger, manifest, outputs, as_of)
    if not reports.sources:
        return DailyRunResult(reports)
    transfers = _refresh_transfers(ledger, reports.sources, outputs)
    cohort_rebuilt = refresh_cohort(outputs, entities)
    extracts = extract_registry(
        outputs.cohort.read(), registry_files, manifest, outputs
    )
    return DailyRunResult(reports, transfers, cohort_rebuilt, extracts)


def summarize_daily_outputs(outputs: Outputs) -> DataFrame:
    """Return each daily output's row count, with budget and spending totals where applicable."""
    measure_outputs = {
        "sector_report": outputs.sector_report,
        "agency_report": outputs.agency_report,
        "transfers": outputs.transfers,
        "cohort": outputs.cohort,
    }
    extracts = {
        dataset: outputs.registry_extract(dataset, build_schema("first_field"))
        for dataset in outputs.extracted_datasets()
    }
    all_outputs = measure_outputs | extracts

    # Seed each output with a zero-count row so that empty outputs still appear in the summary.
    seed_rows = [(name, 0) for name in all_outputs]
    combined = create_small_table(
        outputs.spark, seed_rows, build_schema("output_name", "row_count")
    )
    for name, output in all_outputs.items():
        df = output.read().withColumns(
            {"output_name": F.lit(name), "row_count": F.lit(1)}
        )
        projected = df.select(
            "output_name", "row_count", *(_MEASURES if name in measure_outputs else ())
        )
        combined = combined.unionByName(projected, allowMissingColumns=True)

    has_measures = F.col("output_name").isin(*measure_outputs)
    sums = (
        F.when(has_measures, sum_or_zero(measure)).alias(measure)
        for measure in _MEASURES
    )
    return combined.groupBy("output_name").agg(
        F.sum("row_count").alias("row_count"), *sums
    )


def daily_run_chain(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 12, 31),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline and summarize its outputs. The result is empty if nothing ran."""
    outputs = Outputs(spark, output_dir)
    result = run_daily_jobs(
        LedgerTable(read_table(spark, data_dir, "ledger")),
        CsvTable(read_table(spark, data_dir, "registry_files")),
        read_table(spark, data_dir, "source_manifest"),
        outputs,
        as_of,
    )
    raise_on_spark_errors(result.transfers)
    return cast_decimals_to_double(
        summarize_daily_outputs(outputs).filter(F.lit(bool(result.reports.sources)))
    )
