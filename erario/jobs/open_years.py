"""Daily job that rebuilds both focus reports for the open fiscal years when their inputs change."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.errors import SourceError
from erario.folders import write_text
from erario.functions.money import cast_decimals_to_double
from erario.operators.control import collect_small_table
from erario.operators.reuse import cached
from erario.outputs import Outputs
from erario.plans.open_years import plan_open_years
from erario.presets import ENERGY_SECTOR, PENSION_OFFICE, AgencyFocus, SectorFocus
from erario.reports import focus
from erario.schemas import STAMP
from erario.sinks.load_log import SUMMARY_JOB, LoadRecord
from erario.sources.catalog import read_table
from erario.sources.manifest import Source
from erario.sources.yearly import LedgerTable, YearlyLedger

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The result of a refresh run.

    `sources` holds the open years that the stored reports now cover, and is empty if an unknown
    version aborted the run. `tier_counts` holds the row counts per report, tier and year after a
    rebuild.
    """

    rebuilt: bool
    sources: dict[int, Source]
    tier_counts: list[Row] = field(default_factory=list)


def read_stored_reports(outputs: Outputs) -> DataFrame:
    """Return the union of the published sector and agency reports."""
    return focus.union_reports(
        outputs.sector_report.read(), outputs.agency_report.read()
    )


def _write_reports(
    ledger_df: DataFrame,
    stamp: str,
    outputs: Outputs,
    sector: SectorFocus,
    agency: AgencyFocus,
) -> list[Row]:
    """Publish both reports and return their tier counts. Each report is computed only once."""

    def publish(
        name: str, report_df: DataFrame, write: Callable[[DataFrame], None]
    ) -> list[Row]:
        with cached(report_df):
            counts_df = focus.tier_counts(report_df.withColumn("report", F.lit(name)))
            stamped_df = report_df.withColumn(STAMP, F.lit(stamp))
            actions = (
                lambda: collect_small_table(counts_df),
                lambda: write(stamped_df),
            )
            return run_concurrently(outputs.spark, *actions)[0]

    def write_sector(df: DataFrame) -> None:
        outputs.sector_report.overwrite(focus.sort_report(df))

    write_agency = outputs.agency_report.overwrite
    sector_counts, agency_counts = run_concurrently(
        outputs.spark,
        lambda: publish("sector", focus.sector_report(ledger_df, sector), write_sector),
        lambda: publish("agency", focus.agency_report(ledger_df, agency), write_agency),
    )
    return sorted(sector_counts + agency_counts)


def refresh_open_years(
    ledger: YearlyLedger,
    manifest: DataFrame,
    outputs: Outputs,
    as_of: date,
    sector: SectorFocus = ENERGY_SECTOR,
    agency: AgencyFocus = PENSION_OFFICE,
) -> RefreshResult:
    """Publish both reports as CSV if a source or the set of open years has changed.

    The reports are a single snapshot of all open years, tagged with the latest year's stamp, so an
    unreadable year raises `SourceError` and leaves the previous snapshot in place.
    """
    plan = collect_small_table(plan_open_years(manifest, outputs.log.read(), [as_of]))
    if unversioned_years := [row.ano_eje for row in plan if row.state == "unknown"]:
        logger.warning(
            "nothing is rebuilt: the daily sources of %s have no version",
            unversioned_years,
        )
        return RefreshResult(rebuilt=False, sources={})
    sources = {
        row.ano_eje: Source(row.source_name, row.version, row.stamp)
        for row in plan
        if row.version
    }
    if not any(row.rebuild for row in plan):
        logger.info(
            "nothing is rebuilt: the reports of %s are current", sorted(sources)
        )
        return RefreshResult(rebuilt=False, sources=sources)

    stamp = sources[max(sources)].stamp
    loaded = ledger.load(sources)
    if loaded.failures:
        raise SourceError("; ".join(map(str, sorted(loaded.failures))))
    tier_counts = _write_reports(loaded.rows, stamp, outputs, sector, agency)
    write_text(outputs.spark, outputs.current_stamp_file, stamp)
    load_records = [
        LoadRecord(str(year), source.version) for year, source in sources.items()
    ]
    outputs.log.record(SUMMARY_JOB, load_records)

    for count in tier_counts:
        logger.info("%s report, %s, %d: %d rows", *count)
    return RefreshResult(rebuilt=True, sources=sources, tier_counts=tier_counts)


def open_year_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2027, 1, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job and return both reports as written, or no rows if nothing was rebuilt."""
    outputs = Outputs(spark, output_dir, read_table(spark, data_dir, "load_log"))
    ledger = LedgerTable(read_table(spark, data_dir, "ledger"))
    manifest = read_table(spark, data_dir, "source_manifest")
    result = refresh_open_years(ledger, manifest, outputs, as_of)
    return cast_decimals_to_double(
        read_stored_reports(outputs).filter(F.lit(result.rebuilt))
    )
