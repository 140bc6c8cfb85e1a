"""Yearly job that loads each closed fiscal year once into both focus reports' history tables.

The history tables have the same columns as the daily reports, so a reporting tool can union them.
A year is immutable once it is in the load log; later corrections to its source are ignored.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.errors import YearNotClosedError
from erario.functions.money import cast_decimals_to_double
from erario.functions.periods import (
    lookup_by_file_year,
    fiscal_closing_date,
    in_years,
    last_closed_year,
)
from erario.jobs.running import isolating_failures, reported, unlisted, year_loads
from erario.operators.control import collect_small_table, create_small_table
from erario.outcomes import Status, YearOutcome, raise_on_spark_errors
from erario.outputs import Outputs
from erario.plans.history import get_archived_years, get_pending_years
from erario.presets import (
    CURRENT_YEAR,
    ENERGY_SECTOR,
    FIRST_YEAR,
    PENSION_OFFICE,
    AgencyFocus,
    SectorFocus,
)
from erario.reports import focus
from erario.schemas import FILE_YEAR, STAMP, build_schema
from erario.sinks.load_log import HISTORY_JOB
from erario.sources.catalog import read_table
from erario.sources.csv_files import CsvTable
from erario.sources.manifest import (
    Source,
    select_preferred_sources,
    get_sources_by_year,
)
from erario.sources.yearly import LedgerFiles, LedgerTable, LoadedYears, YearlyLedger

logger = logging.getLogger(__name__)

_CLOSING_DATE = fiscal_closing_date(CURRENT_YEAR)


def read_history(outputs: Outputs) -> DataFrame:
    """Return the union of the sector and agency history tables."""
    return focus.union_reports(
        outputs.sector_history.read(), outputs.agency_history.read()
    )


@dataclass(frozen=True)
class HistoryLoader:
    """Loads closed years from `ledger` into the two history tables of `outputs`."""

    ledger: YearlyLedger
    manifest: DataFrame
    outputs: Outputs
    sector: SectorFocus = ENERGY_SECTOR
    agency: AgencyFocus = PENSION_OFFICE

    def pending(self, as_of: date) -> list[int]:
        """Return the closed years that have not been loaded into history yet."""
        return get_pending_years(self.outputs.log.read(), as_of)

    def load_pending(self, as_of: date) -> list[YearOutcome]:
        """Load every pending year that passes validation and report why the others failed."""
        return self._load(self.pending(as_of))

    def load_year(self, year: int, as_of: date) -> YearOutcome:
        """Load one year unless already in history. Raise `YearNotClosedError` if it is open."""
        if year in get_archived_years(self.outputs.log.read()):
            return YearOutcome(year, Status.UNCHANGED, "already in history")
        if year > last_closed_year(as_of):
            raise YearNotClosedError(f"{year} is still open on {as_of}")
        return self._load([year])[0]

    def tier_counts(self, years: Collection[int]) -> list[Row]:
        """Count the stored rows of the given years by report, tier and source year."""
        history_df = read_history(self.outputs).filter(in_years(years, FILE_YEAR))
        return (
            sorted(collect_small_table(focus.tier_counts(history_df, FILE_YEAR)))
            if years
            else []
        )

    def _load(self, years: Collection[int]) -> list[YearOutcome]:
        sources = get_sources_by_year(self.manifest, years)
        outcomes = unlisted(years, sources) + isolating_failures(self._store, sources)
        _, tier_counts = run_concurrently(
            self.outputs.spark,
            lambda: self.outputs.log.record(HISTORY_JOB, year_loads(outcomes, sources)),
            lambda: self.tier_counts(
                [outcome.year for outcome in outcomes if not outcome.failed]
            ),
        )
        for count in tier_counts:
            logger.info("%s history, %s, %d: %d rows", *count)
        return reported(HISTORY_JOB, outcomes)

    def _store(self, sources: Mapping[int, Source]) -> list[YearOutcome]:
        loaded = self.ledger.load(sources)
        rejected = self._without_detail(loaded)
        valid_years = set(loaded.years) - {outcome.year for outcome in rejected}
        if valid_years:
            stamp_col = lookup_by_file_year(
                {year: sources[year].stamp or "" for year in valid_years}
            )
            self._write(loaded.rows.filter(in_years(valid_years, FILE_YEAR)), stamp_col)
        return (
            loaded.failures
            + rejected
            + [YearOutcome(year, Status.LOADED) for year in valid_years]
        )

    def _without_detail(self, loaded: LoadedYears) -> list[YearOutcome]:
        """Reject years with an empty detail tier, which suggests a truncated or recoded source."""
        counts_df = focus.count_detail_rows(
            loaded.rows, FILE_YEAR, self.sector, self.agency
        )
        counts_by_year = {
            year: counts for year, *counts in collect_small_table(counts_df)
        }
        tiers = (self.sector.detail_tier, self.agency.detail_tier)
        empty_tiers_by_year = {
            year: [
                tier
                for tier, count in zip(tiers, counts_by_year.get(year, (0, 0)))
                if not count
            ]
            for year in loaded.years
        }
        return [
            YearOutcome(
                year, Status.NO_DETAIL, f"no rows in {' or '.join(empty_tiers)}"
            )
            for year, empty_tiers in empty_tiers_by_year.items()
            if empty_tiers
        ]

    def _write(self, ledger_df: DataFrame, stamp_col: Column) -> None:
        """Overwrite the years' partitions so that rerunning a load cannot duplicate rows."""
        sector_table = self.outputs.sector_history
        agency_table = self.outputs.agency_history
        sector_df = focus.sector_report(ledger_df, self.sector, [FILE_YEAR]).withColumn(
            STAMP, stamp_col
        )
        agency_df = focus.agency_report(ledger_df, self.agency, [FILE_YEAR]).withColumn(
            STAMP, stamp_col
        )
        sector_table.require_stored_columns(sector_df)
        agency_table.require_stored_columns(agency_df)
        run_concurrently(
            self.outputs.spark,
            lambda: sector_table.replace_partitions(sector_df),
            lambda: agency_table.replace_partitions(agency_df),
        )


def closed_year_history_load(
    spark: SparkSession,
    data_dir: str,
    as_of: date = _CLOSING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the pending closed years from the ledger and return the rows added to history."""
    outputs = Outputs(spark, output_dir, read_table(spark, data_dir, "load_log"))
    ledger = LedgerTable(read_table(spark, data_dir, "ledger"))
    loader = HistoryLoader(
        ledger, read_table(spark, data_dir, "source_manifest"), outputs
    )
    outcomes = loader.load_pending(as_of)
    raise_on_spark_errors(outcomes)
    loaded_years = [outcome.year for outcome in outcomes if not outcome.failed]
    return cast_decimals_to_double(
        read_history(outputs).filter(in_years(loaded_years, FILE_YEAR)).drop(FILE_YEAR)
    )


def history_backfill_from_files(
    spark: SparkSession,
    data_dir: str,
    as_of: date = _CLOSING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill history from the yearly CSV files and return each closed year's outcome and totals.

    Years stored by an earlier run are not read again and are reported as loaded.
    """
    outputs = Outputs(spark, output_dir)
    manifest = read_table(spark, data_dir, "source_manifest")
    files = CsvTable(read_table(spark, data_dir, "ledger_files"))
    loader = HistoryLoader(LedgerFiles(files, outputs.staged_ledger), manifest, outputs)
    status_by_year = {
        outcome.year: outcome.status for outcome in loader.load_pending(as_of)
    }

    closed_years = range(FIRST_YEAR, last_closed_year(as_of) + 1)
    years_df = create_small_table(
        spark,
        [
            (year, str(year), status_by_year.get(year, Status.LOADED).value)
            for year in closed_years
        ],
        build_schema(FILE_YEAR, "load_unit", "outcome"),
    )
    sector_counts_df = (
        outputs.sector_history.read()
        .groupBy(FILE_YEAR)
        .agg(F.count("*").alias("sector_rows"))
    )
    sum_exprs = (
        F.sum(measure).alias(measure) for measure in ("pim", "devengado", "girado")
    )
    agency_by_year = outputs.agency_history.read().groupBy(FILE_YEAR)
    return cast_decimals_to_double(
        years_df.join(select_preferred_sources(manifest), "load_unit", "left")
        .select(FILE_YEAR, "source_name", "outcome")
        .join(sector_counts_df, FILE_YEAR, "left")
        .join(
            agency_by_year.agg(F.count("*").alias("agency_rows"), *sum_exprs),
            FILE_YEAR,
            "left",
        )
    )
