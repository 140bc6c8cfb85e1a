"""Publish the budget execution of watchlist projects for the open year or for closed years."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from erario.concurrency import run_concurrently
from erario.folders import new_temp_path
from erario.functions.money import cast_decimals_to_double
from erario.functions.periods import lookup_by_file_year
from erario.jobs.running import isolating_failures, reported, unlisted
from erario.outcomes import Status, YearOutcome, raise_on_spark_errors
from erario.outputs import Outputs
from erario.presets import (
    CURRENT_YEAR,
    DONATIONS_AND_TRANSFERS,
    UNKNOWN_STAMP,
    WATCHLIST_YEARS,
)
from erario.reports import watchlist as reports
from erario.schemas import FILE_YEAR, STAMP, build_schema
from erario.sinks.csv_snapshot import CsvSnapshot
from erario.sinks.tables import PartitionedTable
from erario.sources.catalog import read_table
from erario.sources.csv_files import CsvTable
from erario.sources.manifest import (
    Source,
    filter_daily_sources,
    daily_source_name,
    get_sources_by_year,
)
from erario.sources.yearly import LedgerFiles, LedgerTable, YearlyLedger

logger = logging.getLogger(__name__)

_STAMPED_SCHEMA = StructType([*reports.EXECUTION_SCHEMA, *build_schema(STAMP)])


@dataclass(frozen=True)
class PublishResult:
    """A run's published snapshots, per-year outcomes and watchlist audit counts."""

    execution: CsvSnapshot
    unmatched_codes: CsvSnapshot
    outcomes: list[YearOutcome]
    audit: Row


@dataclass(frozen=True)
class WatchlistExecutionJob:
    """Publishes budget execution from `ledger` for `watchlist` projects and one funding item."""

    ledger: YearlyLedger
    watchlist: DataFrame
    manifest: DataFrame
    outputs: Outputs
    item: str = DONATIONS_AND_TRANSFERS

    def publish_year(self, year: int) -> PublishResult:
        """Publish an open year from its daily source, with that source's stamp."""
        fallback_sources = {year: Source(daily_source_name(year), None, None)}
        sources = (
            get_sources_by_year(filter_daily_sources(self.manifest), [year])
            or fallback_sources
        )
        return self._publish(f"watchlist_{year}", [year], sources, _STAMPED_SCHEMA)

    def backfill(self, years: Sequence[int]) -> PublishResult:
        """Publish closed years as a single result, skipping any that fail."""
        name = f"watchlist_{min(years)}_{max(years)}"
        sources = get_sources_by_year(self.manifest, years)
        return self._publish(name, years, sources, reports.YEARLY_EXECUTION_SCHEMA)

    def _publish(
        self,
        name: str,
        years: Sequence[int],
        sources: Mapping[int, Source],
        schema: StructType,
    ) -> PublishResult:
        """Overwrite the snapshots, or keep the last successful result if every year fails."""
        execution_snapshot = self.outputs.snapshot(name, schema)
        unmatched_snapshot = self.outputs.snapshot(
            f"{name}_unmatched", build_schema("code")
        )
        spark = self.outputs.spark
        temp_path = new_temp_path(spark, name)
        staging_table = PartitionedTable(
            spark, temp_path, reports.YEARLY_EXECUTION_SCHEMA, FILE_YEAR
        )
        audit, outcomes = run_concurrently(
            spark,
            lambda: reports.audit_watchlist(self.watchlist).first(),
            lambda: isolating_failures(
                partial(self._compute, into=staging_table), sources
            ),
        )
        logger.info(
            "the watch-list has %d rows, %d without a code, and %d codes", *audit
        )

        if not all(outcome.failed for outcome in outcomes):
            stamps = {
                year: source.stamp or UNKNOWN_STAMP for year, source in sources.items()
            }
            execution_df = staging_table.read().withColumn(
                STAMP, lookup_by_file_year(stamps)
            )
            run_concurrently(
                spark,
                lambda: execution_snapshot.overwrite(execution_df),
                lambda: unmatched_snapshot.overwrite(
                    reports.find_codes_without_execution(self.watchlist, execution_df)
                ),
            )
        outcomes = reported(name, outcomes + unlisted(years, sources))
        return PublishResult(execution_snapshot, unmatched_snapshot, outcomes, audit)

    def _compute(
        self, sources: Mapping[int, Source], into: PartitionedTable
    ) -> list[YearOutcome]:
        """Materialize the years so that failures surface before any snapshot is overwritten."""
        loaded = self.ledger.load(sources, reports.REQUIRED_COLUMNS)
        execution_df = reports.execution(
            loaded.rows, self.watchlist, self.item, [FILE_YEAR]
        )
        into.replace_partitions(execution_df)
        return loaded.failures + [
            YearOutcome(year, Status.LOADED) for year in loaded.years
        ]


def _build_job(
    data_dir: str, ledger: YearlyLedger, item: str, outputs: Outputs
) -> WatchlistExecutionJob:
    watchlist_df = read_table(outputs.spark, data_dir, "watchlist")
    manifest = read_table(outputs.spark, data_dir, "source_manifest")
    return WatchlistExecutionJob(ledger, watchlist_df, manifest, outputs, item)


def _rows(result: PublishResult) -> DataFrame:
    raise_on_spark_errors(result.outcomes)
    return cast_decimals_to_double(result.execution.read())


def watchlist_execution_current(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    item: str = DONATIONS_AND_TRANSFERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return one year's budget and spending for the watchlist projects."""
    ledger = LedgerTable(read_table(spark, data_dir, "ledger"))
    return _rows(
        _build_job(data_dir, ledger, item, Outputs(spark, output_dir)).publish_year(
            year
        )
    )


def watchlist_execution_history(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = WATCHLIST_YEARS,
    item: str = DONATIONS_AND_TRANSFERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return watchlist budget execution for closed years from the typed ledger."""
    ledger = LedgerTable(read_table(spark, data_dir, "ledger"))
    job = _build_job(data_dir, ledger, item, Outputs(spark, output_dir))
    return _rows(job.backfill(years)).drop(FILE_YEAR)


def watchlist_backfill_from_files(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = WATCHLIST_YEARS,
    item: str = DONATIONS_AND_TRANSFERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and return watchlist budget execution for closed years from the yearly CSV files.

    Unrecognized columns in the files still distinguish one budget line from another.
    """
    outputs = Outputs(spark, output_dir)
    files = CsvTable(read_table(spark, data_dir, "ledger_files"))
    job = _build_job(data_dir, LedgerFiles(files, outputs.staged_ledger), item, outputs)
    return _rows(job.backfill(years))
