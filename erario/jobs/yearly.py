"""Build all yearly outputs (both focus reports, transfers, watchlist) from one staged ledger."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions.money import cast_decimals_to_double, zero_if_null
from erario.functions.periods import lookup_by_file_year
from erario.jobs.running import isolating_failures, reported, unlisted
from erario.operators.control import create_small_table
from erario.outcomes import Status, YearOutcome, raise_on_spark_errors
from erario.outputs import Outputs
from erario.presets import REPORTED_YEARS, UNKNOWN_STAMP
from erario.reports import focus, transfers, watchlist
from erario.schemas import FILE_YEAR, STAMP, build_schema
from erario.sinks.tables import PartitionedTable
from erario.sources.catalog import read_table
from erario.sources.csv_files import CsvTable
from erario.sources.manifest import Source, get_sources_by_year
from erario.sources.yearly import LedgerFiles

_SUMMARY_METRICS = ("row_count", "pim", "devengado", "pim_full_chain")
_OUTCOME_LABELS = {Status.LOADED: "ok", Status.MISSING_COLUMNS: "missing_column"}


@dataclass(frozen=True)
class _OutputSpec:
    """A table partitioned by source year and the transformation that builds it from the ledger."""

    table: PartitionedTable
    report: Callable[..., DataFrame]
    required: Collection[str] = ()
    unknown_stamp: str = ""

    def store(
        self, ledger: LedgerFiles, sources: Mapping[int, Source]
    ) -> list[YearOutcome]:
        """Overwrite only the partitions of readable years, clearing any that produce no rows."""
        loaded = ledger.load(sources, self.required)
        stamps = {
            year: source.stamp or self.unknown_stamp for year, source in sources.items()
        }
        files_before = {year: self.table.files_of(year) for year in loaded.years}
        report_df = self.report(loaded.rows, by=[FILE_YEAR])
        self.table.replace_partitions(
            report_df.withColumn(STAMP, lookup_by_file_year(stamps))
        )
        for year, files in files_before.items():
            if files and files == self.table.files_of(year):
                self.table.empty_partition(year)
        return loaded.failures + [
            YearOutcome(year, Status.LOADED) for year in loaded.years
        ]

    def figures(self) -> DataFrame:
        """Return each year's row count, budget, spending and budget matching the full chain."""
        stored_df = self.table.read().withColumnsRenamed(
            {f"monto_{name}": name for name in _SUMMARY_METRICS}
        )
        matches_budget_chain = (
            F.col("cadena_completa") == 1 if self.has_chain else F.lit(False)
        )
        metric_cols = (
            F.lit(1),
            "pim",
            "devengado",
            F.when(matches_budget_chain, F.col("pim")),
        )
        return (
            stored_df.groupBy(FILE_YEAR)
            .agg(*map(F.sum, metric_cols))
            .toDF(FILE_YEAR, *_SUMMARY_METRICS)
        )

    @property
    def has_chain(self) -> bool:
        """Whether the schema has the flag for rows that match the agreed budget chain."""
        return "cadena_completa" in self.table.schema.names


class YearlyOutputs:
    """Builds the four tables under `yearly/` in the output directory from the staged `ledger`."""

    def __init__(self, ledger: LedgerFiles, watchlist_df: DataFrame, outputs: Outputs):
        def make_table(name: str, template: PartitionedTable) -> PartitionedTable:
            return outputs.partitioned(f"yearly/{name}", template.schema)

        self._spark, self._ledger = outputs.spark, ledger
        self._outputs = {
            "sector_report": _OutputSpec(
                make_table("sector", outputs.sector_history), focus.sector_report
            ),
            "agency_report": _OutputSpec(
                make_table("agency", outputs.agency_history), focus.agency_report
            ),
            "transfers": _OutputSpec(
                make_table("transfers", outputs.transfers),
                transfers.transfer_report,
                transfers.REQUIRED_COLUMNS,
                UNKNOWN_STAMP,
            ),
            "watchlist": _OutputSpec(
                outputs.partitioned(
                    "yearly/watchlist", watchlist.YEARLY_EXECUTION_SCHEMA
                ),
                partial(watchlist.execution, watchlist=watchlist_df),
                watchlist.REQUIRED_COLUMNS,
            ),
        }

    def rebuild(
        self, manifest: DataFrame, years: Collection[int]
    ) -> dict[str, list[YearOutcome]]:
        """Stage the years' sources if needed and rebuild each output. Other years are untouched.

        If a year fails for one or all outputs, its existing data in those outputs is preserved.
        """

        def stage_sources(batch: Mapping[int, Source]) -> list[YearOutcome]:
            self._ledger.stage(batch)
            return []

        sources = get_sources_by_year(manifest, years)
        staging_failures = unlisted(years, sources) + isolating_failures(
            stage_sources, sources
        )
        staged_sources = {
            year: sources[year]
            for year in sources.keys() - {failure.year for failure in staging_failures}
        }

        def build_output(name: str) -> list[YearOutcome]:
            store = partial(self._outputs[name].store, self._ledger)
            return reported(
                name, staging_failures + isolating_failures(store, staged_sources)
            )

        build_tasks = (partial(build_output, name) for name in self._outputs)
        return dict(zip(self._outputs, run_concurrently(self._spark, *build_tasks)))

    def summary(self, outcomes: Mapping[str, list[YearOutcome]]) -> DataFrame:
        """Return one row per year and output of a run, with metrics for those that succeeded."""
        outcome_rows = [
            (
                outcome.year,
                name,
                _OUTCOME_LABELS.get(outcome.status, outcome.status.value),
            )
            for name, year_outcomes in outcomes.items()
            for outcome in year_outcomes
        ]
        join_keys = [FILE_YEAR, "output_name"]
        metric_dfs = (
            output.figures().withColumn("output_name", F.lit(name))
            for name, output in self._outputs.items()
        )
        outputs_with_chain = [
            name for name, output in self._outputs.items() if output.has_chain
        ]
        metric_conditions = dict.fromkeys(
            _SUMMARY_METRICS, F.col("outcome") == _OUTCOME_LABELS[Status.LOADED]
        )
        metric_conditions["pim_full_chain"] &= F.col("output_name").isin(
            outputs_with_chain
        )
        return (
            create_small_table(
                self._spark, outcome_rows, build_schema(*join_keys, "outcome")
            )
            .join(reduce(DataFrame.union, metric_dfs), join_keys, "left")
            .withColumns(
                {
                    name: F.when(condition, zero_if_null(name))
                    for name, condition in metric_conditions.items()
                }
            )
        )


def staged_ledger_run(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] = REPORTED_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage each yearly CSV source once, build all four outputs and return a run summary."""
    outputs = Outputs(spark, output_dir)
    files = CsvTable(read_table(spark, data_dir, "ledger_files"))
    ledger = LedgerFiles(files, outputs.staged_ledger)
    job = YearlyOutputs(ledger, read_table(spark, data_dir, "watchlist"), outputs)
    outcomes = job.rebuild(read_table(spark, data_dir, "source_manifest"), years)
    raise_on_spark_errors(
        outcome for year_outcomes in outcomes.values() for outcome in year_outcomes
    )
    return cast_decimals_to_double(job.summary(outcomes))
