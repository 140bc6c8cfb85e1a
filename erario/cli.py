"""Run the scheduled jobs. The exit status is 1 if a job needs attention."""

import argparse
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from erario.errors import ErarioError, SourceError
from erario.functions.periods import publisher_today
from erario.jobs.daily import refresh_cohort, run_daily_jobs
from erario.jobs.exports import export_history, export_transfers
from erario.jobs.history import HistoryLoader
from erario.jobs.ingest import ingest_registry
from erario.jobs.open_years import refresh_open_years
from erario.jobs.registry import all_failed, extract_registry
from erario.jobs.transfers import Transfers
from erario.jobs.watchlist import WatchlistExecutionJob
from erario.jobs.yearly import YearlyOutputs
from erario.outcomes import Status, YearOutcome
from erario.outputs import Outputs
from erario.presets import COHORT_ENTITIES, DONATIONS_AND_TRANSFERS
from erario.queries import discover_queries
from erario.reports.transfers import compute_control_totals, compute_region_totals
from erario.session import build_session
from erario.sources.catalog import read_table, read_watchlist_csv
from erario.sources.csv_files import CsvFiles, CsvTable
from erario.sources.landing import LandingFolder
from erario.sources.manifest import REGISTRY_SOURCE_NAMES, get_sources_by_year
from erario.sources.yearly import LedgerFiles, LedgerTable, YearlyLedger

logger = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 1000


@dataclass(frozen=True)
class _Inputs:
    ledger: YearlyLedger
    ledger_files: LedgerFiles
    registry_files: CsvFiles
    manifest: DataFrame


def _open_inputs(options: argparse.Namespace, outputs: Outputs) -> _Inputs:
    spark = outputs.spark
    staged_ledger = outputs.staged_ledger
    if options.landing:
        landing = LandingFolder(spark, options.landing)
        ledger = LedgerFiles(landing, staged_ledger)
        return _Inputs(ledger, ledger, landing, landing.manifest())
    return _Inputs(
        LedgerTable(read_table(spark, options.tables, "ledger")),
        LedgerFiles(
            CsvTable(read_table(spark, options.tables, "ledger_files")), staged_ledger
        ),
        CsvTable(read_table(spark, options.tables, "registry_files")),
        read_table(spark, options.tables, "source_manifest"),
    )


def _none_failed(outcomes: Iterable[YearOutcome]) -> bool:
    return not any(outcome.failed for outcome in outcomes)


def _run_daily(options: argparse.Namespace, inputs: _Inputs, outputs: Outputs) -> bool:
    """Run the whole day: reports, transfers, cohort and registry extracts."""
    ledger = inputs.ledger
    files = inputs.registry_files
    manifest = inputs.manifest
    return not run_daily_jobs(
        ledger, files, manifest, outputs, options.as_of, options.entities
    ).failed


def _run_reports(
    options: argparse.Namespace, inputs: _Inputs, outputs: Outputs
) -> bool:
    """Rebuild the focus reports of the open years if anything changed, and print whether it did."""
    result = refresh_open_years(inputs.ledger, inputs.manifest, outputs, options.as_of)
    print("rebuilt" if result.rebuilt else "unchanged")
    return True


def _run_pending(
    options: argparse.Namespace, inputs: _Inputs, outputs: Outputs
) -> bool:
    """Print the closed years that history lacks."""
    print(
        *HistoryLoader(inputs.ledger, inputs.manifest, outputs).pending(options.as_of)
    )
    return True


def _run_history(
    options: argparse.Namespace, inputs: _Inputs, outputs: Outputs
) -> bool:
    """Add the given closed years to history, or else all that are pending."""
    loader = HistoryLoader(inputs.ledger, inputs.manifest, outputs)
    if options.years:
        return _none_failed(
            [loader.load_year(year, options.as_of) for year in options.years]
        )
    return _none_failed(loader.load_pending(options.as_of))


def _run_transfers(
    options: argparse.Namespace, inputs: _Inputs, outputs: Outputs
) -> bool:
    """Reload the given years of the transfer report, or else this year if its source changed."""
    job = Transfers(inputs.ledger, outputs)
    if options.years:
        outcomes = job.reload(inputs.manifest, options.years)
    elif sources := get_sources_by_year(inputs.manifest, [options.as_of.year]):
        outcomes = job.refresh(sources)
    else:
        raise SourceError(f"no source is published for {options.as_of.year}")
    if loaded_years := [
        outcome.year for outcome in outcomes if outcome.status is Status.LOADED
    ]:
        report = outputs.transfers.read_partitions(loaded_years)
        compute_control_totals(report).orderBy("ano_eje").show(_MAX_DISPLAY_ROWS)
        compute_region_totals(report).orderBy("ano_eje", "budget_position").show(
            _MAX_DISPLAY_ROWS, False
        )
    return _none_failed(outcomes)


def _run_watchlist(
    options: argparse.Namespace, inputs: _Inputs, outputs: Outputs
) -> bool:
    """Publish watch-list execution for the given closed years, or else for this year."""
    watchlist = read_watchlist_csv(outputs.spark, options.watchlist)
    job = WatchlistExecutionJob(
        inputs.ledger, watchlist, inputs.manifest, outputs, options.item
    )
    result = (
        job.backfill(options.years)
        if options.years
        else job.publish_year(options.as_of.year)
    )
    return not all(outcome.failed for outcome in result.outcomes)


def _run_registry(
    options: argparse.Namespace, inputs: _Inputs, outputs: Outputs
) -> bool:
    """Extract the registry records of the projects that the stored sector report shows active."""
    refresh_cohort(outputs, options.entities)
    cohort = outputs.cohort.read()
    files = inputs.registry_files
    return not all_failed(
        extract_registry(cohort, files, inputs.manifest, outputs, options.force)
    )


def _run_ingest(options: argparse.Namespace, inputs: _Inputs, outputs: Outputs) -> bool:
    """Stage the preferred ledger files of the given years, or of all, and the registry files."""
    sources = get_sources_by_year(inputs.manifest, options.years)
    if missing_years := sorted(set(options.years or ()) - sources.keys()):
        raise SourceError(f"no source is published for {missing_years}")
    inputs.ledger_files.stage(sources)
    ingest_registry(
        inputs.registry_files.of_sources(REGISTRY_SOURCE_NAMES.values()), outputs
    )
    return True


def _run_yearly(options: argparse.Namespace, inputs: _Inputs, outputs: Outputs) -> bool:
    """Build every report of the given years, or of all, from one staging of their files."""
    watchlist = read_watchlist_csv(outputs.spark, options.watchlist)
    years = options.years or get_sources_by_year(inputs.manifest).keys()
    job = YearlyOutputs(inputs.ledger_files, watchlist, outputs)
    return all(map(_none_failed, job.rebuild(inputs.manifest, years).values()))


def _run_export(options: argparse.Namespace, inputs: _Inputs, outputs: Outputs) -> bool:
    """Export the stored history and transfer report as CSV for the reporting tool."""
    export_history(outputs)
    export_transfers(outputs)
    return True


def _run_query(options: argparse.Namespace, inputs: _Inputs, outputs: Outputs) -> bool:
    """Run a named query on --tables and store its result as Parquet under results/."""
    queries = discover_queries()
    if not options.tables or options.name not in queries:
        raise ErarioError(
            f"give --tables and one of these names: {', '.join(sorted(queries))}"
        )
    outputs.publish(
        f"results/{options.name}", queries[options.name](outputs.spark, options.tables)
    )
    return True


_OPTIONS = {
    "name": {"help": "the name of the query"},
    "--years": {"type": int, "nargs": "+", "metavar": "YEAR"},
    "--entities": {
        "nargs": "+",
        "default": COHORT_ENTITIES,
        "help": "entity codes, or TODOS",
    },
    "--force": {
        "action": "store_true",
        "help": "also extract datasets that have not changed",
    },
    "--item": {"default": DONATIONS_AND_TRANSFERS, "help": "the funding item"},
    "--watchlist": {
        "required": True,
        "help": "a CSV file of descriptions and project codes",
    },
}

_JOBS = {
    "daily": (_run_daily, ["--entities"]),
    "reports": (_run_reports, []),
    "pending": (_run_pending, []),
    "history": (_run_history, ["--years"]),
    "transfers": (_run_transfers, ["--years"]),
    "watchlist": (_run_watchlist, ["--watchlist", "--years", "--item"]),
    "registry": (_run_registry, ["--entities", "--force"]),
    "ingest": (_run_ingest, ["--years"]),
    "yearly": (_run_yearly, ["--watchlist", "--years"]),
    "export": (_run_export, []),
    "query": (_run_query, ["name"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="erario", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, job_options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        inputs = subparser.add_mutually_exclusive_group(required=True)
        inputs.add_argument(
            "--landing", help="a folder of CSV files under their published names"
        )
        inputs.add_argument("--tables", help="a folder of the input tables as Parquet")
        subparser.add_argument(
            "--output", required=True, help="the folder of stored results"
        )
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, default=publisher_today()
        )
        for option in job_options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        outputs = Outputs(spark, options.output)
        return 0 if options.job(options, _open_inputs(options, outputs), outputs) else 1
    except ErarioError as error:
        logger.error("%s", error)
        return 1
