"""Roll a fiscal year over from the daily reports into history on its closing date.

The two jobs share one load log, and the daily reports retain a closed year until the history job
has logged it. Whichever job runs first on the closing date, the year is in at least one output.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import cast_decimals_to_double
from erario.functions.periods import fiscal_closing_date, in_years
from erario.jobs.history import HistoryLoader, read_history
from erario.jobs.open_years import refresh_open_years, read_stored_reports
from erario.jobs.running import guarded
from erario.operators.control import collect_small_table, create_small_table
from erario.outcomes import raise_on_spark_errors
from erario.outputs import Outputs
from erario.plans.history import get_pending_years
from erario.presets import CURRENT_YEAR
from erario.reports.condensed import preaggregate_ledger
from erario.reports.focus import TIER
from erario.schemas import FILE_YEAR, STAMP
from erario.sources.catalog import read_table
from erario.sources.yearly import LedgerTable

_DAILY, _HISTORY = "daily", "history"


def summarize_stored_tiers(outputs: Outputs, was_written: Column) -> DataFrame:
    """Return row counts and totals by tier and year for the daily reports and history."""
    daily_df = read_stored_reports(outputs).withColumn("stored_in", F.lit(_DAILY))
    history_df = read_history(outputs).withColumn("stored_in", F.lit(_HISTORY))
    return (
        daily_df.unionByName(history_df, allowMissingColumns=True)
        .groupBy("stored_in", "report", "ano_eje", TIER)
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(measure).alias(measure) for measure in ("pim", "devengado")),
            F.max(STAMP).alias(STAMP),
            F.bool_or(was_written).alias("written"),
        )
    )


@contextmanager
def _materialize_years(
    ledger: LedgerTable, years: Collection[int]
) -> Iterator[LedgerTable]:
    """Pre-aggregate the years once for all runs, persisting to disk to leave memory for the runs.

    If the years cannot be read together, fall back to the full ledger so that each run can still
    write the years it is able to read.
    """
    aggregated_df = preaggregate_ledger(ledger.ledger.filter(in_years(years))).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        is_readable = guarded(aggregated_df.count, lambda reason: None) is not None
        yield LedgerTable(aggregated_df) if is_readable else ledger
    finally:
        aggregated_df.unpersist()


def year_close_rollover(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run both jobs the day before and the day a year closes; summarize outputs after each run."""
    outputs = Outputs(spark, output_dir)
    ledger = LedgerTable(read_table(spark, data_dir, "ledger"))
    manifest = read_table(spark, data_dir, "source_manifest")

    def run_history(ledger: LedgerTable, as_of: date) -> Column:
        outcomes = HistoryLoader(ledger, manifest, outputs).load_pending(as_of)
        raise_on_spark_errors(outcomes)
        was_loaded = in_years(
            (outcome.year for outcome in outcomes if not outcome.failed), FILE_YEAR
        )
        return (F.col("stored_in") == _HISTORY) & was_loaded

    def run_daily(ledger: LedgerTable, as_of: date) -> Column:
        result = refresh_open_years(ledger, manifest, outputs, as_of)
        return (F.col("stored_in") == _DAILY) & F.lit(result.rebuilt)

    close_date = fiscal_closing_date(year)
    prev_date = close_date - timedelta(days=1)
    runs = [
        (run_history, prev_date),
        (run_daily, prev_date),
        (run_daily, close_date),
        (run_history, close_date),
        (run_daily, close_date),
    ]
    years = {*get_pending_years(outputs.log.read(), close_date), year, year + 1}
    summary_rows = []
    with _materialize_years(ledger, years) as shared_ledger:
        for run_no, (run_job, as_of) in enumerate(runs, 1):
            was_written = run_job(shared_ledger, as_of)
            summary_df = summarize_stored_tiers(outputs, was_written).select(
                F.lit(run_no).alias("run_no"), "*"
            )
            summary_rows += collect_small_table(summary_df)
    return cast_decimals_to_double(
        create_small_table(spark, summary_rows, summary_df.schema)
    )
