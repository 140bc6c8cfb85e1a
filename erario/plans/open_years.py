"""Determine which fiscal years the daily reports cover and whether they must be rebuilt."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.periods import in_years, last_closed_year, stamp
from erario.operators.control import create_small_table
from erario.presets import FIRST_DAILY_YEAR
from erario.sinks.load_log import HISTORY_JOB, SUMMARY_JOB, get_latest_loads
from erario.sources.catalog import read_table
from erario.sources.manifest import filter_daily_sources, select_preferred_sources

# Run dates on both sides of two year ends, where the set of open years changes.
_YEAR_END_DATES = (
    date(2026, 12, 31),
    date(2027, 1, 15),
    date(2027, 2, 1),
    date(2028, 1, 10),
    date(2028, 2, 1),
)


def _iter_candidate_years(as_of: date) -> Iterator[tuple[date, int, str, bool]]:
    last_closed = last_closed_year(as_of)
    for year in range(min(FIRST_DAILY_YEAR, last_closed + 1), as_of.year + 1):
        yield as_of, year, str(year), year <= last_closed


def _find_open_years(load_log: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return open years, plus closed years not yet in history so they stay in the reports."""
    candidates = create_small_table(
        load_log.sparkSession,
        (row for as_of in run_dates for row in _iter_candidate_years(as_of)),
        "as_of date, ano_eje int, load_unit string, is_closed boolean",
    )
    archived = get_latest_loads(load_log, HISTORY_JOB).select(
        "load_unit", F.lit(True).alias("is_closed")
    )
    return candidates.join(archived, ["load_unit", "is_closed"], "left_anti")


def _get_last_successful_run(load_log: DataFrame) -> DataFrame:
    """Return the years loaded by the latest successful run, with their versions and total count."""
    job_window = Window.partitionBy("job_name")
    return (
        get_latest_loads(load_log, SUMMARY_JOB)
        .withColumn("last_run_id", F.max("run_id").over(job_window))
        .filter(F.col("run_id") == F.col("last_run_id"))
        .select(
            "load_unit",
            "loaded_version",
            F.count("*").over(job_window).alias("years_loaded"),
        )
    )


def plan_open_years(
    manifest: DataFrame, load_log: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Build a load plan with one row per run date and open year.

    A year's `state` is `new` or `unchanged` if it is to be read from `source_name` at `version`,
    `unpublished` if it has just started and has no source yet, and `unknown` otherwise. `version`
    never decreases, since a stale mirror can serve an old one. `rebuild` is true when the inputs
    have changed and all required versions are known.
    """
    published = F.col("source_version")
    loaded = F.col("loaded_version")
    is_first_month = (F.col("ano_eje") == F.year("as_of")) & (F.month("as_of") == 1)
    state = (
        F.when(is_first_month & F.isnull("source_name"), "unpublished")
        .when(published.isNull(), "unknown")
        .when(published <= loaded, "unchanged")
        .otherwise("new")
    )
    version = F.when(published.isNotNull(), F.greatest(published, loaded))

    def count_years(target_state: str) -> Column:
        return F.count_if(state == target_state).over(Window.partitionBy("as_of"))

    # With no new years, the years to read are a subset of the last run's, so compare the counts.
    last_year_count = F.max("years_loaded").over(Window.partitionBy("as_of"))
    has_changed = (count_years("new") > 0) | ~count_years("unchanged").eqNullSafe(
        last_year_count
    )
    return (
        _find_open_years(load_log, run_dates)
        .join(
            select_preferred_sources(filter_daily_sources(manifest)),
            "load_unit",
            "left",
        )
        .join(_get_last_successful_run(load_log), "load_unit", "left")
        .select(
            "as_of",
            "ano_eje",
            state.alias("state"),
            "source_name",
            version.alias("version"),
            stamp(version).alias("stamp"),
            (has_changed & (count_years("unknown") == 0)).alias("rebuild"),
        )
    )


def open_year_plan(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = _YEAR_END_DATES
) -> DataFrame:
    """Return each run date's open years, their row counts, and whether to rebuild the reports."""
    manifest = read_table(spark, data_dir, "source_manifest")
    plan = plan_open_years(manifest, read_table(spark, data_dir, "load_log"), run_dates)
    years = {
        year for as_of in run_dates for _, year, *_ in _iter_candidate_years(as_of)
    }
    row_counts = (
        read_table(spark, data_dir, "ledger")
        .filter(in_years(years))
        .groupBy("ano_eje")
        .agg(F.count("*").alias("ledger_rows"))
    )
    plan_with_counts = plan.join(row_counts, "ano_eje", "left").fillna(
        {"ledger_rows": 0}
    )
    return plan_with_counts.select(
        "as_of", "ano_eje", "state", "stamp", "rebuild", "ledger_rows"
    )
