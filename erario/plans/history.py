"""Determine which closed fiscal years still need to be loaded into history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.periods import in_years, last_closed_year
from erario.operators.control import create_year_table
from erario.presets import FIRST_YEAR
from erario.reports.focus import count_detail_rows
from erario.sinks.load_log import HISTORY_JOB, get_latest_loads, get_loaded_versions
from erario.sources.catalog import read_table
from erario.sources.manifest import select_preferred_sources


def get_archived_years(load_log: DataFrame) -> set[int]:
    """Return the years already loaded into history."""
    return set(get_loaded_versions(load_log, HISTORY_JOB))


def get_pending_years(
    load_log: DataFrame, as_of: date, first_year: int = FIRST_YEAR
) -> list[int]:
    """Return the closed years missing from history, in ascending order."""
    closed_years = range(first_year, last_closed_year(as_of) + 1)
    return sorted(set(closed_years) - get_archived_years(load_log))


def plan_history(
    ledger: DataFrame, manifest: DataFrame, load_log: DataFrame, as_of: date
) -> DataFrame:
    """Return the history load decision and detail row counts for each year up to `as_of`."""
    years = range(FIRST_YEAR, as_of.year + 1)
    count_cols = ("sector_detail_rows", "agency_detail_rows")
    decision = (
        F.when(F.isnotnull("run_id"), "logged")
        .when(F.col("ano_eje") > last_closed_year(as_of), "open")
        .when(F.isnull("source_name"), "no_source")
        .when(F.least(*count_cols) == 0, "no_detail")
        .otherwise("load")
    )
    return (
        create_year_table(ledger.sparkSession, years)
        .join(get_latest_loads(load_log, HISTORY_JOB), "load_unit", "left")
        .join(select_preferred_sources(manifest), "load_unit", "left")
        .join(
            count_detail_rows(ledger.filter(in_years(years)), "ano_eje"),
            "ano_eje",
            "left",
        )
        .fillna(0, count_cols)
        .select("ano_eje", decision.alias("decision"), *count_cols)
    )


def history_load_plan(
    spark: SparkSession, data_dir: str, as_of: date = date(2027, 2, 1)
) -> DataFrame:
    """Dry-run the history load, classifying each year as loaded, still open, rejected or ready."""
    return plan_history(
        read_table(spark, data_dir, "ledger"),
        read_table(spark, data_dir, "source_manifest"),
        read_table(spark, data_dir, "load_log"),
        as_of,
    )
