"""Views across ledger versions: a multi-year series and the changes introduced by reissues."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.conditions import any_of
from erario.functions.money import cast_decimals_to_double, zero_if_null, sum_measures
from erario.functions.periods import in_years
from erario.presets import ARCHIVED_YEARS, CURRENT_YEAR
from erario.reports.focus import is_national
from erario.schemas import MEASURES, MEASURES_BEFORE_PAYMENT
from erario.sources.catalog import read_table
from erario.sources.reissues import copy_rows, newest_copies

_CELL_KEYS = ("ano_eje", "sec_ejec", "sec_func", "meta", "rubro", "mes_eje")
_COMPARED_MEASURES = ("pim", "devengado")


def build_sector_series(
    ledger: DataFrame,
    reissues: DataFrame,
    archived_years: Collection[int],
    open_years: Collection[int],
) -> DataFrame:
    """Build national totals by year, sector and spending type, with a single `origin` per year.

    Archived years are read from the ledger. An open year is read entirely from its latest reissue,
    or from the ledger if it was never reissued.
    """
    unarchived_years = set(open_years) - set(archived_years)
    latest_versions = newest_copies(reissues.filter(in_years(unarchived_years)))
    ledger_rows = ledger.filter(
        in_years({*archived_years, *unarchived_years} - latest_versions.keys())
    )
    origin = F.when(in_years(archived_years), "history").otherwise("daily")
    return (
        ledger_rows.unionByName(copy_rows(reissues, latest_versions))
        .filter(is_national() & F.isnotnull("sector_nombre"))
        .groupBy(
            "ano_eje", "sector_nombre", "tipo_act_proy_nombre", origin.alias("origin")
        )
        .agg(*sum_measures(*MEASURES_BEFORE_PAYMENT))
    )


def find_restatements(ledger: DataFrame, reissues: DataFrame) -> DataFrame:
    """Diff each year's latest reissue against the ledger by unit, goal, funding item and month.

    Both versions are summed in a single conditional aggregation to avoid a join.
    """
    latest_versions = newest_copies(reissues)
    old_rows = ledger.filter(in_years(latest_versions)).withColumn("side", F.lit("old"))
    new_rows = copy_rows(reissues, latest_versions).withColumn("side", F.lit("new"))
    aggregates = [
        F.sum(F.when(F.col("side") == side, zero_if_null(MEASURES[measure]))).alias(
            f"{side}_{measure}"
        )
        for measure in _COMPARED_MEASURES
        for side in ("old", "new")
    ]
    totals = old_rows.unionByName(new_rows).groupBy(*_CELL_KEYS).agg(*aggregates)

    is_changed = any_of(
        F.col(f"old_{measure}") != F.col(f"new_{measure}")
        for measure in _COMPARED_MEASURES
    )
    change_type = (
        F.when(F.isnull("old_pim"), "added")
        .when(F.isnull("new_pim"), "removed")
        .when(is_changed, "changed")
    )
    changes = totals.select(
        *_CELL_KEYS,
        change_type.alias("change_type"),
        *totals.columns[len(_CELL_KEYS) :],
    )
    return changes.filter(F.isnotnull("change_type"))


def history_with_open_years(
    spark: SparkSession,
    data_dir: str,
    archived_years: Collection[int] = ARCHIVED_YEARS,
    open_years: Collection[int] = (CURRENT_YEAR, CURRENT_YEAR + 1),
) -> DataFrame:
    """Return one reporting series of frozen archived years and the latest data for open years."""
    ledger = read_table(spark, data_dir, "ledger")
    reissues = read_table(spark, data_dir, "ledger_reissues")
    return cast_decimals_to_double(
        build_sector_series(ledger, reissues, archived_years, open_years)
    )


def ledger_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the loaded ledger and each year's latest reissue."""
    ledger = read_table(spark, data_dir, "ledger")
    return cast_decimals_to_double(
        find_restatements(ledger, read_table(spark, data_dir, "ledger_reissues"))
    )
