"""Maintain a table of monthly project totals by merging in reissued years by key."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    sum_measures_or_zero,
)
from erario.functions.periods import in_years
from erario.operators.reuse import cached
from erario.outputs import Outputs
from erario.schemas import MONEY_TOTAL, build_schema
from erario.sinks.tables import PartitionedTable
from erario.sources.catalog import read_table
from erario.sources.reissues import copy_rows, newest_copies
from erario.sources.usable import filter_project_rows

logger = logging.getLogger(__name__)

_MERGE_KEYS = ["cui", "ano_eje", "mes_eje"]
_MEASURES = ("pim", "devengado")
_ACTIONS = ("inserted", "updated", "deleted")

TOTALS_SCHEMA = build_schema(*_MERGE_KEYS, *_MEASURES, "last_action")


@dataclass(frozen=True)
class MergeCounts:
    """The number of keys inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


def project_totals(ledger_df: DataFrame) -> DataFrame:
    """Sum budget and spending by project, year and month, treating a null month as month 0."""
    dated_df = ledger_df.filter(F.isnotnull("ano_eje")).withColumn(
        "mes_eje", zero_if_null("mes_eje")
    )
    return (
        filter_project_rows(dated_df)
        .groupBy(*_MERGE_KEYS)
        .agg(*sum_measures_or_zero(*_MEASURES))
    )


def _diff_totals(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return each key from either side with new totals and a merge `action` (null if unchanged)."""
    old, new = F.col("old"), F.col("new")
    measures = F.struct(
        *(F.col(measure).cast(MONEY_TOTAL).alias(measure) for measure in _MEASURES)
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    return (
        target_df.select(*_MERGE_KEYS, measures.alias("old"), "last_action")
        .join(
            source_df.select(*_MERGE_KEYS, measures.alias("new")), _MERGE_KEYS, "full"
        )
        .withColumns(
            {"action": action, "last_action": F.coalesce(action, "last_action")}
        )
        .select(*_MERGE_KEYS, "new.*", "last_action", "action")
    )


def merge_years(
    table: PartitionedTable, totals_df: DataFrame, years: Collection[int]
) -> MergeCounts:
    """Upsert and delete rows so that the given years match `totals_df`, recording `last_action`.

    Unchanged rows keep their previous action, so the merge is idempotent.
    """
    action = F.col("action")
    is_retained = ~action.eqNullSafe("deleted")
    with cached(
        _diff_totals(table.read_for_rewrite(years), totals_df.filter(in_years(years)))
    ) as diff_df:
        *counts, changed_years, nonempty_years = diff_df.agg(
            *(F.count_if(action == name) for name in _ACTIONS),
            F.collect_set(F.when(action.isNotNull(), F.col("ano_eje"))),
            F.collect_set(F.when(is_retained, F.col("ano_eje"))),
        ).first()
        if changed_years:
            table.rewrite(diff_df.filter(is_retained & in_years(changed_years)))
    for empty_year in set(changed_years) - set(nonempty_years):
        table.empty_partition(empty_year)
    logger.info("project totals: %d inserted, %d updated, %d deleted", *counts)
    return MergeCounts(*counts)


def project_totals_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each year's latest reissue into the stored project totals and return the table.

    If the table was never completely written, it is initialized from the ledger totals.
    """
    table = Outputs(spark, output_dir).partitioned(
        "project_totals", TOTALS_SCHEMA, by="ano_eje"
    )
    if not table.is_complete():
        initial_totals_df = project_totals(read_table(spark, data_dir, "ledger"))
        table.overwrite(initial_totals_df.withColumn("last_action", F.lit("kept")))
    reissues_df = read_table(spark, data_dir, "ledger_reissues")
    latest_reissues = newest_copies(reissues_df)
    merge_years(
        table, project_totals(copy_rows(reissues_df, latest_reissues)), latest_reissues
    )
    return cast_decimals_to_double(table.read())
