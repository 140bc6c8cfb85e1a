"""Institutional budget rollups, reallocations between goals and territorial spending flows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.codes import executing_unit, ledger_cui
from erario.functions.money import (
    cast_decimals_to_double,
    ratio,
    sum_or_zero,
    sum_measures,
    sum_measures_or_zero,
)
from erario.functions.text import non_blank, trimmed, zero_stripped
from erario.schemas import MEASURES
from erario.sources.catalog import read_table
from erario.sources.usable import filter_valid_unit_rows

_HIERARCHY_COLUMNS = ("nivel_gobierno", "sector", "pliego", "sec_ejec")


def compute_hierarchy_totals(ledger: DataFrame) -> DataFrame:
    """Roll up yearly totals by government level, sector, entity and unit.

    `depth` is the number of hierarchy columns grouped on, which distinguishes a null code from a
    subtotal. Rows are pre-aggregated by unit and project, so only those totals are expanded into
    the five grouping sets.
    """
    leaf_totals = (
        ledger.withColumns(
            {
                "cui": ledger_cui(),
                **{name: non_blank(name) for name in _HIERARCHY_COLUMNS},
            }
        )
        .groupBy("ano_eje", *_HIERARCHY_COLUMNS, "cui")
        .agg(F.count("*").alias("row_count"), *sum_measures(*MEASURES))
    )
    grouping_sets = [
        ("ano_eje", *_HIERARCHY_COLUMNS[:depth])
        for depth in range(len(_HIERARCHY_COLUMNS) + 1)
    ]
    return (
        leaf_totals.groupingSets(grouping_sets, "ano_eje", *_HIERARCHY_COLUMNS)
        .agg(
            (len(_HIERARCHY_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count_distinct("cui").alias("projects"),
            *(F.sum(name).alias(name) for name in ("row_count", *MEASURES)),
        )
        .select(
            "ano_eje", "depth", *_HIERARCHY_COLUMNS, "row_count", "projects", *MEASURES
        )
    )


def compute_budget_modifications(ledger: DataFrame) -> DataFrame:
    """Sum goal-level increases and cuts against the opening budget, per unit and year.

    `reallocated` is the amount by which increases and cuts offset each other within the unit.
    """
    opening, modified = F.col("pia"), F.col("pim")
    increases = sum_or_zero(F.when(modified > opening, modified - opening))
    cuts = sum_or_zero(F.when(modified < opening, opening - modified))
    return (
        filter_valid_unit_rows(ledger)
        .groupBy("sec_ejec", "ano_eje", trimmed("sec_func"))
        .agg(*sum_measures_or_zero("pia", "pim"))
        .groupBy("sec_ejec", "ano_eje")
        .agg(
            F.sum(opening).alias("pia"),
            F.sum(modified).alias("pim"),
            increases.alias("increases"),
            cuts.alias("cuts"),
            F.least(increases, cuts).alias("reallocated"),
            F.count_if((opening == 0) & (modified > 0)).alias("new_goals"),
        )
    )


def compute_territorial_flows(ledger: DataFrame) -> DataFrame:
    """Aggregate yearly spending by managing department (origin) and goal department (destination)."""
    endpoints = {
        "origin": zero_stripped("departamento_ejecutora"),
        "destination": zero_stripped("departamento_meta"),
    }
    flows = (
        ledger.withColumns(endpoints)
        .dropna(subset=["ano_eje", *endpoints])
        .groupBy("ano_eje", *endpoints)
        .agg(
            *sum_measures_or_zero("devengado"),
            F.count_distinct(executing_unit()).alias("units"),
        )
    )
    accrued = F.col("devengado")
    destination_total = F.sum(accrued).over(
        Window.partitionBy("ano_eje", "destination")
    )
    pair_window = Window.partitionBy(
        "ano_eje", F.least(*endpoints), F.greatest(*endpoints)
    )
    reverse_flow = F.when(F.equal_null(*endpoints), accrued).otherwise(
        F.sum(accrued).over(pair_window) - accrued
    )
    return flows.withColumns(
        {
            "destination_share": ratio(accrued, destination_total),
            "net_flow": accrued - reverse_flow,
        }
    )


def institutional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals for every spending phase at each level of the institutional hierarchy."""
    return cast_decimals_to_double(
        compute_hierarchy_totals(read_table(spark, data_dir, "ledger"))
    )


def budget_modifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unit's budget changes and the amount reallocated between its goals."""
    return cast_decimals_to_double(
        compute_budget_modifications(read_table(spark, data_dir, "ledger"))
    )


def territorial_spending_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much spending is managed in one department for goals located in another."""
    return cast_decimals_to_double(
        compute_territorial_flows(read_table(spark, data_dir, "ledger"))
    )
