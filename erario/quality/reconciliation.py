"""Reconcile each focus report's tiers and excluded rows against the ledger totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import cast_decimals_to_double, sum_measures_or_zero
from erario.operators.tiers import Tier, aggregate_by_tier
from erario.presets import ENERGY_SECTOR, PENSION_OFFICE, AgencyFocus, SectorFocus
from erario.reports.focus import (
    ReportLayout,
    agency_layout,
    in_sector,
    is_national,
    sector_layout,
    union_reports,
)
from erario.sources.catalog import read_table

_BY_YEAR = ("ano_eje",)


def _aggregate_reconciliation_buckets(
    ledger: DataFrame, layout: ReportLayout, exclusion_tiers: list[Tier]
) -> DataFrame:
    """Aggregate row counts and amounts by year for each report tier and exclusion tier."""
    measures = [
        F.count("*").alias("ledger_rows"),
        *sum_measures_or_zero("pim", "devengado"),
    ]
    aggregated = aggregate_by_tier(
        ledger, exclusion_tiers + layout.tiers, layout.dimensions, measures, "bucket"
    )
    return aggregated.groupBy("ano_eje", "bucket").agg(
        F.sum("ledger_rows").alias("ledger_rows"),
        F.count_if(F.col("bucket").isin([tier.name for tier in layout.tiers])).alias(
            "report_rows"
        ),
        F.sum("pim").alias("pim"),
        F.sum("devengado").alias("devengado"),
    )


def reconcile_tiers(
    ledger: DataFrame,
    sector: SectorFocus = ENERGY_SECTOR,
    agency: AgencyFocus = PENSION_OFFICE,
) -> DataFrame:
    """Return row counts and amounts per report, year and bucket (tier or exclusion reason)."""
    rows_with_year = ledger.filter(F.isnotnull("ano_eje"))
    exclusion_tiers = [
        Tier("not_national", ~is_national().eqNullSafe(True), _BY_YEAR),
        Tier("no_sector", F.isnull("sector_nombre"), _BY_YEAR),
    ]
    no_entity_tier = Tier(
        "no_entity", in_sector(agency) & F.isnull("pliego_nombre"), _BY_YEAR
    )
    return union_reports(
        _aggregate_reconciliation_buckets(
            rows_with_year, sector_layout(sector), exclusion_tiers
        ),
        _aggregate_reconciliation_buckets(
            rows_with_year, agency_layout(agency), [*exclusion_tiers, no_entity_tier]
        ),
    )


def report_tier_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both focus reports against all ledger rows with a non-null year."""
    return cast_decimals_to_double(
        reconcile_tiers(read_table(spark, data_dir, "ledger"))
    )
