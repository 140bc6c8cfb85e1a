"""The two focus reports: one sector or agency in detail, with summary rows for its peers.

Each report is a single table of disjoint tiers, identified by `nivel_detalle`, so a reporting tool
can sum any subset of its rows without double counting. Only the national level of government is
covered. Rows that cannot be assigned a tier because the sector or entity name is missing are
excluded; `erario.quality.reconciliation` accounts for them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.labels import (
    classifier_path,
    label,
    project_label,
    spending_class_label,
)
from erario.functions.money import cast_decimals_to_double, sum_measures
from erario.functions.periods import month_name, month_start
from erario.operators.tiers import Tier, aggregate_by_tier
from erario.presets import (
    ENERGY_SECTOR,
    OTHER_SECTORS_TIER,
    PENSION_OFFICE,
    AgencyFocus,
    SectorFocus,
)
from erario.schemas import MEASURES, MEASURES_BEFORE_PAYMENT, names
from erario.sources.catalog import read_table

TIER = "nivel_detalle"

_AGENCY_DIMENSIONS = names("""
    sector_nombre pliego ejecutora tipo_act_proy_nombre generica fuente_financiamiento
    rubro rubro_nombre finalidad producto_proyecto actividad_accion_obra
    actividad_accion_obra_nombre programa_ppto sec_func clasificador ano_eje mes_eje mes fecha
""")
_SECTOR_DIMENSIONS = tuple(
    name for name in _AGENCY_DIMENSIONS if name not in ("finalidad", "fecha")
)

_DERIVED_DIMENSIONS = {
    "pliego": partial(label, "pliego"),
    "ejecutora": partial(label, "ejecutora"),
    "generica": spending_class_label,
    "fuente_financiamiento": partial(label, "fuente_financiamiento"),
    "producto_proyecto": project_label,
    "programa_ppto": partial(label, "programa_ppto"),
    "clasificador": classifier_path,
    "mes": lambda: month_name(F.col("mes_eje")),
    "fecha": lambda: month_start(F.col("ano_eje"), F.col("mes_eje")),
}

SECTOR_REPORT_COLUMNS = (TIER, *_SECTOR_DIMENSIONS, *MEASURES_BEFORE_PAYMENT)
AGENCY_REPORT_COLUMNS = (TIER, *_AGENCY_DIMENSIONS, *MEASURES)


@dataclass(frozen=True)
class ReportLayout:
    """The tiers and grouping dimensions that a focus report applies to national ledger rows."""

    tiers: list[Tier]
    dimensions: dict[str, Column]


def is_national() -> Column:
    """Match national government ledger rows. Padded level codes do not match."""
    return F.col("nivel_gobierno") == "E"


def in_sector(focus: SectorFocus | AgencyFocus) -> Column:
    """Match ledger rows in the focus sector; null if the sector name is null."""
    return F.col("sector_nombre") == focus.sector


def in_agency(focus: AgencyFocus) -> Column:
    """Match ledger rows of the focus agency; null if a null name leaves the result unknown."""
    return in_sector(focus) & F.col("pliego_nombre").rlike(f"(?iu){focus.name_pattern}")


def report_dimensions(columns: Sequence[str]) -> dict[str, Column]:
    """Map each report column to its ledger expression; most pass through unchanged."""
    return {
        name: (
            _DERIVED_DIMENSIONS[name]() if name in _DERIVED_DIMENSIONS else F.col(name)
        )
        for name in columns
    }


def sector_layout(focus: SectorFocus) -> ReportLayout:
    """Define the tiers: other sectors by spending type and year, the focus sector in detail."""
    summary_dimensions = ("sector_nombre", "tipo_act_proy_nombre", "ano_eje")
    tiers = [
        Tier(OTHER_SECTORS_TIER, ~in_sector(focus), summary_dimensions),
        Tier(focus.detail_tier, in_sector(focus), _SECTOR_DIMENSIONS),
    ]
    return ReportLayout(tiers, report_dimensions(_SECTOR_DIMENSIONS))


def agency_layout(focus: AgencyFocus) -> ReportLayout:
    """Define the tiers: other sectors by year, siblings by executing unit, the agency in detail.

    Sibling entities are grouped by their raw codes and names, so two codes that differ only in
    padding produce two rows with the same label.
    """
    raw_dimensions = {
        f"written_{name}": F.col(name)
        for name in ("pliego", "pliego_nombre", "ejecutora", "ejecutora_nombre")
    }
    summary_dimensions = ("sector_nombre", "ano_eje")
    tiers = [
        Tier(OTHER_SECTORS_TIER, ~in_sector(focus), summary_dimensions),
        Tier(focus.detail_tier, in_agency(focus), _AGENCY_DIMENSIONS),
        Tier(
            focus.sibling_tier,
            in_sector(focus) & F.isnotnull("pliego_nombre"),
            (*summary_dimensions, "pliego", "ejecutora", *raw_dimensions),
        ),
    ]
    return ReportLayout(tiers, report_dimensions(_AGENCY_DIMENSIONS) | raw_dimensions)


def _build_report(
    ledger: DataFrame, layout: ReportLayout, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    measures = sum_measures(*(name for name in columns if name in MEASURES))
    national_rows = ledger.filter(is_national())
    report = aggregate_by_tier(
        national_rows, layout.tiers, layout.dimensions, measures, TIER, by
    )
    return report.drop(*(name for name in layout.dimensions if name not in columns))


def sector_report(
    ledger: DataFrame, focus: SectorFocus = ENERGY_SECTOR, by: Sequence[str] = ()
) -> DataFrame:
    """Build the unsorted sector report, with `by` as additional grouping columns."""
    return _build_report(ledger, sector_layout(focus), SECTOR_REPORT_COLUMNS, by)


def agency_report(
    ledger: DataFrame, focus: AgencyFocus = PENSION_OFFICE, by: Sequence[str] = ()
) -> DataFrame:
    """Build the unsorted agency report, with `by` as additional grouping columns."""
    return _build_report(ledger, agency_layout(focus), AGENCY_REPORT_COLUMNS, by)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a focus report by year, tier and sector, then by descending budget."""
    return report.orderBy(
        F.asc_nulls_last("ano_eje"), TIER, "sector_nombre", F.desc_nulls_last("pim")
    )


def count_detail_rows(
    ledger: DataFrame,
    by: str,
    sector: SectorFocus = ENERGY_SECTOR,
    agency: AgencyFocus = PENSION_OFFICE,
) -> DataFrame:
    """Count the ledger rows that feed each report's detail tier, grouped by the `by` column."""
    focus_rows = ledger.filter(is_national() & (in_sector(sector) | in_sector(agency)))
    return focus_rows.groupBy(by).agg(
        F.count_if(in_sector(sector)).alias("sector_detail_rows"),
        F.count_if(in_agency(agency)).alias("agency_detail_rows"),
    )


def union_reports(sector_rows: DataFrame, agency_rows: DataFrame) -> DataFrame:
    """Union both reports using the agency schema, with a leading `report` discriminator column."""
    return agency_rows.select(F.lit("agency").alias("report"), "*").unionByName(
        sector_rows.withColumn("report", F.lit("sector")), allowMissingColumns=True
    )


def tier_counts(combined_reports: DataFrame, year_column: str = "ano_eje") -> DataFrame:
    """Count the rows of the unioned reports by report, tier and year, excluding null years."""
    rows_with_year = combined_reports.filter(F.isnotnull(year_column))
    return rows_with_year.groupBy("report", TIER, year_column).agg(
        F.count("*").alias("row_count")
    )


def sector_focus_report(
    spark: SparkSession, data_dir: str, focus: SectorFocus = ENERGY_SECTOR
) -> DataFrame:
    """Return one sector's detailed spending, with summary totals for other national sectors."""
    report = sector_report(read_table(spark, data_dir, "ledger"), focus)
    return sort_report(cast_decimals_to_double(report))


def agency_focus_report(
    spark: SparkSession, data_dir: str, focus: AgencyFocus = PENSION_OFFICE
) -> DataFrame:
    """Return one agency in detail, its sibling entities by unit, and other sectors by year."""
    return cast_decimals_to_double(
        agency_report(read_table(spark, data_dir, "ledger"), focus)
    )


def report_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per tier for each focus report and year, largest first, to spot sparse years."""
    ledger = read_table(spark, data_dir, "ledger")
    counts = tier_counts(union_reports(sector_report(ledger), agency_report(ledger)))
    return counts.orderBy("report", "ano_eje", F.desc("row_count"), TIER)
