"""The cohort: the focus sector's investment projects that have budget or spending in a year."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.codes import PROJECT_CODE_PATTERN, PROJECT_TYPE
from erario.functions.conditions import explode_matching_conditions
from erario.functions.money import (
    cast_decimals_to_double,
    has_budget_or_spending,
    sum_or_zero,
)
from erario.functions.periods import in_years
from erario.operators.control import create_small_table
from erario.presets import (
    ALL_ENTITIES,
    COHORT_ENTITIES,
    CURRENT_YEAR,
    ENERGY_SECTOR,
    REPORTED_YEARS,
    SectorFocus,
)
from erario.reports.focus import TIER, in_sector, is_national, report_dimensions
from erario.schemas import MEASURES, MONEY_TOTAL, build_schema
from erario.sources.catalog import read_table

COHORT_SCHEMA = build_schema("cui", "pim", "devengado")

_MEASURES = ("pim", "devengado")


def sector_detail_rows(
    ledger: DataFrame, focus: SectorFocus = ENERGY_SECTOR
) -> DataFrame:
    """Return the sector report's detail tier, unaggregated, with the columns a cohort needs.

    The cohort aggregates these rows anyway, so this avoids the report's wide shuffle.
    """
    columns = {
        TIER: F.lit(focus.detail_tier),
        **report_dimensions(
            ("ano_eje", "pliego", "tipo_act_proy_nombre", "producto_proyecto")
        ),
        **{measure: F.col(MEASURES[measure]) for measure in _MEASURES},
    }
    return (
        ledger.filter(is_national() & in_sector(focus))
        .withColumns(columns)
        .select(*columns)
    )


def _select_project_rows(report: DataFrame, focus: SectorFocus) -> DataFrame:
    """Select a typed or all-string sector report's project rows, parsing `cui` from the label."""
    is_project = (F.col(TIER) == focus.detail_tier) & (
        F.col("tipo_act_proy_nombre") == PROJECT_TYPE
    )
    projects = report.filter(is_project).select(
        F.col("ano_eje").try_cast("int").alias("ano_eje"),
        "pliego",
        F.regexp_substr("producto_proyecto", F.lit(rf"\A{PROJECT_CODE_PATTERN}")).alias(
            "cui"
        ),
        *(F.col(measure).try_cast(MONEY_TOTAL).alias(measure) for measure in _MEASURES),
    )
    return projects.filter(F.isnotnull("cui"))


def _in_entities(entities: Collection[str]) -> Column:
    if list(entities) == [ALL_ENTITIES]:
        return F.lit(True)
    return F.substring("pliego", 1, 3).isin(list(entities))


def _aggregate_active_projects(
    projects: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    aggregates = (sum_or_zero(measure).alias(measure) for measure in _MEASURES)
    return (
        projects.groupBy(*by, "cui").agg(*aggregates).filter(has_budget_or_spending())
    )


def get_active_projects(
    report: DataFrame,
    year: int = CURRENT_YEAR,
    entities: Collection[str] = COHORT_ENTITIES,
    focus: SectorFocus = ENERGY_SECTOR,
) -> DataFrame:
    """Return the `cui`, `pim` and `devengado` of each active project in a sector report.

    The report may be typed or all-string; unparseable measures count as 0. Entities are
    three-character codes, and `[ALL_ENTITIES]` selects the whole sector.
    """
    projects = _select_project_rows(report, focus)
    return _aggregate_active_projects(
        projects.filter((F.col("ano_eje") == year) & _in_entities(entities))
    )


def build_ledger_cohort(
    ledger: DataFrame,
    year: int = CURRENT_YEAR,
    entities: Collection[str] = COHORT_ENTITIES,
) -> DataFrame:
    """Build the cohort directly from the ledger, for use when no sector report is stored."""
    return get_active_projects(sector_detail_rows(ledger), year, entities)


def compute_fingerprint(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `cohort_size` and `cohort_hash`, the MD5 of the sorted, comma-separated codes.

    MD5 needs a single input string, which is at most 80 MB with seven-digit codes. The codes are
    sorted and concatenated in parallel in up to 1,000 prefix buckets, so only the final merge of
    the buckets runs in a single task.
    """
    prefix_buckets = cohort.groupBy(*by, F.substring("cui", 1, 3)).agg(
        F.count("*").alias("size"),
        F.array_join(F.sort_array(F.collect_list("cui")), ",").alias("codes"),
    )
    cohort_size = sum_or_zero("size")
    digest = F.md5(F.array_join(F.sort_array(F.collect_list("codes")), ","))
    return prefix_buckets.groupBy(*by).agg(
        cohort_size.alias("cohort_size"),
        F.when(cohort_size > 0, digest).alias("cohort_hash"),
    )


def active_project_cohort(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    entities: Collection[str] = COHORT_ENTITIES,
) -> DataFrame:
    """Return the given entities' investment projects that have budget or spending in `year`."""
    return cast_decimals_to_double(
        build_ledger_cohort(read_table(spark, data_dir, "ledger"), year, entities)
    )


def cohort_fingerprint(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORTED_YEARS
) -> DataFrame:
    """Return each year's cohort size and hash, for the default entities and the whole sector."""
    entity_groups = {
        ",".join(entities): entities for entities in (COHORT_ENTITIES, [ALL_ENTITIES])
    }
    matched_group = explode_matching_conditions(
        {name: _in_entities(codes) for name, codes in entity_groups.items()}
    )
    report = sector_detail_rows(
        read_table(spark, data_dir, "ledger").filter(in_years(years))
    )
    projects = _select_project_rows(report, ENERGY_SECTOR).withColumn(
        "entities", matched_group
    )
    key_columns = ["ano_eje", "entities"]
    expected_keys = [(year, name) for year in years for name in entity_groups]
    return (
        create_small_table(spark, expected_keys, build_schema(*key_columns))
        .join(
            compute_fingerprint(
                _aggregate_active_projects(projects, key_columns), key_columns
            ),
            key_columns,
            "left",
        )
        .fillna({"cohort_size": 0})
    )
