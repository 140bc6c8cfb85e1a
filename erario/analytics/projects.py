"""Investment project portfolio analytics based on the ledger.

Rows are pre-aggregated by project and period before any window or join, so projects charged by
many units do not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.analytics.stages import latest_stage
from erario.functions.money import (
    cast_decimals_to_double,
    has_budget_or_spending,
    zero_if_null,
    ratio,
    sum_parsed_numbers,
    sum_or_zero,
    sum_measures_or_zero,
)
from erario.functions.periods import (
    in_years,
    ledger_month_index,
    month_index,
    month_index_start,
)
from erario.functions.text import non_blank
from erario.functions.values import parse_number
from erario.presets import CURRENT_YEAR, REPORTED_YEARS
from erario.sources.catalog import read_table
from erario.sources.usable import (
    filter_project_rows,
    filter_valid_registry_rows,
    filter_valid_status_reports,
)


def rank_projects_by_unspent_budget(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` projects by unspent budget per year and entity, with their share of it."""
    entity_keys = ["ano_eje", "pliego"]
    unspent = F.col("unspent")
    projects = (
        filter_project_rows(ledger)
        .withColumn("pliego", non_blank("pliego"))
        .dropna(subset=entity_keys)
        .groupBy(*entity_keys, "cui")
        .agg(*sum_measures_or_zero("pim", "devengado"))
        .withColumn("unspent", F.col("pim") - F.col("devengado"))
        .filter(unspent > 0)
    )
    # Spark applies the `place` limit before the shuffle, so no task receives a whole large entity.
    rank = F.row_number().over(
        Window.partitionBy(*entity_keys).orderBy(unspent.desc(), "cui")
    )
    top_projects = projects.withColumn("place", rank).filter(F.col("place") <= top_n)
    entity_totals = projects.groupBy(*entity_keys).agg(
        F.sum(unspent).alias("all_unspent")
    )
    share = ratio(unspent, F.col("all_unspent")).alias("unspent_share")
    return top_projects.join(entity_totals, entity_keys).select(
        *entity_keys, "place", "cui", "pim", "devengado", unspent, share
    )


def compute_project_turnover(
    ledger: DataFrame, years: Sequence[int] = REPORTED_YEARS
) -> DataFrame:
    """Classify project activity over consecutive years as entered, stayed, returned or left."""
    year = F.col("ano_eje")
    active_years = F.col("active_years")
    projects = (
        filter_project_rows(ledger.filter(in_years(years)))
        .groupBy("cui", year)
        .agg(*sum_measures_or_zero("pim", "devengado"))
        .groupBy("cui")
        .agg(
            F.collect_list(F.when(has_budget_or_spending(), year)).alias(
                "active_years"
            ),
            F.collect_list(F.struct(year, F.struct("pim", "devengado"))).alias("sums"),
        )
    )
    movement = (
        F.when(~F.array_contains(active_years, year), "left")
        .when(F.array_contains(active_years, year - 1), "stayed")
        .when(F.array_min(active_years) == year, "entered")
        .otherwise("returned")
    )
    year_totals = F.try_element_at(F.map_from_entries("sums"), year)
    active_and_next_years = F.array_union(
        active_years, F.transform(active_years, lambda y: y + 1)
    )
    return (
        projects.withColumn("ano_eje", F.explode(active_and_next_years))
        .filter(in_years(years))
        .select(
            "cui",
            year,
            movement.alias("movement"),
            *(
                zero_if_null(year_totals[measure]).alias(measure)
                for measure in ("pim", "devengado")
            ),
        )
    )


def find_spending_gaps(
    ledger: DataFrame, year: int = CURRENT_YEAR, min_months: int = 6
) -> DataFrame:
    """Find spending gaps of at least `min_months` in started projects, through the end of `year`.

    A gap still open at the end counts only if the project has budget in that year; otherwise the
    project is considered finished rather than stalled.
    """
    month = F.col("month")
    project_window = Window.partitionBy("cui")
    budget = sum_or_zero(F.when(F.col("ano_eje") == year, F.col("monto_pim")))
    spending_months = (
        filter_project_rows(ledger.filter(F.col("ano_eje") <= year))
        .groupBy("cui", ledger_month_index().alias("month"))
        .agg(budget.alias("budget"), *sum_measures_or_zero("devengado"))
        .withColumn("is_budgeted", F.sum("budget").over(project_window) > 0)
        .filter(month.isNotNull() & (F.col("devengado") > 0))
        .withColumn("next_month", F.lead(month).over(project_window.orderBy(month)))
    )
    has_resumed = F.isnotnull("next_month")
    gap_end = F.coalesce(F.col("next_month") - 1, month_index(F.lit(year), F.lit(12)))
    is_gap = (gap_end - month >= min_months) & (has_resumed | F.col("is_budgeted"))
    return spending_months.filter(is_gap).select(
        "cui",
        month_index_start(month + 1).alias("gap_start"),
        month_index_start(gap_end).alias("gap_end"),
        (gap_end - month).cast("int").alias("idle_months"),
        has_resumed.alias("resumed"),
    )


def _compute_physical_progress(components: DataFrame) -> DataFrame:
    """Compute each project's ratio of completed work value to cost, deduplicating components."""
    cost = parse_number("costo")
    completed_value = parse_number("valorizacion_acumulada")
    valid_components = filter_valid_registry_rows(
        components.filter((cost > 0) & completed_value.isNotNull()).distinct()
    )
    progress = ratio(sum_parsed_numbers(completed_value), sum_parsed_numbers(cost))
    return valid_components.groupBy("cui").agg(progress.alias("physical_progress"))


def build_portfolio(
    ledger: DataFrame,
    detail: DataFrame,
    components: DataFrame,
    status: DataFrame,
    closure: DataFrame,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Build one row per project active in `year`, enriching ledger totals with registry data.

    Each registry table is reduced to one row per project first, to avoid join fan-out.
    """
    in_year = F.col("ano_eje") == year
    accrued = F.col("monto_devengado")
    active_projects = (
        filter_project_rows(ledger.filter(F.col("ano_eje") <= year))
        .groupBy("cui")
        .agg(
            sum_or_zero(F.when(in_year, F.col("monto_pim"))).alias("pim"),
            sum_or_zero(F.when(in_year, accrued)).alias("devengado"),
            sum_or_zero(accrued).alias("accrued_to_date"),
        )
        .filter(has_budget_or_spending())
    )
    cost = F.max(parse_number("costo_actualizado")).alias("cost")
    closed_projects = (
        filter_valid_registry_rows(closure)
        .select("cui", F.lit(True).alias("closed"))
        .distinct()
    )
    return (
        active_projects.join(
            filter_valid_registry_rows(detail).groupBy("cui").agg(cost), "cui", "left"
        )
        .join(_compute_physical_progress(components), "cui", "left")
        .join(
            filter_valid_status_reports(status).groupBy("cui").agg(latest_stage()),
            "cui",
            "left",
        )
        .join(closed_projects, "cui", "left")
        .select(
            *active_projects.columns,
            "cost",
            ratio(F.col("accrued_to_date"), F.col("cost")).alias("financial_progress"),
            "physical_progress",
            "stage",
            F.isnotnull("closed").alias("is_closed"),
        )
    )


def top_unspent_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten projects by unspent budget for each entity and year."""
    return cast_decimals_to_double(
        rank_projects_by_unspent_budget(read_table(spark, data_dir, "ledger"))
    )


def cohort_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the projects that enter, stay in, leave or return to the active portfolio each year."""
    return cast_decimals_to_double(
        compute_project_turnover(read_table(spark, data_dir, "ledger"))
    )


def project_spending_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of six months or more in which a started project had no spending."""
    return find_spending_gaps(read_table(spark, data_dir, "ledger"))
