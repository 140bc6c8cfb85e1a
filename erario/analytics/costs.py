"""Project cost overruns and reconciliation of registry figures against the ledger."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    ratio,
    sum_parsed_numbers,
    sum_or_zero,
    sum_measures_or_zero,
)
from erario.functions.periods import (
    MONTHS,
    all_months,
    date_month_index,
    in_years,
    ledger_month_index,
)
from erario.functions.text import non_blank
from erario.functions.values import parse_date, parse_number, parse_time
from erario.operators.quantiles import exact_quantiles
from erario.presets import REPORTED_YEARS
from erario.sources.catalog import read_table
from erario.sources.usable import filter_project_rows, filter_valid_registry_rows

_OVERRUN_THRESHOLD = Fraction(6, 5)
_RATIO_QUANTILES = {"median_ratio": Fraction(1, 2), "p90_ratio": Fraction(9, 10)}
_PLAN_COLUMNS = {"planned_initial": "prog_inicial", "planned_current": "prog_actual"}


def _get_latest_plans(followup: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return monthly planned amounts from the latest filings for each project and year."""
    filings = (
        filter_valid_registry_rows(followup)
        .withColumns(
            {
                "year": parse_number("anio_proceso"),
                "filed": parse_time("fecha_registro"),
            }
        )
        .filter(in_years(years, "year") & F.isnotnull("filed"))
    )
    monthly_plans = F.arrays_zip(
        all_months().alias("mes_eje"),
        *(
            F.array(*(f"{prefix}_{month:02}" for month in MONTHS)).alias(plan)
            for plan, prefix in _PLAN_COLUMNS.items()
        ),
    )

    def get_latest_amount(plan: str) -> Column:
        return F.max(F.struct("filed", parse_number(plan).alias("amount")))["amount"]

    return (
        filings.select("cui", "year", "filed", F.inline(monthly_plans))
        .groupBy("cui", F.col("year").cast("int").alias("ano_eje"), "mes_eje")
        .agg(
            *(
                zero_if_null(get_latest_amount(plan)).alias(plan)
                for plan in _PLAN_COLUMNS
            )
        )
    )


def compute_plan_backlog(
    followup: DataFrame, ledger: DataFrame, years: Sequence[int] = REPORTED_YEARS
) -> DataFrame:
    """Compute each project's monthly planned and accrued spending and its year-to-date `backlog`."""
    join_keys = ["cui", "ano_eje", "mes_eje"]
    project_rows = filter_project_rows(ledger.filter(in_years(years)))
    ytd_window = Window.partitionBy("cui", "ano_eje").orderBy("mes_eje")
    return (
        _get_latest_plans(followup, years)
        .join(
            project_rows.groupBy(*join_keys).agg(*sum_measures_or_zero("devengado")),
            join_keys,
            "left",
        )
        .withColumn("devengado", zero_if_null("devengado"))
        .withColumn(
            "backlog",
            F.sum(F.col("planned_current") - F.col("devengado")).over(ytd_window),
        )
    )


def reconcile_closures(
    closure: DataFrame, ledger: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Compare each closed project's declared spending with the ledger and assign a `verdict`."""
    closed_projects = (
        filter_valid_registry_rows(closure)
        .groupBy("cui")
        .agg(
            F.max(parse_date("fec_cierre")).alias("closed_on"),
            F.max(parse_number("deven_acumulado")).alias("declared"),
        )
    )
    monthly_spending = (
        filter_project_rows(ledger)
        .groupBy("cui", ledger_month_index().alias("month"))
        .agg(*sum_measures_or_zero("devengado"))
    )
    closed_on = F.col("closed_on")
    declared = F.col("declared")
    accrued = F.col("accrued")
    accrued_after_closure = sum_or_zero(
        F.when(F.col("month") > date_month_index(closed_on), F.col("devengado"))
    )
    # Spark would round to the nearest cent before comparing; ceil and floor keep the check exact.
    verdict = (
        F.when(accrued.isNull(), "not_in_ledger")
        .when(declared.isNull(), "not_declared")
        .when(F.ceil(declared, 2) > accrued + tolerance, "declared_higher")
        .when(F.floor(declared, 2) < accrued - tolerance, "ledger_higher")
        .otherwise("agrees")
    )
    return (
        closed_projects.join(monthly_spending, "cui", "left")
        .groupBy(*closed_projects.columns)
        .agg(
            F.sum("devengado").alias("accrued"),
            F.when(closed_on.isNotNull(), accrued_after_closure).alias(
                "accrued_after_closure"
            ),
        )
        .withColumn("verdict", verdict)
    )


def project_costs() -> list[Column]:
    """Return expressions that aggregate a project's detail rows to `approved` and `current` cost."""
    return [
        F.max(parse_number("monto_viable")).alias("approved"),
        F.max(parse_number("costo_actualizado")).alias("current"),
    ]


def has_comparable_costs() -> Column:
    """Check that `project_costs` gave a positive approved cost and a non-null current cost."""
    return (F.col("approved") > 0) & F.isnotnull("current")


def has_overrun() -> Column:
    """Check whether current cost exceeds approved cost by more than 20%, using exact arithmetic."""
    return (
        F.col("current") * _OVERRUN_THRESHOLD.denominator
        > F.col("approved") * _OVERRUN_THRESHOLD.numerator
    )


def compute_overrun_distribution(detail: DataFrame) -> DataFrame:
    """Summarize current-to-approved cost ratios by budget function and execution modality."""
    group_key = F.struct(
        *(F.min(non_blank(name)).alias(name) for name in ("funcion", "des_modalidad"))
    )
    approved = F.col("approved")
    current = F.col("current")
    projects = (
        filter_valid_registry_rows(detail)
        .groupBy("cui")
        .agg(group_key.alias("kind"), *project_costs())
        .filter(has_comparable_costs())
        .withColumn("ratio", ratio(current, approved))
    )
    group_totals = projects.groupBy("kind").agg(
        F.count("*").alias("projects"),
        F.count_if(has_overrun()).alias("overruns"),
        ratio(sum_parsed_numbers(current), sum_parsed_numbers(approved)).alias(
            "total_ratio"
        ),
    )
    summary = group_totals.join(
        exact_quantiles(projects, "kind", "ratio", _RATIO_QUANTILES), "kind"
    )
    return summary.select("kind.*", *summary.drop("kind").columns)


def programmed_versus_accrued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project's filed monthly spending plan against its accruals in the ledger."""
    followup = read_table(spark, data_dir, "registry_followup")
    return cast_decimals_to_double(
        compute_plan_backlog(followup, read_table(spark, data_dir, "ledger"))
    )


def closure_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared versus ledger spending for closed projects, and accruals after closure."""
    closure = read_table(spark, data_dir, "registry_closure")
    return cast_decimals_to_double(
        reconcile_closures(closure, read_table(spark, data_dir, "ledger"))
    )


def cost_overrun_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far projects' current costs exceed their approved costs."""
    return compute_overrun_distribution(read_table(spark, data_dir, "registry_detail"))
