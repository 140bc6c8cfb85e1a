"""Project lifecycle stages, derived from status report history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import (
    cast_decimals_to_double,
    sum_or_zero,
    sum_measures_or_zero,
)
from erario.functions.periods import date_month_index, ledger_month_index
from erario.operators.absorption import absorption_probabilities
from erario.operators.as_of import as_of_join
from erario.operators.reuse import materialize
from erario.operators.runs import summarize_runs
from erario.sources.catalog import read_table
from erario.sources.usable import filter_project_rows, filter_valid_status_reports

_FINAL_STAGES = {"p_closed": "CERRADA", "p_deactivated": "DESACTIVADA"}


def latest_stage() -> Column:
    """Aggregate status reports to the latest `stage`, breaking timestamp ties by the greatest stage."""
    return F.max(F.struct("reported_at", "stage"))["stage"].alias("stage")


def _compute_stage_runs(status: DataFrame) -> DataFrame:
    reports = (
        filter_valid_status_reports(status)
        .groupBy("cui", "reported_at")
        .agg(F.max("stage").alias("stage"))
    )
    month = date_month_index(F.col("reported_at"))
    return summarize_runs(reports, ["cui"], "reported_at", "stage", chunk=month)


def build_stage_intervals(status: DataFrame) -> DataFrame:
    """Build each project's stage intervals. Reports with the same timestamp count as one."""
    days = F.datediff(F.col("ended").cast("date"), F.col("started").cast("date"))
    return _compute_stage_runs(status).select(
        "cui",
        F.col("run_no").cast("int").alias("spell_no"),
        "stage",
        "started",
        "ended",
        F.col("points").alias("reports"),
        days.alias("days_in_stage"),
    )


def compute_spending_by_stage(ledger: DataFrame, status: DataFrame) -> DataFrame:
    """Aggregate monthly project spending by each project's stage as of month end."""
    spending = (
        filter_project_rows(ledger)
        .withColumn("month", ledger_month_index())
        .filter(F.isnotnull("month"))
        .groupBy("cui", "month", "ano_eje", "mes_eje")
        .agg(*sum_measures_or_zero("devengado"))
    )
    month = date_month_index(F.col("reported_at")).alias("month")
    monthly_stages = (
        filter_valid_status_reports(status).groupBy("cui", month).agg(latest_stage())
    )
    return (
        as_of_join(spending, monthly_stages, ["cui"], "month", "stage")
        .groupBy("ano_eje", "mes_eje", "stage")
        .agg(F.count("*").alias("projects"), F.sum("devengado").alias("devengado"))
    )


def compute_completion_probabilities(status: DataFrame) -> DataFrame:
    """Compute each stage's probability of ending closed or deactivated from observed transitions."""
    transitions = _compute_stage_runs(status).groupBy("stage", "next_value").count()
    transitions = materialize(
        transitions.toDF("origin", "target", "count"), "stage-moves"
    )
    has_target = F.isnotnull("target")
    stages = transitions.groupBy(F.col("origin").alias("stage")).agg(
        sum_or_zero(F.when(has_target, F.col("count"))).alias("moves_out")
    )
    probabilities = absorption_probabilities(
        transitions.filter(has_target), _FINAL_STAGES
    )
    return stages.join(
        probabilities.withColumnRenamed("state", "stage"), "stage", "left"
    ).fillna(0.0)


def project_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each project's status history as intervals spent in each stage."""
    return build_stage_intervals(read_table(spark, data_dir, "registry_status"))


def spending_by_project_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spending by point-in-time stage, to reveal spending on halted or closed projects."""
    ledger = read_table(spark, data_dir, "ledger")
    return cast_decimals_to_double(
        compute_spending_by_stage(
            ledger, read_table(spark, data_dir, "registry_status")
        )
    )


def stage_completion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how likely a project in each stage is to end closed rather than deactivated."""
    return compute_completion_probabilities(
        read_table(spark, data_dir, "registry_status")
    )
