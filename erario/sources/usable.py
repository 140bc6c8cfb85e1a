"""Filter the input tables to valid rows and normalize the grouping keys used in analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.codes import (
    executing_unit,
    is_project_spending,
    ledger_cui,
    registry_cui,
)
from erario.functions.text import trimmed
from erario.functions.values import parse_time
from erario.operators.reuse import with_column_computed_once


def _with_non_null_column(df: DataFrame, name: str, expression: Column) -> DataFrame:
    return with_column_computed_once(df, name, expression).filter(F.isnotnull(name))


def filter_valid_unit_rows(ledger: DataFrame) -> DataFrame:
    """Return ledger rows that have a year and an executing unit, with `sec_ejec` trimmed."""
    normalized = ledger.withColumn("sec_ejec", executing_unit())
    return normalized.filter(F.isnotnull("ano_eje") & F.isnotnull("sec_ejec"))


def filter_project_rows(ledger: DataFrame) -> DataFrame:
    """Return ledger rows booked to an investment project, adding the project's `cui`."""
    return _with_non_null_column(
        ledger.filter(is_project_spending()), "cui", ledger_cui()
    )


def filter_valid_registry_rows(registry: DataFrame) -> DataFrame:
    """Return registry rows that have a valid project key, adding the parsed `cui`."""
    return _with_non_null_column(registry, "cui", registry_cui())


def filter_valid_status_reports(status: DataFrame) -> DataFrame:
    """Return status rows with a valid `cui`, a non-empty `stage` and a parsed `reported_at`."""
    with_stage = filter_valid_registry_rows(status.filter(trimmed("etapa") != ""))
    with_timestamp = _with_non_null_column(
        with_stage, "reported_at", parse_time("fecha_registro")
    )
    return with_timestamp.withColumn("stage", F.upper(trimmed("etapa")))
