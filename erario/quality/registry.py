"""Data quality checks for the project registry: missing projects and conflicting values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import cast_decimals_to_double, sum_measures_or_zero
from erario.functions.text import non_blank
from erario.sources.catalog import read_table
from erario.sources.usable import filter_project_rows, filter_valid_registry_rows


def find_unregistered_projects(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ledger projects missing from a registry table, with their year range and totals."""
    project_totals = (
        filter_project_rows(ledger)
        .groupBy("cui")
        .agg(
            F.min("ano_eje").alias("first_year"),
            F.max("ano_eje").alias("last_year"),
            *sum_measures_or_zero("pim", "devengado"),
        )
    )
    return project_totals.join(
        filter_valid_registry_rows(registry).select("cui").distinct(),
        "cui",
        "left_anti",
    )


def find_conflicting_values(registry: DataFrame) -> DataFrame:
    """Return each (project, column) pair that has more than one distinct value.

    Intended for tables that should have one row per project. Padding and blank values are ignored.
    """
    value_columns = registry.drop("codigo_unico").columns
    unpivoted = filter_valid_registry_rows(registry).unpivot(
        "cui", value_columns, "column_name", "value"
    )
    distinct_values = (
        unpivoted.withColumn("value", non_blank("value")).dropna().distinct()
    )
    return (
        distinct_values.groupBy("cui", "column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min("value").alias("smallest"),
            F.max("value").alias("greatest"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def unregistered_project_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts booked to unregistered project codes, which no registry extract includes."""
    registry_detail = read_table(spark, data_dir, "registry_detail")
    return cast_decimals_to_double(
        find_unregistered_projects(
            read_table(spark, data_dir, "ledger"), registry_detail
        )
    )


def registry_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projects with conflicting registry rows, which make a lookup by code ambiguous."""
    return find_conflicting_values(read_table(spark, data_dir, "registry_detail"))
