"""Data quality checks for ledger rows: dirty text columns and inconsistent budget lines."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.money import cast_decimals_to_double, zero_if_null, sum_or_zero
from erario.functions.text import trimmed
from erario.reports.budget_lines import line_id
from erario.schemas import LEDGER_AMOUNTS, LEDGER_TEXT_COLUMNS, MEASURES
from erario.sources.catalog import read_table

ROWS_PER_TASK = 250_000


def profile_columns(ledger: DataFrame) -> DataFrame:
    """Count the null, empty, padded and distinct values for each year and text column.

    Values are pre-aggregated, so each is shuffled once per task and checked once per year.
    """
    value_counts = (
        ledger.unpivot("ano_eje", list(LEDGER_TEXT_COLUMNS), "column_name", "value")
        .groupBy("ano_eje", "column_name", "value")
        .count()
    )
    value = F.col("value")
    trimmed_value = trimmed("value")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return value_counts.groupBy("ano_eje", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_values"),
        count_rows_where(trimmed_value == "").alias("empty_values"),
        count_rows_where((trimmed_value != "") & (trimmed_value != value)).alias(
            "padded_values"
        ),
        F.count(value).alias("distinct_values"),
    )


def audit_budget_lines(
    ledger: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Count the restated, overspent and overpaid budget lines for each year and unit.

    `pim_summed` and `pim_line_max` are the unit's budget as computed by the focus and watch-list
    reports, respectively; restated lines account for the difference.

    Nearly every row is distinct, so map-side aggregation of duplicates would hold a whole input
    split in memory. Rows are first repartitioned by budget line, about `rows_per_task` per task.
    """
    parallelism = ledger.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(ledger.count() / rows_per_task))
    line_keys = ("ano_eje", "sec_ejec", "line_id")
    occurrences = F.col("count")
    distinct_rows = (
        ledger.withColumn("line_id", line_id(ledger))
        .repartition(num_partitions, *line_keys)
        .groupBy(*line_keys, "mes_eje", *LEDGER_AMOUNTS)
        .count()
    )
    line_totals = distinct_rows.groupBy(*line_keys).agg(
        F.sum(occurrences - 1).alias("repeats"),
        F.max(zero_if_null("monto_pim")).alias("greatest_pim"),
        *(
            sum_or_zero(F.col(MEASURES[measure]) * occurrences).alias(measure)
            for measure in ("pim", "devengado", "girado")
        ),
    )
    budget = F.col("greatest_pim")
    accrued = F.col("devengado")
    return line_totals.groupBy("ano_eje", "sec_ejec").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("pim") != budget).alias("restated_lines"),
        F.count_if(accrued > budget).alias("overspent_lines"),
        F.count_if(F.col("girado") > accrued).alias("overpaid_lines"),
        F.sum("repeats").alias("repeated_rows"),
        F.sum("pim").alias("pim_summed"),
        F.sum(budget).alias("pim_line_max"),
    )


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger's text columns for nulls and padding that drop or split report rows."""
    return profile_columns(read_table(spark, data_dir, "ledger"))


def budget_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count overspent, overpaid and restated budget lines, and duplicate rows."""
    return cast_decimals_to_double(
        audit_budget_lines(read_table(spark, data_dir, "ledger"))
    )
