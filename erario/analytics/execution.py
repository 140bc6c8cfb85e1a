"""Budget execution by sector, executing unit and month.

All window functions here run over aggregates rather than raw ledger rows, so window partition
sizes are bounded by the number of calendar periods or sectors.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    ratio,
    sum_measures_or_zero,
)
from erario.functions.periods import (
    MONTHS,
    all_months,
    is_calendar_month,
    previous_year_value,
)
from erario.functions.text import trimmed
from erario.reports.focus import is_national
from erario.sources.catalog import read_table
from erario.sources.usable import filter_valid_unit_rows


def rank_sectors_by_execution(ledger: DataFrame) -> DataFrame:
    """Rank national sectors within each year by execution rate (accrued spending over budget)."""
    rate = F.col("execution_rate")
    year_window = Window.partitionBy("ano_eje")
    rank = F.when(
        rate.isNotNull(), F.rank().over(year_window.orderBy(rate.desc_nulls_last()))
    )
    share = ratio(F.col("pim"), F.sum("pim").over(year_window))
    sector_totals = (
        ledger.filter(
            is_national() & F.isnotnull("sector_nombre") & F.isnotnull("ano_eje")
        )
        .groupBy("ano_eje", "sector_nombre")
        .agg(*sum_measures_or_zero("pim", "devengado"))
        .withColumn("execution_rate", ratio(F.col("devengado"), F.col("pim")))
    )
    return sector_totals.withColumns({"rate_rank": rank, "budget_share": share}).select(
        *sector_totals.columns,
        "rate_rank",
        previous_year_value("rate_rank", "sector_nombre").alias("previous_rank"),
        "budget_share",
    )


def compute_execution_curve(ledger: DataFrame) -> DataFrame:
    """Compare year-to-date spending with the budget and prior year, in 12 rows per unit and year."""
    month = F.col("mes_eje")
    calendar_month = F.when(is_calendar_month(month), month).otherwise(0)
    yearly_totals = (
        filter_valid_unit_rows(ledger)
        .groupBy("sec_ejec", "ano_eje", calendar_month.alias("mes_eje"))
        .agg(*sum_measures_or_zero("pim", "devengado"))
        .repartition("sec_ejec")
        .groupBy("sec_ejec", "ano_eje")
        .agg(
            F.sum("pim").alias("pim"),
            F.map_from_entries(F.collect_list(F.struct(month, "devengado"))).alias(
                "by_month"
            ),
        )
    )
    ytd_window = Window.partitionBy("sec_ejec", "ano_eje").orderBy(month)
    return (
        yearly_totals.withColumn("mes_eje", F.explode(all_months()))
        .withColumn("devengado", zero_if_null(F.try_element_at("by_month", month)))
        .withColumn("cumulative", F.sum("devengado").over(ytd_window))
        .select("sec_ejec", "ano_eje", "mes_eje", "devengado", "cumulative", "pim")
        .withColumn("execution_rate", ratio(F.col("cumulative"), F.col("pim")))
        .withColumn(
            "previous_cumulative",
            previous_year_value("cumulative", "sec_ejec", "mes_eje"),
        )
    )


def pivot_spending_by_month(ledger: DataFrame) -> DataFrame:
    """Pivot accrued spending into month columns, by year, entity, funding item and spending class."""
    code_columns = ("pliego", "rubro", "generica")
    month_columns = {**{month: f"mes_{month:02}" for month in MONTHS}, 0: "sin_mes"}
    month = F.col("mes_eje")
    pivoted = (
        ledger.withColumns({name: trimmed(name) for name in code_columns})
        .withColumn("mes_eje", F.when(is_calendar_month(month), month).otherwise(0))
        .groupBy("ano_eje", *code_columns)
        .pivot("mes_eje", list(month_columns))
        .sum("monto_devengado")
        .select(
            "ano_eje",
            *code_columns,
            *(zero_if_null(str(m)).alias(name) for m, name in month_columns.items()),
        )
    )
    total = sum(F.col(name) for name in month_columns.values())
    december_share = ratio(F.col(month_columns[12]), F.col("total"))
    return pivoted.withColumn("total", total).withColumn(
        "december_share", december_share
    )


def _exact_median(values: Column) -> Column:
    """Return the exact median of a decimal array. Spark's `median` would cast to double."""
    sorted_values = F.sort_array(values)
    last_index = F.size(values) - 1
    lower, upper = (
        F.get(sorted_values, round_fn(last_index / 2).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return (lower + upper) * Decimal("0.5")


def find_outlier_months(
    ledger: DataFrame, min_years: int = 5, mad_threshold: int = 10
) -> DataFrame:
    """Find months in which a unit's spending is more than `mad_threshold` MADs from its median.

    `usual` is the median for that calendar month across years and `spread` is the median absolute
    deviation (MAD). Both are robust statistics, which prevents outlier masking.
    """
    accrued = F.col("devengado")
    median = F.col("usual")
    mad = F.col("spread")
    amounts = F.col("years.devengado")
    return (
        filter_valid_unit_rows(ledger.filter(is_calendar_month(F.col("mes_eje"))))
        .groupBy("sec_ejec", "ano_eje", "mes_eje")
        .agg(*sum_measures_or_zero("devengado"))
        .groupBy("sec_ejec", "mes_eje")
        .agg(F.collect_list(F.struct("ano_eje", accrued)).alias("years"))
        .filter(F.size("years") >= min_years)
        .withColumn("usual", _exact_median(amounts))
        .withColumn(
            "spread", _exact_median(F.transform(amounts, lambda x: F.abs(x - median)))
        )
        .select("sec_ejec", "mes_eje", median, mad, F.inline("years"))
        .filter((mad > 0) & (F.abs(accrued - median) > mad * mad_threshold))
        .select("sec_ejec", "ano_eje", "mes_eje", accrued, median, mad)
        .withColumn("score", ratio(accrued - median, mad))
    )


def sector_execution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report national sectors ranked by execution rate, with their prior-year rank."""
    return cast_decimals_to_double(
        rank_sectors_by_execution(read_table(spark, data_dir, "ledger"))
    )


def monthly_execution_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each executing unit's cumulative spending by month."""
    return cast_decimals_to_double(
        compute_execution_curve(read_table(spark, data_dir, "ledger"))
    )


def funding_class_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accrued spending pivoted by month, to show the December spending spike."""
    return cast_decimals_to_double(
        pivot_spending_by_month(read_table(spark, data_dir, "ledger"))
    )


def unusual_monthly_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report months in which a unit's spending is an outlier for that calendar month."""
    return cast_decimals_to_double(
        find_outlier_months(read_table(spark, data_dir, "ledger"))
    )
