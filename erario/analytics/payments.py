"""Supplier payment delays: the time between accruing an expense and paying it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.money import (
    cast_decimals_to_double,
    ratio,
    sum_or_zero,
    sum_measures_or_zero,
)
from erario.functions.periods import is_calendar_month
from erario.operators.control import broadcast_small_table
from erario.sources.catalog import read_table
from erario.sources.usable import filter_valid_unit_rows


def compute_payment_delays(ledger: DataFrame) -> DataFrame:
    """Compute unpaid balances and payment delays per unit and year.

    `mean_delay_months` is the sum of month-end unpaid balances divided by the total accrued. Each
    year is measured through the last month with a booking by any unit. `oldest_unpaid_month` is
    the accrual month of the oldest outstanding amount assuming FIFO payment, or null if all is paid.
    """
    group_keys = ["sec_ejec", "ano_eje"]
    month = F.col("mes_eje")
    valid_rows = filter_valid_unit_rows(ledger.filter(is_calendar_month(month)))
    last_month_by_year = valid_rows.groupBy("ano_eje").agg(
        F.max(month).alias("last_month")
    )

    year_window = Window.partitionBy(*group_keys)
    ytd_window = year_window.orderBy(month)
    accrued = F.sum("devengado")
    paid = F.sum("girado")
    total_paid = F.greatest(paid.over(year_window), F.lit(0))
    balance_columns = {
        "unpaid": F.greatest(
            accrued.over(ytd_window) - paid.over(ytd_window), F.lit(0)
        ),
        "is_open": F.least(accrued.over(ytd_window), accrued.over(year_window))
        > total_paid,
        "months_held": F.lead(month).over(ytd_window) - month,
    }
    unit_totals = (
        valid_rows.groupBy(*group_keys, month)
        .agg(*sum_measures_or_zero("devengado", "girado"))
        .withColumns(balance_columns)
        .groupBy(*group_keys)
        .agg(
            accrued.alias("devengado"),
            paid.alias("girado"),
            F.max("unpaid").alias("peak_unpaid"),
            F.min(F.when(F.col("is_open"), month)).alias("oldest_unpaid_month"),
            sum_or_zero(F.col("unpaid") * F.col("months_held")).alias("earlier_wait"),
            F.max(month).alias("last_booking"),
        )
    )

    closing_balance = F.greatest(F.col("devengado") - F.col("girado"), F.lit(0))
    balance_months = F.col("earlier_wait") + closing_balance * (
        F.col("last_month") - F.col("last_booking") + 1
    )
    return unit_totals.join(
        broadcast_small_table(last_month_by_year), "ano_eje"
    ).select(
        *group_keys,
        "devengado",
        "girado",
        "peak_unpaid",
        ratio(balance_months, F.col("devengado")).alias("mean_delay_months"),
        "oldest_unpaid_month",
    )


def unit_payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each executing unit takes to pay its accrued expenses."""
    return cast_decimals_to_double(
        compute_payment_delays(read_table(spark, data_dir, "ledger"))
    )
