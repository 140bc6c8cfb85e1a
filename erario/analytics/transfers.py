"""Earmarked transfer monitoring: code deviations and reconciliation of sent and budgeted amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.codes import has_code
from erario.functions.conditions import all_of
from erario.functions.money import (
    cast_decimals_to_double,
    ratio,
    sum_or_zero,
    sum_measures_or_zero,
)
from erario.functions.periods import previous_year_value
from erario.functions.text import zero_stripped
from erario.presets import REGIONAL_ENERGY_GRANT, TransferAgreement
from erario.reports.focus import is_national
from erario.reports.transfers import has_agreed_funding, is_transfer
from erario.sources.catalog import read_table


def find_chain_deviations(
    ledger: DataFrame, agreement: TransferAgreement = REGIONAL_ENERGY_GRANT
) -> DataFrame:
    """Find booked codes that differ from the agreement and sum their amounts per year and region.

    A row that deviates in several columns is counted once for each of them.
    """
    checks = [
        F.struct(
            F.lit(name).alias("chain_column"),
            zero_stripped(name).alias("found_code"),
            F.lit(code).alias("agreed_code"),
        )
        for name, code in agreement.chain.items()
    ]
    return (
        ledger.filter(is_transfer(agreement))
        .withColumn("pliego", zero_stripped("pliego"))
        .select("*", F.inline(F.array(*checks)))
        .filter(~F.equal_null("found_code", "agreed_code"))
        .groupBy("ano_eje", "pliego", "chain_column", "found_code", "agreed_code")
        .agg(F.count("*").alias("row_count"), *sum_measures_or_zero("pim", "devengado"))
    )


def reconcile_sent_transfers(
    ledger: DataFrame, agreement: TransferAgreement = REGIONAL_ENERGY_GRANT
) -> DataFrame:
    """Compare the `sent`, `budgeted` and `spent` amounts per year and department.

    A region may budget more than it was sent by carrying over its `previous_unspent`.
    """
    is_sender_row = (
        is_national()
        & (F.col("sector_nombre") == agreement.sender_sector)
        & all_of(has_code(name, code) for name, code in agreement.sender_codes.items())
    )
    is_recipient_row = is_transfer(agreement) & has_agreed_funding(agreement)
    department = F.when(is_national(), zero_stripped("departamento_meta")).otherwise(
        zero_stripped("departamento_ejecutora")
    )
    sent = sum_or_zero(F.when(is_national(), F.col("monto_devengado")))
    budgeted = sum_or_zero(F.when(~is_national(), F.col("monto_pim")))
    spent = sum_or_zero(F.when(~is_national(), F.col("monto_devengado")))
    return (
        ledger.filter(is_sender_row | is_recipient_row)
        .withColumn("department", department)
        .dropna(subset=["ano_eje", "department"])
        .groupBy("ano_eje", "department")
        .agg(
            sent.alias("sent"),
            ratio(sent, F.lit(agreement.yearly_grant).cast("long")).alias("grants"),
            budgeted.alias("budgeted"),
            spent.alias("spent"),
            (budgeted - sent).alias("excess"),
        )
        .withColumn(
            "previous_unspent",
            previous_year_value(F.col("budgeted") - F.col("spent"), "department"),
        )
    )


def transfer_chain_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's transfer codes that deviate from the agreement, with their amounts."""
    return cast_decimals_to_double(
        find_chain_deviations(read_table(spark, data_dir, "ledger"))
    )


def transfer_sender_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount sent to each region against its budget, spending and available carryover."""
    return cast_decimals_to_double(
        reconcile_sent_transfers(read_table(spark, data_dir, "ledger"))
    )
