"""Budget and spending from one funding item for projects on a manually maintained watchlist.

A watchlist is any table with a description in its first column and a project code in its second.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.functions.codes import spreadsheet_code
from erario.functions.conditions import explode_matching_conditions
from erario.functions.money import sum_or_zero
from erario.functions.periods import in_years
from erario.functions.text import equals_trimmed
from erario.operators.skew import MAX_BROADCAST_ROWS, lookup_join
from erario.presets import CURRENT_YEAR, DONATIONS_AND_TRANSFERS, WATCHLIST_YEARS
from erario.reports.budget_lines import (
    line_key_columns,
    line_aggregates,
    line_total_aggregates,
)
from erario.schemas import FILE_YEAR, LEDGER_AMOUNTS, MONEY_TOTAL, names, build_schema
from erario.sources.catalog import read_table

DIMENSIONS = names("""
    ano_eje nivel_gobierno nivel_gobierno_nombre sector sector_nombre pliego pliego_nombre
    sec_ejec ejecutora ejecutora_nombre departamento_ejecutora departamento_ejecutora_nombre
    provincia_ejecutora provincia_ejecutora_nombre distrito_ejecutora distrito_ejecutora_nombre
    programa_ppto programa_ppto_nombre tipo_act_proy tipo_act_proy_nombre
    producto_proyecto producto_proyecto_nombre actividad_accion_obra actividad_accion_obra_nombre
    departamento_meta departamento_meta_nombre rubro rubro_nombre
""")

EXECUTION_SCHEMA = build_schema(
    *DIMENSIONS,
    "monto_pim",
    "monto_devengado",
    monto_pim=MONEY_TOTAL,
    monto_devengado=MONEY_TOTAL,
)
YEARLY_EXECUTION_SCHEMA = StructType([*build_schema(FILE_YEAR), *EXECUTION_SCHEMA])

# A file missing any of these has a different schema, so budget lines cannot be reliably identified.
REQUIRED_COLUMNS = (*DIMENSIONS, "mes_eje", *LEDGER_AMOUNTS)

_PERIODS = {
    str(CURRENT_YEAR): [CURRENT_YEAR],
    f"{WATCHLIST_YEARS[0]}-{WATCHLIST_YEARS[-1]}": WATCHLIST_YEARS,
}


def watchlist_entries(watchlist: DataFrame) -> DataFrame:
    """Return each row's `actividad` and its `code` as a string, or null if the code is missing."""
    renamed = watchlist.toDF(
        *(f"cell_{index}" for index in range(len(watchlist.columns)))
    )
    return renamed.select(
        renamed[0].alias("actividad"), spreadsheet_code(renamed[1]).alias("code")
    )


def watchlist_codes(watchlist: DataFrame) -> DataFrame:
    """Return the distinct project codes on the watchlist."""
    return watchlist_entries(watchlist).select("code").dropna().distinct()


def _count_rows_per_code(watchlist: DataFrame) -> DataFrame:
    return watchlist_entries(watchlist).groupBy("code").agg(F.count("*").alias("rows"))


def _audit_counts() -> list[Column]:
    return [
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(F.when(F.isnull("code"), F.col("rows"))).alias("rows_without_code"),
        F.count("code").alias("distinct_codes"),
    ]


def audit_watchlist(watchlist: DataFrame) -> DataFrame:
    """Return one row with the watchlist's counts of rows, missing codes and distinct codes."""
    return _count_rows_per_code(watchlist).agg(*_audit_counts())


def is_funded_by(item: str) -> Column:
    """Match ledger rows with this funding item. Padding is ignored; leading zeros are not."""
    return equals_trimmed("rubro", item)


def filter_to_watchlist(
    df: DataFrame, watchlist: DataFrame, max_broadcast_codes: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Filter to rows whose `producto_proyecto` exactly matches a watchlist code.

    The codes are counted and broadcast. Above `max_broadcast_codes`, the join is salted instead,
    since the data can be heavily skewed towards one product. `df` may be a streaming DataFrame.
    """
    codes = watchlist_codes(watchlist).toDF("producto_proyecto")
    return lookup_join(df, codes, codes.columns, "semi", max_broadcast_codes)


def execution(
    ledger: DataFrame,
    watchlist: DataFrame,
    item: str = DONATIONS_AND_TRANSFERS,
    by: Sequence[str] = (),
    max_broadcast_codes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Aggregate watchlist projects' budget and spending by `DIMENSIONS` and the `by` columns."""
    matched_rows = filter_to_watchlist(
        ledger.filter(is_funded_by(item)), watchlist, max_broadcast_codes
    )
    budget_lines = matched_rows.groupBy(*line_key_columns(ledger)).agg(
        *line_aggregates()
    )
    return budget_lines.groupBy(*by, *DIMENSIONS).agg(*line_total_aggregates())


def find_codes_without_execution(watchlist: DataFrame, report: DataFrame) -> DataFrame:
    """Return watchlist codes missing from an `execution` report, sorted lexicographically."""
    report_codes = report.select(F.col("producto_proyecto").alias("code")).distinct()
    return (
        watchlist_codes(watchlist)
        .join(report_codes, "code", "left_anti")
        .orderBy("code")
    )


def find_unmatched_codes(
    ledger: DataFrame,
    watchlist: DataFrame,
    periods: Mapping[str, Sequence[int]],
    item: str = DONATIONS_AND_TRANSFERS,
) -> DataFrame:
    """Return the codes with no rows for the funding item in each named period, with a `reason`."""
    funded_counts = (
        ledger.filter(in_years({year for years in periods.values() for year in years}))
        .withColumn(
            "period",
            explode_matching_conditions(
                {name: in_years(years) for name, years in periods.items()}
            ),
        )
        .groupBy("period", F.col("producto_proyecto").alias("code"))
        .agg(F.count_if(is_funded_by(item)).alias("funded_rows"))
    )
    expected_keys = watchlist_codes(watchlist).withColumn(
        "period", F.explode(F.lit(list(periods)))
    )
    funded_rows = F.col("funded_rows")
    reason = F.when(funded_rows.isNull(), "absent").when(
        funded_rows == 0, "other_funding"
    )
    return (
        expected_keys.join(funded_counts, ["period", "code"], "left")
        .select("period", "code", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the watchlist before use: count rows, blanks, distinct codes and ledger matches."""
    code_counts = _count_rows_per_code(read_table(spark, data_dir, "watchlist"))
    ledger_codes = (
        read_table(spark, data_dir, "ledger").select("producto_proyecto").distinct()
    )
    joined = code_counts.join(
        ledger_codes, code_counts["code"] == ledger_codes["producto_proyecto"], "left"
    )
    return joined.agg(
        *_audit_counts(), F.count("producto_proyecto").alias("codes_in_ledger")
    )


def watchlist_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist projects not funded by donations and transfers, noting any other funding."""
    ledger = read_table(spark, data_dir, "ledger")
    return find_unmatched_codes(
        ledger, read_table(spark, data_dir, "watchlist"), _PERIODS
    )
