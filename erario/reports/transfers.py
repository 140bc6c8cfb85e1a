"""Regional government spending of an earmarked transfer, and compliance with the agreed codes.

Rows are selected by purpose code only. The rest of the agreed budget chain just sets a flag, so
amounts booked under the wrong codes remain visible in the report.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from erario.functions.codes import has_code
from erario.functions.conditions import all_of
from erario.functions.labels import classifier_path, label, spending_class_label
from erario.functions.money import cast_decimals_to_double, sum_or_zero, sum_measures
from erario.functions.periods import in_years, month_name
from erario.functions.text import equals_trimmed, trimmed
from erario.operators.control import create_year_table
from erario.presets import REGIONAL_ENERGY_GRANT, REPORTED_YEARS, TransferAgreement
from erario.schemas import FILE_YEAR, MEASURES, STAMP, names, build_schema
from erario.sources.catalog import read_table
from erario.sources.ledger_files import ABSENT_COLUMNS

_DIMENSIONS = names("""
    ano_eje gore departamento sec_ejec ejecutora categoria_pptal producto actividad funcion
    division_funcional grupo_funcional sec_func meta finalidad meta_nombre fuente_financiamiento
    rubro rubro_nombre generica clasificador cadena_completa es_dyt mes_eje mes
""")

# A file missing the purpose column would appear to have no transfers.
REQUIRED_COLUMNS = ("finalidad",)

SORT_COLUMNS = ("ano_eje", "gore", "ejecutora", "meta", "mes_eje")

STORED_TRANSFERS_SCHEMA = build_schema(
    FILE_YEAR,
    *_DIMENSIONS,
    *MEASURES,
    STAMP,
    cadena_completa=IntegerType(),
    es_dyt=IntegerType()
)


def is_transfer(agreement: TransferAgreement) -> Column:
    """Match regional government ledger rows booked under the transfer's purpose code."""
    purpose_prefilter = F.contains("finalidad", F.lit(agreement.purpose.lstrip("0")))
    is_regional = equals_trimmed("nivel_gobierno", "R")
    return purpose_prefilter & is_regional & has_code("finalidad", agreement.purpose)


def matches_budget_chain(
    agreement: TransferAgreement, absent_columns: Column | None = None
) -> Column:
    """Match ledger rows that have every code in the agreed budget chain.

    A null code fails the check. Columns listed in the `absent_columns` array are skipped: they
    were missing from the row's source file, so their values are unknown.
    """
    conditions = {name: has_code(name, code) for name, code in agreement.chain.items()}
    if absent_columns is not None:
        conditions = {
            name: condition | F.array_contains(absent_columns, name)
            for name, condition in conditions.items()
        }
    return all_of(conditions.values())


def has_agreed_funding(agreement: TransferAgreement) -> Column:
    """Match ledger rows booked under the agreed funding item."""
    return has_code("rubro", agreement.funding_item)


def transfer_report(
    ledger: DataFrame,
    agreement: TransferAgreement = REGIONAL_ENERGY_GRANT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the transfer's rows by region, unit, programme chain, classifier and month.

    `cadena_completa` flags the agreed chain and `es_dyt` the agreed funding item. `by` lists
    additional grouping columns. The result is unsorted.
    """
    absent_columns = F.col(ABSENT_COLUMNS) if ABSENT_COLUMNS in ledger.columns else None
    month = F.coalesce("mes_eje", F.lit(0))
    labelled_columns = ("ejecutora", "funcion", "division_funcional", "grupo_funcional")
    derived_columns = {
        **{
            name: trimmed(name)
            for name in ("sec_ejec", "sec_func", "meta", "finalidad", "rubro")
        },
        **{name: label(name) for name in (*labelled_columns, "fuente_financiamiento")},
        "gore": label("pliego"),
        "departamento": F.col("departamento_ejecutora_nombre"),
        "categoria_pptal": label("programa_ppto"),
        "producto": label("producto_proyecto"),
        "actividad": label("actividad_accion_obra"),
        "generica": spending_class_label(),
        "clasificador": classifier_path(),
        "cadena_completa": matches_budget_chain(agreement, absent_columns).cast("int"),
        "es_dyt": has_agreed_funding(agreement).cast("int"),
        "mes_eje": month,
        "mes": month_name(month),
    }
    transfer_rows = ledger.filter(is_transfer(agreement)).withColumns(derived_columns)
    return transfer_rows.groupBy(*by, *_DIMENSIONS).agg(*sum_measures(*MEASURES))


def in_reading_order(report: DataFrame) -> DataFrame:
    """Sort a transfer report by year, region, unit, goal and month."""
    return report.orderBy(*map(F.asc_nulls_last, SORT_COLUMNS))


def compute_region_totals(report: DataFrame) -> DataFrame:
    """Sum a transfer report's budget and spending per region, ranked by budget within each year."""
    budget_rank_window = Window.partitionBy("ano_eje").orderBy(
        F.desc("pim"), F.asc_nulls_last("gore")
    )
    return (
        report.groupBy("ano_eje", "gore")
        .agg(*(sum_or_zero(measure).alias(measure) for measure in ("pim", "devengado")))
        .withColumn("budget_position", F.row_number().over(budget_rank_window))
    )


def compute_control_totals(report: DataFrame) -> DataFrame:
    """Compute yearly control totals for manual validation of a transfer report."""

    def sum_flagged_budget(flag_column: str) -> Column:
        return sum_or_zero(F.when(F.col(flag_column) == 1, F.col("pim")))

    return report.groupBy("ano_eje").agg(
        F.count("*").alias("report_rows"),
        F.count_distinct("gore").alias("regions"),
        sum_or_zero("pim").alias("pim"),
        sum_or_zero("devengado").alias("devengado"),
        sum_flagged_budget("cadena_completa").alias("pim_full_chain"),
        sum_flagged_budget("es_dyt").alias("pim_item_13"),
    )


def transfer_region_totals(
    spark: SparkSession, data_dir: str, years: Iterable[int] = REPORTED_YEARS
) -> DataFrame:
    """Rank regions by their budget for the earmarked transfer within each year."""
    ledger = read_table(spark, data_dir, "ledger")
    transfer_rows = ledger.filter(in_years(years) & is_transfer(REGIONAL_ENERGY_GRANT))
    # Renaming ledger columns to match the report gives the same totals without its wide groupBy.
    renamed = transfer_rows.withColumnsRenamed(
        {amount: measure for measure, amount in MEASURES.items()}
    )
    return cast_decimals_to_double(
        compute_region_totals(renamed.withColumn("gore", label("pliego")))
    )


def transfer_control_totals(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORTED_YEARS
) -> DataFrame:
    """Return yearly transfer control totals, zero-filled for years with no source or no rows."""
    ledger = read_table(spark, data_dir, "ledger").filter(in_years(years))
    manifest = read_table(spark, data_dir, "source_manifest")
    published_totals = compute_control_totals(transfer_report(ledger)).join(
        manifest, F.col("ano_eje").cast("string") == manifest["load_unit"], "left_semi"
    )
    all_years = create_year_table(spark, years).select("ano_eje")
    return cast_decimals_to_double(
        all_years.join(published_totals, "ano_eje", "left")
    ).fillna(0)
