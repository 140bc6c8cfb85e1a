"""Ledger views for reporting tools: labelled rows and the name history of each code."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.text import non_blank, zero_stripped
from erario.operators.runs import with_run_number
from erario.reports.focus import report_dimensions
from erario.schemas import LEDGER_AMOUNTS, names

_LABELLED_COLUMNS = names("""
    ano_eje mes_eje mes fecha nivel_gobierno sector_nombre pliego sec_ejec ejecutora sec_func
    programa_ppto producto_proyecto fuente_financiamiento rubro finalidad generica clasificador
""")

_NAME_COLUMNS = {
    "pliego": "pliego_nombre",
    "sec_ejec": "ejecutora_nombre",
    "programa_ppto": "programa_ppto_nombre",
    "producto_proyecto": "producto_proyecto_nombre",
}


def labelled_ledger(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with the focus reports' labels, classifier path and calendar columns."""
    columns = report_dimensions(_LABELLED_COLUMNS)
    columns |= {name: zero_stripped(name) for name in ("rubro", "finalidad")}
    return ledger.withColumns(columns).select(*_LABELLED_COLUMNS, *LEDGER_AMOUNTS)


def _resolve_yearly_names(ledger: DataFrame) -> DataFrame:
    """Return the most frequent name per code and year, breaking ties by ascending name."""
    code_name_structs = [
        F.struct(
            F.lit(code_column).alias("code_kind"),
            non_blank(code_column).alias("code"),
            non_blank(name_column).alias("name"),
        )
        for code_column, name_column in _NAME_COLUMNS.items()
    ]
    return (
        ledger.select("ano_eje", F.inline(F.array(*code_name_structs)))
        .dropna()
        .groupBy("code_kind", "code", "ano_eje", "name")
        .count()
        .groupBy("code_kind", "code", "ano_eje")
        .agg(F.min(F.struct(-F.col("count"), "name"))["name"].alias("code_name"))
    )


def build_name_history(ledger: DataFrame) -> DataFrame:
    """Build a yearly SCD Type 2 name history for each entity, unit, programme and product."""
    key_columns = ["code_kind", "code"]
    is_current = F.col("run_no") == F.max("run_no").over(
        Window.partitionBy(*key_columns)
    )
    return (
        with_run_number(
            _resolve_yearly_names(ledger), key_columns, "ano_eje", "code_name"
        )
        .groupBy(*key_columns, "run_no", "code_name")
        .agg(F.min("ano_eje").alias("from_year"), F.max("ano_eje").alias("to_year"))
        .select(
            *key_columns,
            "from_year",
            "to_year",
            "code_name",
            is_current.alias("is_current")
        )
    )
