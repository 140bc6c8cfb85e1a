"""Ledger pre-aggregation for callers that build the focus reports repeatedly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.presets import ENERGY_SECTOR, PENSION_OFFICE, AgencyFocus, SectorFocus
from erario.reports.focus import in_agency, in_sector, is_national
from erario.schemas import LEDGER_AMOUNTS, names

# Ledger columns needed by the other-sectors tier, then those added by the sibling and detail tiers.
_SUMMARY_COLUMNS = names("ano_eje nivel_gobierno sector_nombre tipo_act_proy_nombre")
_SIBLING_COLUMNS = names("pliego pliego_nombre ejecutora ejecutora_nombre")
_DETAIL_COLUMNS = names("""
    mes_eje sec_func programa_ppto programa_ppto_nombre producto_proyecto producto_proyecto_nombre
    actividad_accion_obra actividad_accion_obra_nombre finalidad fuente_financiamiento
    fuente_financiamiento_nombre rubro rubro_nombre tipo_transaccion generica generica_nombre
    subgenerica subgenerica_det especifica especifica_det especifica_det_nombre
""")


def preaggregate_ledger(
    ledger: DataFrame,
    sector: SectorFocus = ENERGY_SECTOR,
    agency: AgencyFocus = PENSION_OFFICE,
) -> DataFrame:
    """Reduce rows and columns without changing the focus reports or `count_detail_rows` results.

    Detail-tier rows keep their original grain. All other national rows are aggregated.
    """
    national_rows = ledger.filter(is_national())
    in_detail_tier = in_sector(sector) | in_agency(agency)
    detail_rows = national_rows.filter(in_detail_tier).select(
        *_SUMMARY_COLUMNS, *_SIBLING_COLUMNS, *_DETAIL_COLUMNS, *LEDGER_AMOUNTS
    )
    summary_rows = (
        national_rows.filter(~in_detail_tier.eqNullSafe(True))
        .groupBy(
            *_SUMMARY_COLUMNS,
            *(
                F.when(in_sector(agency), F.col(key)).alias(key)
                for key in _SIBLING_COLUMNS
            )
        )
        .agg(*(F.sum(amount).alias(amount) for amount in LEDGER_AMOUNTS))
        # Spark does not automatically coalesce the small partitions of a persisted result.
        .coalesce(ledger.sparkSession.sparkContext.defaultParallelism)
    )
    return detail_rows.unionByName(summary_rows, allowMissingColumns=True)
