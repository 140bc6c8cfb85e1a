"""Column names and types of the tables that the library reads and writes.

Columns keep their published Spanish names. A column has the same type in every table, so a schema
can be built from a list of column names.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(20, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Version timestamp of a published row's source file, as a string in the publisher's time zone.
STAMP = "fecha_actualizacion_archivo"

# The fiscal year of the source that a row was read from; the row's own `ano_eje` can differ.
FILE_YEAR = "file_year"

# Maps each report measure to the ledger amount column it sums, ordered by spending phase.
MEASURES = {
    "pia": "monto_pia",
    "pim": "monto_pim",
    "certificado": "monto_certificado",
    "comp_anual": "monto_comprometido_anual",
    "comprometido": "monto_comprometido",
    "devengado": "monto_devengado",
    "girado": "monto_girado",
}
MEASURES_BEFORE_PAYMENT = tuple(measure for measure in MEASURES if measure != "girado")


def names(text: str) -> tuple[str, ...]:
    """Split a whitespace-separated string into column names."""
    return tuple(text.split())


LEDGER_PERIOD = ("ano_eje", "mes_eje")
LEDGER_TEXT_COLUMNS = names("""
    nivel_gobierno nivel_gobierno_nombre sector sector_nombre pliego pliego_nombre
    sec_ejec ejecutora ejecutora_nombre departamento_ejecutora departamento_ejecutora_nombre
    provincia_ejecutora provincia_ejecutora_nombre distrito_ejecutora distrito_ejecutora_nombre
    sec_func programa_ppto programa_ppto_nombre tipo_act_proy tipo_act_proy_nombre
    producto_proyecto producto_proyecto_nombre actividad_accion_obra actividad_accion_obra_nombre
    funcion funcion_nombre division_funcional division_funcional_nombre
    grupo_funcional grupo_funcional_nombre meta meta_nombre finalidad
    departamento_meta departamento_meta_nombre fuente_financiamiento fuente_financiamiento_nombre
    rubro rubro_nombre tipo_transaccion generica generica_nombre subgenerica subgenerica_det
    especifica especifica_det especifica_det_nombre
""")
LEDGER_AMOUNTS = tuple(MEASURES.values())
LEDGER_COLUMNS = (*LEDGER_PERIOD, *LEDGER_TEXT_COLUMNS, *LEDGER_AMOUNTS)

_DETAIL_COLUMNS = names("""
    codigo_unico nivel sector entidad codigo_snip nombre_inversion estado situacion monto_viable
    costo_actualizado control_concurr monto_laudo monto_fianza fecha_registro fecha_viabilidad
    funcion tipo_inversion sec_ejec des_modalidad expediente_tecnico tiene_f8 tiene_f9
    avance_fisico beneficiario departamento provincia distrito ubigeo latitud longitud
""")
_CLOSURE_COLUMNS = names("""
    nivel sector entidad codigo_unico codigo_snip nombre_inversion estado situacion monto_viable
    costo_actualizado control_concurr monto_laudo monto_fianza fecha_registro fecha_viabilidad
    funcion programa subprograma marco tipo_inversion nom_opmi nom_uf nom_uei responsable_uei
    sec_ejec nom_uep expediente_tecnico informe_cierre fec_cierre des_cierre tiene_f9 fec_reg_f9
    culminada inicio_ejec_fisica culmina_ejec_fisica etapa_f9 fec_ini_oper primer_devengado
    ultimo_devengado deven_acumulado tiene_f8 tiene_f12b des_tipologia des_modalidad
    total_liquidacion fec_liquidacion unidad_ope_mant fuente_financiamiento fec_transferencia
    beneficiario departamento provincia distrito ubigeo latitud longitud anio_proceso
""")
_FOLLOWUP_COLUMNS = (
    *names("""
        codigo_unico anio_proceso fecha_registro avance_fisico avance_ejecucion
        problematica proximos_pasos
    """),
    *(
        f"prog_{plan}_{month:02}"
        for plan in ("inicial", "actual")
        for month in range(1, 13)
    ),
)
_COMPONENT_COLUMNS = names(
    "codigo_unico componente producto meta costo valorizacion_acumulada avance"
)
_LOAD_LOG_COLUMNS = names(
    "run_id job_name load_unit last_modified cohort_hash cohort_size outcome"
)

_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys((*LEDGER_PERIOD, FILE_YEAR, "priority"), IntegerType()),
    **dict.fromkeys(("file_id", "run_id", "cohort_size", "row_count"), LongType()),
    **dict.fromkeys(LEDGER_AMOUNTS, MONEY),
    **dict.fromkeys(MEASURES, MONEY_TOTAL),
    "csv_bytes": BinaryType(),
    "fecha": DateType(),
    "last_modified": TimestampNTZType(),
    "proyecto": DoubleType(),
}


def build_schema(*columns: str, **overrides: DataType) -> StructType:
    """Build a schema, taking each type from `overrides`, then `_COLUMN_TYPES`, else string."""
    types = _COLUMN_TYPES | overrides
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


INPUT_SCHEMAS = {
    "ledger": build_schema(*LEDGER_COLUMNS),
    "ledger_reissues": build_schema("last_modified", *LEDGER_COLUMNS),
    "ledger_files": build_schema("file_id", "source_name", "csv_bytes"),
    "registry_files": build_schema("file_id", "source_name", "csv_bytes"),
    "watchlist": build_schema("actividad", "proyecto"),
    "registry_detail": build_schema(*_DETAIL_COLUMNS),
    "registry_followup": build_schema(*_FOLLOWUP_COLUMNS),
    "registry_status": build_schema(
        "codigo_unico", "fecha_registro", "etapa", "descripcion"
    ),
    "registry_components": build_schema(*_COMPONENT_COLUMNS),
    "registry_closure": build_schema(*_CLOSURE_COLUMNS),
    "source_manifest": build_schema(
        "source_name", "load_unit", "priority", "last_modified"
    ),
    "load_log": build_schema(*_LOAD_LOG_COLUMNS),
}
