"""Builders for small test input tables from default and overridden values. All data is synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from erario.schemas import INPUT_SCHEMAS, LEDGER_COLUMNS, LEDGER_TEXT_COLUMNS, MEASURES

_DEFAULT_ROW = {
    **{
        name: name.upper() if name.endswith("_nombre") else "1"
        for name in LEDGER_TEXT_COLUMNS
    },
    "ano_eje": 2026,
    "mes_eje": 1,
    "nivel_gobierno": "E",
    "sector_nombre": "SALUD",
    "tipo_act_proy_nombre": "ACTIVIDAD",
}


def row(**overrides: object) -> dict:
    """Build a 2026 national ledger row. Pass amounts by measure name, e.g. `pim=5`."""
    amounts = {
        MEASURES[name]: None if value is None else Decimal(str(value))
        for name, value in overrides.items()
        if name in MEASURES
    }
    return (
        _DEFAULT_ROW
        | {k: v for k, v in overrides.items() if k not in MEASURES}
        | amounts
    )


def energy_row(**overrides: object) -> dict:
    return row(**{"sector_nombre": "ENERGIA Y MINAS", "pliego": "016"} | overrides)


def pension_row(**overrides: object) -> dict:
    defaults = {
        "sector_nombre": "ECONOMIA Y FINANZAS",
        "pliego_nombre": "Normalizacion Previsional",
    }
    return row(**defaults | overrides)


def project(cui: str | None, **overrides: object) -> dict:
    return energy_row(
        **{"tipo_act_proy_nombre": "PROYECTO", "producto_proyecto": cui} | overrides
    )


def transfer_row(**overrides: object) -> dict:
    """Build a regional ledger row with the agreed budget codes for the earmarked transfer."""
    defaults = {
        "nivel_gobierno": "R",
        "finalidad": "0044672",
        "programa_ppto": "9001",
        "producto_proyecto": "3999999",
        "actividad_accion_obra": "5000001",
        "funcion": "03",
        "division_funcional": "004",
        "grupo_funcional": "0005",
        "rubro": "13",
    }
    return row(**defaults | overrides)


def parse_timestamp(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def source(
    load_unit: int | str, version: str | None, priority: int = 1, name: str = ""
) -> dict:
    """Build a manifest row. The source name defaults to `<load_unit>.csv`."""
    return {
        "source_name": name or f"{load_unit}.csv",
        "load_unit": str(load_unit),
        "priority": priority,
        "last_modified": parse_timestamp(version),
    }


def load(
    run_id: int,
    job: str,
    load_unit: int | str,
    version: str | None,
    **overrides: object,
) -> dict:
    """Build a load log row. The outcome defaults to `ok`."""
    base_row = {"run_id": run_id, "job_name": job, "load_unit": str(load_unit)}
    return (
        base_row
        | {"last_modified": parse_timestamp(version), "outcome": "ok"}
        | overrides
    )


def report(
    cui: str | None, reported_at: str | None, stage: str | None, note: str | None = None
) -> dict:
    """Build a status history row."""
    return {
        "codigo_unico": cui,
        "fecha_registro": reported_at,
        "etapa": stage,
        "descripcion": note,
    }


def make_ledger_csv(
    rows: Iterable[Mapping], columns: Sequence[str] = LEDGER_COLUMNS
) -> bytes:
    """Serialize ledger rows to CSV bytes with the given columns and an uppercase header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(name.upper() for name in columns)
    writer.writerows([record.get(name) for name in columns] for record in rows)
    return buffer.getvalue().encode()


def columns_without(*excluded: str) -> list[str]:
    return [name for name in LEDGER_COLUMNS if name not in excluded]


def make_file_rows(*files: tuple[str, bytes]) -> list[dict]:
    """Build file table rows from (source name, content) pairs, with file IDs starting at 1."""
    return [
        {"file_id": file_id, "source_name": name, "csv_bytes": content}
        for file_id, (name, content) in enumerate(files, 1)
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
