"""Source manifest lookups: resolve the file and version to read for a year or dataset."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from erario.functions.periods import stamp
from erario.operators.control import collect_small_table, to_single_partition

# File name templates for a year's ledger, by priority: daily, monthly, unsuffixed.
LEDGER_SOURCE_NAMES = {
    1: "{year}-Gasto-Diario.csv",
    2: "{year}-Gasto-Mensual.csv",
    3: "{year}-Gasto.csv",
}
DAILY_PRIORITY = 1

# Published file name of each registry dataset.
REGISTRY_SOURCE_NAMES = {
    "detalle": "DETALLE_INVERSIONES.csv",
    "formato12b": "FORMATO_12B.csv",
    "estado_situacional": "ESTADO_SITUACIONAL.csv",
    "expediente_tecnico": "INVERSIONES_ET.csv",
    "componentes": "PROCESO_SELECCION.csv",
    "brechas": "INVERSIONES_BRECHAS.csv",
    "cierre": "CIERRE_INVERSIONES.csv",
}


@dataclass(frozen=True)
class Source:
    """A published source. `version` is in UTC; `version` and `stamp` are None if unknown."""

    name: str
    version: datetime | None
    stamp: str | None

    @classmethod
    def from_row(cls, row: Row) -> "Source":
        """Build a source from a row returned by `select_preferred_sources`."""
        return cls(row.source_name, row.source_version, row.source_stamp)


def is_year_unit() -> Column:
    """Return whether `load_unit` is a fiscal year rather than a registry dataset."""
    return F.col("load_unit").rlike(r"\A[0-9]{4}\z")


def select_preferred_sources(manifest: DataFrame) -> DataFrame:
    """Return one row per `load_unit` with its preferred source and number of `candidates`.

    Select the lowest priority value, breaking ties by name. Versions do not affect the choice.
    """
    preferred = F.min(F.struct("priority", "source_name", "last_modified"))
    by_load_unit = to_single_partition(manifest).groupBy("load_unit")
    return by_load_unit.agg(
        F.count("*").alias("candidates"),
        preferred["source_name"].alias("source_name"),
        preferred["last_modified"].alias("source_version"),
        stamp(preferred["last_modified"]).alias("source_stamp"),
    )


def daily_source_name(year: int) -> str:
    """Return the file name of a year's daily source."""
    return LEDGER_SOURCE_NAMES[DAILY_PRIORITY].format(year=year)


def filter_daily_sources(manifest: DataFrame) -> DataFrame:
    """Filter the manifest to daily sources, the only ones fresh enough for an open fiscal year."""
    return manifest.filter(F.col("priority") == DAILY_PRIORITY)


def get_sources_by_year(
    manifest: DataFrame, years: Iterable[int] | None = None
) -> dict[int, Source]:
    """Return the preferred source for each of `years` that has one. Defaults to all years."""
    year_filter = (
        is_year_unit()
        if years is None
        else F.col("load_unit").isin(list(map(str, years)))
    )
    return {
        int(row.load_unit): Source.from_row(row)
        for row in collect_small_table(
            select_preferred_sources(manifest.filter(year_filter))
        )
    }


def get_dataset_stamp(manifest: DataFrame, dataset: str) -> str | None:
    """Return the stamp of a registry dataset's preferred source, or None if unlisted or unknown."""
    source = select_preferred_sources(
        manifest.filter(F.col("load_unit") == dataset)
    ).first()
    return source.source_stamp if source else None
