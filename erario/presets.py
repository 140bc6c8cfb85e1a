"""Default business parameters: the sectors, agency, transfer and years to track."""

from collections.abc import Mapping
from dataclasses import dataclass

FIRST_YEAR = 2020
CURRENT_YEAR = 2026
REPORTED_YEARS = range(FIRST_YEAR, CURRENT_YEAR + 2)
ARCHIVED_YEARS = range(FIRST_YEAR, CURRENT_YEAR)
WATCHLIST_YEARS = range(2021, CURRENT_YEAR)

# The first year that the daily reports cover. Earlier years appear only in history.
FIRST_DAILY_YEAR = 2026

# The funding item (`rubro`) code for donations and transfers.
DONATIONS_AND_TRANSFERS = "13"

# The entities whose projects form the cohort, and the wildcard value that selects all entities.
COHORT_ENTITIES = ("016",)
ALL_ENTITIES = "TODOS"

# Placeholder shown in the transfer and watch-list reports when the source version is unknown.
UNKNOWN_STAMP = "No disponible"

# The tier in which both focus reports list the sectors that are not in focus.
OTHER_SECTORS_TIER = "Ranking Sectores"


@dataclass(frozen=True)
class SectorFocus:
    """A national sector to report in detail, matched by exact name."""

    sector: str
    detail_tier: str


@dataclass(frozen=True)
class AgencyFocus:
    """An agency to report in detail: the sector's entities whose name matches `name_pattern`.

    The pattern is a case-insensitive regular expression that can match anywhere in the name.
    """

    sector: str
    name_pattern: str
    detail_tier: str
    sibling_tier: str


@dataclass(frozen=True)
class TransferAgreement:
    """The budget codes both parties agreed on for an earmarked transfer, without leading zeros."""

    purpose: str
    chain: Mapping[str, str]
    funding_item: str
    sender_sector: str
    sender_codes: Mapping[str, str]
    yearly_grant: int


ENERGY_SECTOR = SectorFocus(sector="ENERGIA Y MINAS", detail_tier="Detalle MINEM")

PENSION_OFFICE = AgencyFocus(
    sector="ECONOMIA Y FINANZAS",
    name_pattern="NORMALIZACION PREVISIONAL",
    detail_tier="Detalle ONP",
    sibling_tier="Detalle Pliegos ECOFIN",
)

# The energy sector's yearly grant to the regional governments' energy and mining offices.
REGIONAL_ENERGY_GRANT = TransferAgreement(
    purpose="44672",
    chain={
        "programa_ppto": "9001",
        "producto_proyecto": "3999999",
        "actividad_accion_obra": "5000001",
        "funcion": "3",
        "division_funcional": "4",
        "grupo_funcional": "5",
    },
    funding_item=DONATIONS_AND_TRANSFERS,
    sender_sector=ENERGY_SECTOR.sector,
    sender_codes={
        "actividad_accion_obra": "5001254",
        "tipo_transaccion": "2",
        "generica": "4",
        "subgenerica": "1",
        "subgenerica_det": "3",
        "especifica": "1",
        "especifica_det": "2",
    },
    yearly_grant=200_000,
)
