"""Join keys for the ledger, the registry and the watchlist."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.text import (
    FLOAT_SUFFIX,
    equals_trimmed,
    extract_match,
    matches,
    non_blank,
)

PROJECT_TYPE = "PROYECTO"
PROJECT_CODE_PATTERN = "[0-9]{7}"


def executing_unit() -> Column:
    """Return a ledger row's executing unit code, or null if it is blank."""
    return non_blank("sec_ejec")


def is_project_spending() -> Column:
    """Check whether a ledger row is booked to an investment project rather than an activity."""
    return equals_trimmed("tipo_act_proy_nombre", PROJECT_TYPE)


def ledger_cui() -> Column:
    """Extract a ledger row's seven-digit project code (CUI). Null for non-project rows."""
    return F.when(
        is_project_spending(), extract_match("producto_proyecto", PROJECT_CODE_PATTERN)
    )


def registry_cui(key: str = "codigo_unico") -> Column:
    """Extract the seven-digit project code from a registry key such as ` 2000001.0`, or null."""
    return extract_match(key, PROJECT_CODE_PATTERN, FLOAT_SUFFIX)


def spreadsheet_code(cell: Column) -> Column:
    """Truncate a numeric cell toward zero and format it as a code. Null unless it is finite."""
    number = cell.try_cast("double")
    truncated = number - number % 1
    return F.when(
        truncated.isNotNull() & ~F.isnan(truncated), F.format_string("%.0f", truncated)
    )


def has_code(column: str, code: str) -> Column:
    """Check whether the column equals the code, ignoring padding and leading zeros. Never null."""
    return matches(column, "0*" + re.escape(code.lstrip("0")))
