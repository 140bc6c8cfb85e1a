"""Human-readable report labels for ledger codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.codes import is_project_spending
from erario.functions.text import trimmed

# The six levels of the economic classifier hierarchy, top level first.
_CLASSIFIER_COLUMNS = (
    "tipo_transaccion",
    "generica",
    "subgenerica",
    "subgenerica_det",
    "especifica",
    "especifica_det",
)


def label(code: str) -> Column:
    """Format a code column and its `_nombre` column as `016. NAME`. Null if either is null."""
    return F.concat(trimmed(code), F.lit(". "), f"{code}_nombre")


def project_label() -> Column:
    """Return the investment project label. Null for other products, so they group together."""
    return F.when(is_project_spending(), label("producto_proyecto"))


def spending_class_label() -> Column:
    """Format the transaction type and spending class as `2.6.NAME`. Null if any part is null."""
    dot = F.lit(".")
    return F.concat(
        trimmed("tipo_transaccion"), dot, trimmed("generica"), dot, "generica_nombre"
    )


def classifier_path() -> Column:
    """Concatenate the untrimmed classifier codes and the leaf name with dots, skipping nulls."""
    return F.concat_ws(".", *_CLASSIFIER_COLUMNS, "especifica_det_nombre")
