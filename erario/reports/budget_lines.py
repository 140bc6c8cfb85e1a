"""Budget lines: groups of ledger rows that differ only in month and amounts.

A line's budget can be restated on its monthly rows, so summing those rows overstates it. Budget
is therefore aggregated with max, and spending with sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.schemas import LEDGER_AMOUNTS
from erario.sources.ledger_files import ABSENT_COLUMNS


def line_key_columns(ledger: DataFrame) -> list[str]:
    """Return the key columns of a budget line, including any outside the known schema."""
    non_key_columns = {"mes_eje", *LEDGER_AMOUNTS, ABSENT_COLUMNS}
    return [name for name in ledger.columns if name not in non_key_columns]


def line_id(ledger: DataFrame) -> Column:
    """Return a SHA-256 surrogate key for a row's budget line, 1/20 the size of its key columns."""
    string_casts = ", ".join(f"string(`{name}`)" for name in line_key_columns(ledger))
    # The separator and null sentinel are bytes that never occur in valid UTF-8.
    concatenated_key = F.expr(
        f"array_join(array({string_casts}), string(X'FF'), string(X'FE'))"
    )
    return F.unhex(F.sha2(concatenated_key, 256))


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions for one budget line's `monto_pim` and `monto_devengado`."""
    return [
        F.max("monto_pim").alias("monto_pim"),
        F.sum("monto_devengado").alias("monto_devengado"),
    ]


def line_total_aggregates() -> list[Column]:
    """Return the expressions that sum the results of `line_aggregates` across budget lines."""
    return [F.sum(amount).alias(amount) for amount in ("monto_pim", "monto_devengado")]
