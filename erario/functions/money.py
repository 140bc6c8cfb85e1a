"""Sums and ratios of monetary amounts.

Amounts stay decimal until the final output, so totals do not depend on how rows are partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from erario.functions.text import ColumnOrName
from erario.schemas import MEASURES


def sum_measures(*measures: str) -> list[Column]:
    """Sum each measure's ledger amount column. Null if all amounts are null."""
    return [F.expr(f"sum({MEASURES[measure]}) AS {measure}") for measure in measures]


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum an amount, returning zero if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_measures_or_zero(*measures: str) -> list[Column]:
    """Sum each measure's ledger amount column. Zero if all amounts are null."""
    return [sum_or_zero(MEASURES[measure]).alias(measure) for measure in measures]


def sum_parsed_numbers(number: Column) -> Column:
    """Sum parsed numbers at a reduced decimal scale to avoid overflow."""
    return F.sum(number.cast(DecimalType(38, 10)))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null unless the denominator is positive.

    Whole cents convert to doubles exactly, so equal fractions give equal quotients.
    """
    quotient = (numerator * 100).cast("double") / (denominator * 100).cast("double")
    return F.when(denominator > 0, quotient)


def has_budget_or_spending() -> Column:
    """Check whether a project is active: its total budget or accrued spending is positive."""
    return (F.col("pim") > 0) | (F.col("devengado") > 0)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as reporting tools expect."""
    select_exprs = (
        (
            f"double(`{name}`) AS `{name}`"
            if data_type.startswith("decimal")
            else f"`{name}`"
        )
        for name, data_type in df.dtypes
    )
    return df.selectExpr(*select_exprs)
