"""Conform ledger CSV files to the ledger schema, tolerating schema drift in their headers.

Header names match in any case and order, but whitespace is not trimmed. For duplicate names, the
first occurrence is used. Every file is decoded as UTF-8, with invalid bytes replaced.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.csv_text import parse_fields
from erario.functions.text import is_not_blank, text_array
from erario.functions.values import parse_int, parse_number
from erario.operators.reuse import with_column_computed_once
from erario.schemas import (
    LEDGER_AMOUNTS,
    LEDGER_COLUMNS,
    LEDGER_PERIOD,
    LEDGER_TEXT_COLUMNS,
    MONEY,
)
from erario.sources.csv_files import CsvFiles, is_header

# The ledger columns missing from a row's source file.
ABSENT_COLUMNS = "absent_columns"

# The names and values of a row's non-empty fields outside the ledger schema, sorted by name.
EXTRA_VALUES = "extra_values"

# A record's validation error; null for valid records.
PROBLEM = "problem"

_COLUMN_GROUPS = {
    "period": LEDGER_PERIOD,
    "text": LEDGER_TEXT_COLUMNS,
    "amounts": LEDGER_AMOUNTS,
}


def _uppercase_array(names: Iterable[str]) -> Column:
    return text_array(name.upper() for name in names)


def _header_names() -> Column:
    return F.expr("transform(header, name -> upper(name))")


def missing_column_names() -> Column:
    """Return the uppercased ledger column names missing from a file's `header`."""
    return F.array_except(_uppercase_array(LEDGER_COLUMNS), _header_names())


def extra_names() -> Column:
    """Return the distinct uppercased `header` names that are not in the ledger schema."""
    return F.array_except(_header_names(), _uppercase_array(LEDGER_COLUMNS))


def _positions(names_expr: str) -> Column:
    """Return each name's first zero-based index in the header's `names`, or -1 if missing."""
    return F.expr(
        f"transform({names_expr}, name -> int(array_position(names, name) - 1))"
    )


def _ledger_positions(columns: Iterable[str]) -> Column:
    names = ", ".join(f"'{column.upper()}'" for column in columns)
    return _positions(f"array({names})")


def _extra_values() -> Column:
    to_struct = (
        "(name, place) -> named_struct('name', name, 'value', get(fields, place))"
    )
    values_expr = f"zip_with(extra_names, extra_positions, {to_struct})"
    return F.expr(f"filter({values_expr}, extra -> extra.value != '')")


def _parse_numeric_fields() -> Column:
    """Parse a record's `period` and `amounts` into a struct of arrays in ledger column order."""

    def parse_group(positions: str, parser: Callable[[Column], Column]) -> Column:
        return F.transform(positions, lambda i: parser(F.get("fields", i)))

    return F.struct(
        parse_group("period_positions", parse_int).alias("period"),
        parse_group(
            "amounts_positions", lambda field: parse_number(field, MONEY)
        ).alias("amounts"),
    )


def _validation_error() -> Column:
    """Return a record's error: a field count mismatch, or else its first unparseable number."""
    field_count = F.size("fields")
    count_error = F.format_string(
        "%d fields under a header of %d", field_count, "header_count"
    )
    is_unparseable = F.zip_with(
        F.concat("typed.period", "typed.amounts"),
        F.concat("period_positions", "amounts_positions"),
        lambda number, i: number.isNull() & is_not_blank(F.get("fields", i)),
    )
    messages = text_array(
        f"unreadable {name}" for name in (*LEDGER_PERIOD, *LEDGER_AMOUNTS)
    )
    parse_error = F.get(
        messages, (F.array_position(is_unparseable, True) - 1).cast("int")
    )
    return F.when(field_count != F.col("header_count"), count_error).otherwise(
        parse_error
    )


def conform_to_ledger_schema(files: CsvFiles) -> DataFrame:
    """Parse every record into the typed ledger columns, filling missing columns with null.

    Each row also has its `file_id`, `source_name`, `charset`, `record_no` and raw `record`, plus
    `PROBLEM`, `ABSENT_COLUMNS` and `EXTRA_VALUES`. Headers are included as rows with `record_no` 0
    and no values, so a single pass yields both a file's metadata and its records.
    """
    raw_df = files.rows(
        as_utf8=True,
        names=_header_names(),
        header_count=F.size("header"),
        extra_names=F.sort_array(extra_names()),
        extra_positions=_positions("extra_names"),
        **{
            f"{group}_positions": _ledger_positions(cols)
            for group, cols in _COLUMN_GROUPS.items()
        },
        **{ABSENT_COLUMNS: F.transform(missing_column_names(), F.lower)},
    )
    records = with_column_computed_once(
        raw_df, "fields", F.when(~is_header(), parse_fields("record"))
    )
    text_template = "nullif(get(fields, text_positions[{}]), '') AS {}"
    ledger_columns = [
        *(f"typed.period[{i}] AS {name}" for i, name in enumerate(LEDGER_PERIOD)),
        *(text_template.format(i, name) for i, name in enumerate(LEDGER_TEXT_COLUMNS)),
        *(f"typed.amounts[{i}] AS {name}" for i, name in enumerate(LEDGER_AMOUNTS)),
    ]
    lineage_columns = ("file_id", "source_name", "charset", "record_no", "record")
    return (
        with_column_computed_once(records, "typed", _parse_numeric_fields())
        .withColumns({PROBLEM: _validation_error(), EXTRA_VALUES: _extra_values()})
        .selectExpr(
            *lineage_columns, *ledger_columns, PROBLEM, ABSENT_COLUMNS, EXTRA_VALUES
        )
    )
