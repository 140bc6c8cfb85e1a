"""Fiscal calendar helpers and timestamp formatting for source versions."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from erario.functions.text import ColumnOrName, text_array
from erario.schemas import FILE_YEAR

MONTHS = range(1, 13)

# Month names used in reports. Month 0 holds the budget and has no name.
_MONTH_NAMES = [
    "Ene",
    "Feb",
    "Mar",
    "Abr",
    "May",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Oct",
    "Nov",
    "Dic",
]
_NO_MONTH_LABEL = "Sin mes"

# The publisher's time zone does not observe daylight saving time.
_PUBLISHER_UTC_OFFSET_HOURS = -5


def is_calendar_month(month: Column) -> Column:
    """Check whether the month is between 1 and 12."""
    return month.between(MONTHS[0], MONTHS[-1])


def all_months() -> Column:
    """Return an array of the month numbers 1 to 12."""
    return F.sequence(F.lit(MONTHS[0]), F.lit(MONTHS[-1]))


def month_name(month: Column) -> Column:
    """Return the abbreviated month name, or `Sin mes` if the month is null or out of range."""
    name = F.element_at(text_array(_MONTH_NAMES), month)
    return F.when(is_calendar_month(month), name).otherwise(_NO_MONTH_LABEL)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    is_valid = is_calendar_month(month) & year.between(date.min.year, date.max.year)
    return F.when(is_valid, F.make_date(year, month, F.lit(1)))


def month_index(year: Column, month: Column) -> Column:
    """Return a month index that is consecutive across years. Null if the month is out of range."""
    return F.when(is_calendar_month(month), year.cast("long") * 12 + month - 1)


def ledger_month_index() -> Column:
    """Return the `month_index` of a ledger row."""
    return month_index(F.col("ano_eje"), F.col("mes_eje"))


def date_month_index(date_col: Column) -> Column:
    """Return the `month_index` of a date or timestamp."""
    return month_index(F.year(date_col), F.month(date_col))


def month_index_start(index: Column) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return month_start(
        F.floor(index / 12).cast("int"), (F.pmod(index, 12) + 1).cast("int")
    )


def in_years(years: Iterable[int], column: str = "ano_eje") -> Column:
    """Build a filter on the given years that supports partition pruning."""
    return F.col(column).isin(list(years))


def previous_year_value(value: ColumnOrName, *keys: str) -> Column:
    """Return the previous year's value for the same keys. Assumes one row per key and year."""
    window = Window.partitionBy(*keys).orderBy("ano_eje")
    return F.when(
        F.lag("ano_eje").over(window) + 1 == F.col("ano_eje"), F.lag(value).over(window)
    )


def lookup_by_file_year(mapping: Mapping[int, str]) -> Column:
    """Look up a row's source file year in `mapping`."""
    lookup = F.map_from_arrays(
        text_array(map(str, mapping)), text_array(mapping.values())
    )
    return F.try_element_at(lookup, F.col(FILE_YEAR).cast("string"))


def stamp(version: Column) -> Column:
    """Format a naive UTC version timestamp as `yyyy-MM-dd HH:mm:ss` in the publisher's time zone.

    `date_format` is avoided because it converts through the session time zone, where the time
    may fall in a daylight saving gap.
    """
    local_time = version + F.make_dt_interval(hours=F.lit(_PUBLISHER_UTC_OFFSET_HOURS))
    return F.substring_index(local_time.cast("string"), ".", 1)


def publisher_today() -> date:
    """Return the current date in the publisher's time zone."""
    return (datetime.now(UTC) + timedelta(hours=_PUBLISHER_UTC_OFFSET_HOURS)).date()


def fiscal_closing_date(year: int) -> date:
    """Return a fiscal year's closing date: 1 February of the following year."""
    return date(year + 1, 2, 1)


def last_closed_year(as_of: date) -> int:
    """Return the latest closed fiscal year as of the given date."""
    return as_of.year - 1 - (as_of < fiscal_closing_date(as_of.year - 1))
