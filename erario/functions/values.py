"""Strict parsers that convert strings to typed values. Invalid input becomes null.

Spark's casts alone are too permissive: they accept `NaN`, `1e5`, or a bare year as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from erario.functions.text import FLOAT_SUFFIX, ColumnOrName, extract_match, trimmed

# 18 integer and 18 fractional digits, leaving enough precision to multiply by one digit exactly.
NUMBER_TYPE = DecimalType(36, 18)

_INTEGER_PATTERN = "-?[0-9]{1,18}"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def parse_number(text: ColumnOrName, as_type: NumericType = NUMBER_TYPE) -> Column:
    """Parse a plain decimal number and cast it to `as_type`, rounding half away from zero."""
    return extract_match(text, rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?").try_cast(as_type)


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, rejecting values with a fractional part."""
    return extract_match(text, _INTEGER_PATTERN).try_cast("int")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` string as a timestamp without a time zone."""
    pattern = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return extract_match(text, pattern).try_cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a timestamp with `parse_time` and return its date."""
    return parse_time(text).cast("date")


def parse_period(text: ColumnOrName) -> Column:
    """Parse `yyyyMM` or `yyyyMM.0` as the first day of that month."""
    period = extract_match(text, _YEAR_PATTERN + "(?:0[1-9]|1[0-2])", FLOAT_SUFFIX)
    return F.regexp_replace(period, "(....)(..)", "$1-$2-01").try_cast("date")


def parse_flag(column: str) -> Column:
    """Parse `SI` or `SÍ` as true and `NO` as false, ignoring case."""
    normalized = F.upper(trimmed(column))
    return F.when(normalized.isin("SI", "SÍ"), True).when(normalized == "NO", False)
