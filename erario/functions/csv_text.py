"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader applies one schema to all files by position, and cannot distinguish a short
record from one with trailing empty fields. Each landed file has its own header and must be
validated against it, so records are parsed into arrays of fields instead.

A field that starts with `"` extends to the closing quote and may contain commas, line breaks and
doubled quotes. A quote anywhere else is literal. Lines end in LF or CRLF; empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"?+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"
_QUOTED_PREFIX_PATTERN = rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
_UNCLOSED_FIELD_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,])")*+"'
)


def charset_name(is_utf8: Column) -> Column:
    """Return a file's charset: UTF-8 if the entire file is valid UTF-8, otherwise Latin-1."""
    return F.when(is_utf8, UTF_8).otherwise(LATIN_1)


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading UTF-8 byte order mark (BOM), if present."""
    without_bom = F.substr(content, F.lit(len(_BYTE_ORDER_MARK) + 1))
    return F.when(
        F.startswith(content, F.lit(_BYTE_ORDER_MARK)), without_bom
    ).otherwise(content)


def decoded(content: Column, charset: Column, as_utf8: bool = False) -> Column:
    """Decode bytes using their `charset_name`. `as_utf8` forces UTF-8, replacing invalid bytes."""
    text = content.cast("string")
    fallback = F.make_valid_utf8(text) if as_utf8 else F.decode(content, LATIN_1)
    return F.when(charset == UTF_8, text).otherwise(fallback)


def split_blocks(text: Column, max_records: int) -> Column:
    """Split CSV text into blocks of at most `max_records` records."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{_RECORD_PATTERN}(?:\r?\n)*+){{1,{max_records}}}+"), 0
    )


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, starting with the header."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the first raw record of CSV text, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field."""
    return (F.concat(F.lit('"'), line) if starts_inside else line).rlike(
        _UNCLOSED_FIELD_PATTERN
    )


def parse_fields(record: str) -> Column:
    """Parse a record into unquoted fields, using a plain split if it contains no quotes.

    `record` is a column name or any SQL expression. Building this long expression as a SQL string
    takes one JVM call rather than a hundred.
    """
    inner_text = "substr(field, 2, length(field) - 2)"
    quoted, suffix = (
        f"regexp_extract(field, r'{_QUOTED_PREFIX_PATTERN}', {group})"
        for group in (1, 2)
    )
    unquoted = f"""CASE
        WHEN NOT startswith(field, '"') THEN field
        WHEN endswith(field, '"') AND NOT contains({inner_text}, '"') THEN {inner_text}
        ELSE replace({quoted}, '""', '"') || {suffix}
    END"""
    raw_fields = (
        f"regexp_extract_all(',' || {record}, r'{_FIELD_AFTER_COMMA_PATTERN}', 1)"
    )
    fields = f"transform({raw_fields}, field -> {unquoted})"
    return F.expr(f"""if(contains({record}, '"'), {fields}, split({record}, ','))""")


def split_fields(record: str) -> Column:
    """Parse a record with `parse_fields` and convert empty fields, quoted or not, to null."""
    return F.transform(parse_fields(record), lambda field: F.when(field != "", field))


def field_at(record: str, position: Column) -> Column:
    """Return the `split_fields` element at a 1-based position.

    The full record is parsed only if a quote appears in or before that field.
    """
    prefix = F.call_function("substring_index", F.expr(record), F.lit(","), position)
    parsed = F.try_element_at(parse_fields(record), position)
    plain = F.split_part(prefix, F.lit(","), position)
    return F.nullif(
        F.when(F.contains(prefix, F.lit('"')), parsed).otherwise(plain), F.lit("")
    )


def parse_header(record: str) -> Column:
    """Parse a header into column names, keeping empty names as `''`. Null gives an empty array."""
    return F.coalesce(parse_fields(record), F.array())
