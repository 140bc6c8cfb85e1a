"""Helpers for cleaning, matching and tokenizing string columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Unicode space separators, which exclude tabs. By default, Spark's `trim` removes only U+0020.
SPACES = "".join(
    map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)

# The trailing `.0` that spreadsheets append to integers.
FLOAT_SUFFIX = r"\.0+"


def _trim_sql(column: str) -> str:
    # Fast path: ASCII strings can only contain plain spaces, which are much faster to trim.
    quoted = f"`{column}`"
    return f"if(length({quoted}) = octet_length({quoted}), trim({quoted}), btrim({quoted}, '{SPACES}'))"


def trimmed(column: str) -> Column:
    """The column's text without leading and trailing spaces, no-break spaces included."""
    return F.expr(_trim_sql(column))


def equals_trimmed(column: str, text: str) -> Column:
    """Check whether the trimmed column equals `text`. `contains` enables predicate pushdown."""
    return F.contains(column, F.lit(text)) & (trimmed(column) == text)


def non_blank(column: str) -> Column:
    """Trim the column, returning null if the result is empty."""
    return F.expr(f"nullif({_trim_sql(column)}, '')")


def zero_stripped(column: str) -> Column:
    """Strip padding and leading zeros from a code, returning null if the result is empty."""
    return F.expr(f"nullif(trim(LEADING '0' FROM {_trim_sql(column)}), '')")


def _contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False))


def _padded_pattern(pattern: str) -> str:
    return rf"\A\p{{Zs}}*+(?:{pattern})\p{{Zs}}*+\z"


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-space character. Never null."""
    return _contains_pattern(text, r"\P{Zs}")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the trimmed text fully matches the pattern. Never null."""
    return _contains_pattern(text, _padded_pattern(pattern))


def extract_match(text: ColumnOrName, pattern: str, suffix: str = "") -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise null.

    A trailing match of `suffix` is allowed and is stripped from the result.
    """
    full_pattern = _padded_pattern(f"({pattern})(?:{suffix})?")
    # Unlike `regexp_substr`, this evaluates the regex only once.
    return F.get(F.regexp_extract_all(text, F.lit(full_pattern), 1), 0)


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array from a single literal, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct uppercased alphanumeric tokens in order of first appearance."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_distinct(F.transform(tokens, F.upper))


def word_set(text: ColumnOrName) -> Column:
    """Return the `distinct_words` of the text as a sorted array."""
    return F.sort_array(distinct_words(text))
