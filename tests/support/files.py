"""A simple, unoptimized reference parser for landed CSV files, built on Python's `csv` module."""

import csv
import io
import re
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from erario.schemas import LEDGER_AMOUNTS, LEDGER_COLUMNS, LEDGER_PERIOD

csv.field_size_limit(2**30)

_SPACES = "".join(
    c for c in map(chr, range(0x10000)) if unicodedata.category(c) == "Zs"
)


def trim(text: str | None) -> str:
    return (text or "").strip(_SPACES)


def parse_cui(raw_key: str | None) -> str | None:
    match = re.fullmatch(r"([0-9]{7})(\.0+)?", trim(raw_key))
    return match and match[1]


@dataclass
class ParsedFile:
    file_id: int
    source_name: str
    charset: str
    header: list[str]
    records: list[list[str | None]]

    @property
    def names(self) -> list[str]:
        return [name.lower() for name in self.header]

    @property
    def key_position(self) -> int | None:
        names = [trim(name) for name in self.names]
        return names.index("codigo_unico") + 1 if "codigo_unico" in names else None

    def key_of(self, record: list[str | None]) -> str | None:
        return dict(enumerate(record, 1)).get(self.key_position)

    def ledger_rows(self) -> Iterator[dict | None]:
        """Yield each record as a dict with lowercase keys and parsed numbers, or None if invalid."""
        for record in self.records:
            row = dict.fromkeys(LEDGER_COLUMNS) | dict(
                reversed(list(zip(self.names, record)))
            )
            try:
                row |= {name: _parse_int(row[name]) for name in LEDGER_PERIOD}
                row |= {name: _parse_money(row[name]) for name in LEDGER_AMOUNTS}
            except ValueError:
                yield None
            else:
                yield row if len(record) == len(self.header) else None


def _parse_int(text: str | None) -> int | None:
    if not trim(text):
        return None
    if (
        not re.fullmatch("-?[0-9]{1,18}", trim(text))
        or not -(2**31) <= int(trim(text)) < 2**31
    ):
        raise ValueError(text)
    return int(trim(text))


def _parse_money(text: str | None) -> Decimal | None:
    if not trim(text):
        return None
    if not re.fullmatch(r"-?[0-9]{1,18}(\.[0-9]+)?", trim(text)):
        raise ValueError(text)
    return Decimal(trim(text)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_files(files: Iterable[Mapping]) -> list[ParsedFile]:
    """Decode and parse the CSV content in each row of a files table."""
    parsed_files = []
    for file in files:
        content = file["csv_bytes"].removeprefix(b"\xef\xbb\xbf")
        try:
            charset, text = "UTF-8", content.decode()
        except UnicodeDecodeError:
            charset, text = "ISO-8859-1", content.decode("latin-1")
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        fields = [[field or None for field in record] for record in records]
        parsed_files.append(
            ParsedFile(file["file_id"], file["source_name"], charset, header, fields)
        )
    return parsed_files
