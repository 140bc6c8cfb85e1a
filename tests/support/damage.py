"""Generate corrupted test copies of the input tables, with malformed values and duplicate rows."""

import math
import random
from decimal import Decimal
from pathlib import Path

from erario.schemas import INPUT_SCHEMAS
from tests.support.tables import read_rows, write_tables

_EXCLUDED_TABLES = ("ledger_files", "registry_files", "source_manifest", "load_log")


def _corrupt_value(value: object, rng: random.Random) -> object:
    match value:
        case str():
            padded = [
                f" {value}",
                f"{value}\N{NO-BREAK SPACE}",
                f"\t{value}",
                f"{value}\n",
            ]
            malformed = [
                f"0{value}",
                f"{value}.0",
                f"{value}9",
                value.lower(),
                f'{value},"\r\n\\',
            ]
            return rng.choice([None, None, "", " ", *padded, *malformed])
        case Decimal():
            return rng.choice([None, -value, Decimal("0.01")])
        case float():
            return rng.choice([None, math.nan, math.inf, value + 0.5, -0.5])
        case int():
            return rng.choice([None, value - 1, value + 1])
    return value


def write_corrupted_tables(data_dir: str, output_dir: Path, seed: int = 1) -> None:
    """Write shuffled tables with about 1 in 30 values corrupted and 1 in 20 rows duplicated."""
    rng = random.Random(seed)
    tables = {name: read_rows(data_dir, name) for name in INPUT_SCHEMAS}
    for name, rows in tables.items():
        if name not in _EXCLUDED_TABLES:
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
            for column in INPUT_SCHEMAS[name].names:
                for row in rng.sample(rows, len(rows) // 30):
                    row[column] = _corrupt_value(row[column], rng)
        rng.shuffle(rows)
    write_tables(output_dir, **tables)
