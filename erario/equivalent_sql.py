"""Reference DuckDB SQL for each query, used by the tests to compute expected results.

Each `.sql` file is stored next to the query of the same name and reads the input tables as views.
Files can include each other: `${name}` expands to the contents of another file, and
`${name(column)}` also substitutes the column for `$1`.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\((\w+)\))?\}")


def load_equivalent_sql() -> dict[str, str]:
    """Return the SQL of every file with includes expanded, keyed by file stem."""
    paths = Path(__file__).parent.rglob("*.sql")
    templates = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def expand_includes(name: str, column: str | None = None) -> str:
        sql = (
            re.sub(r"(?m)^--.*\n", "", templates[name])
            .strip()
            .replace("$1", column or "$1")
        )
        return _INCLUDE_PATTERN.sub(lambda match: expand_includes(*match.groups()), sql)

    return {name: expand_includes(name) for name in sorted(templates)}
