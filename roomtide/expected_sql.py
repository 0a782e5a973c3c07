"""Reference DuckDB queries over the collector's tables, which tests compare with each job's output.

The queries live in the `sql` directory next to the job and favor obvious correctness over performance.
A "-- uses: a, b" line includes other queries as CTEs, and `:white_space` expands to the Unicode whitespace characters.
"""

import re
from pathlib import Path

from roomtide.functions.text import WHITE_SPACE

_PACKAGE_DIR = Path(__file__).parent


def expected_sql(name: str) -> str:
    """Return the named query with all of its dependencies included as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{table} AS (\n{statement})" for table, statement in statements.items()
    )
    whitespace_expr = (
        f"concat({', '.join(f'chr({ord(character)})' for character in WHITE_SPACE)})"
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace(":white_space", whitespace_expr)


def has_expected_sql(name: str) -> bool:
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    statement = path.read_text(encoding="utf-8")
    for dependency in re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", statement, re.MULTILINE))
    ):
        _collect_statements(dependency, statements)
    statements.setdefault(name, statement)
