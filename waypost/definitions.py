"""Reference definitions of the reports in DuckDB SQL, over views named after the tables.

The queries share no code with the Spark jobs, so they serve as an independent check. Each lives in
the ``sql`` directory next to its job. ``${name}`` in a query includes the contents of ``name.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SQL_DIRS = (_PACKAGE_DIR / "plans" / "sql", _PACKAGE_DIR / "streaming" / "sql")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, both reports and shared fragments."""
    return {path.stem for sql_dir in _SQL_DIRS for path in sql_dir.glob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Return the named SQL definition with its includes expanded."""
    for sql_dir in _SQL_DIRS:
        path = sql_dir / f"{name}.sql"
        if path.is_file():
            return expand_includes(path.read_text(encoding="utf-8"))
    raise KeyError(f"there is no SQL definition of {name!r}")


def expand_includes(statement: str) -> str:
    """Recursively replace each ``${name}`` in a statement with the named SQL definition."""
    return _INCLUDE_PATTERN.sub(
        lambda match: "\n" + load_sql_definition(match[1]), statement
    )
