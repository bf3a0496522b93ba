"""Helpers for naming, referencing and evaluating columns."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name or dotted path to a Column. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(col: ColumnOrName) -> Column:
    """Wrap an expensive expression for ``withColumn`` so that it is evaluated once per row.

    Predicate pushdown inlines a column's expression into every later filter on that column, but
    never pushes a filter below the generator whose output it reads. A generator also splits the
    generated code into separate methods, keeping long chains small enough for the JIT compiler.
    """
    return explode(array(col))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ValueError on duplicate column names, compared case-insensitively as in Spark."""
    name_counts = Counter(name.lower() for name in names)
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"clashing column names: {', '.join(duplicates)}")
