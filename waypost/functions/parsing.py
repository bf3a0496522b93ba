"""Strict parsers for string columns. Malformed values become null.

Leading and trailing spaces are ignored. Control characters, including tabs, make a value invalid.
"""

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import contains, lit, substring, trim, when

from waypost.functions.columns import ColumnOrName, as_column

MISSING_MARKER = "NA"

# Letters that Spark accepts when casting to double: type suffixes, as in "1d", and hexadecimal.
_NON_DECIMAL_LETTERS = "dDfFxX"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def finite_or_null(col: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(col).try_cast("double")
    return when(F.abs(value) < math.inf, value)


def parse_integer(col: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed integer. Return null for fractional values and on overflow."""
    text = as_column(col).cast("string")
    return when(_may_be_numeric(text), text.try_cast(data_type))


def parse_number(col: ColumnOrName) -> Column:
    """Parse a finite decimal number, with optional decimal point and exponent, as a double."""
    text = as_column(col).cast("string")
    has_letter = reduce(
        or_, (contains(text, lit(char)) for char in _NON_DECIMAL_LETTERS)
    )
    return when(_may_be_numeric(text) & ~has_letter, finite_or_null(text))


def parse_date(col: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    text = as_column(col)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_as(col: ColumnOrName, data_type: str) -> Column:
    """Parse a string as the given SQL type, using that type's strict parser if there is one."""
    if data_type in ("int", "bigint"):
        return parse_integer(col, data_type)
    if data_type == "double":
        return parse_number(col)
    if data_type == "date":
        return parse_date(col)
    return as_column(col).try_cast(data_type)


def _may_be_numeric(text: Column) -> Column:
    """Reject leading or trailing letters and control characters (a cast would trim the latter).

    A failed cast throws an exception internally, which would dominate the runtime on a column of
    ``NA`` values. These comparisons are much cheaper than a regex.
    """
    trimmed = trim(text)
    return (
        (trimmed >= "+")
        & (text < ":")
        & lit("0123456789.").contains(substring(trimmed, -1, 1))
    )
