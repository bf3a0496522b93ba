"""Readers and writers for CSV files with a header row and RFC 4180 quoting."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waypost.functions.columns import require_distinct_names
from waypost.functions.parsing import MISSING_MARKER
from waypost.sources.schemas import FLIGHT_HEADERS

LATIN_1 = "ISO-8859-1"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default name for the first column when its header is empty.
_UNNAMED_FIRST_COLUMN = "_c0"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header row.

    Without a schema, types are inferred in an extra pass, or all columns are read as strings if
    `infer_types` is False. `multiline` allows line breaks inside quoted values, but makes the
    files non-splittable.
    """
    reader = spark.read.options(**{**_CSV_OPTIONS, **options})
    return reader.csv(path, schema, inferSchema=infer_types, multiLine=multiline)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup table with all columns as strings. Only unquoted empty fields are null."""
    # By default a quoted empty string is also null, so set a null marker that no value matches.
    return read_csv(spark, path, infer_types=False, multiline=True, nullValue="\0null")


def read_flight_csv(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read flight CSVs as strings, accepting either the public headers or the internal names.

    Mismatched headers across files fail the job instead of silently misaligning columns.
    """
    flights = read_csv(
        spark, path, infer_types=False, multiline=multiline, enforceSchema="false"
    )
    return flights.withColumnsRenamed(FLIGHT_HEADERS)


def read_export_csv(
    spark: SparkSession, path: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read exported posts as strings, treating ``NA`` as null and normalizing column names.

    An unnamed first column is a row index and is dropped.
    """
    posts = read_csv(
        spark,
        path,
        infer_types=False,
        multiline=True,
        encoding=encoding,
        nullValue=MISSING_MARKER,
    ).drop(_UNNAMED_FIRST_COLUMN)
    return posts.toDF(*normalize_column_names(posts.columns))


def write_csv(
    df: DataFrame,
    path: str,
    *,
    encoding: str = "UTF-8",
    null_marker: str = MISSING_MARKER,
) -> None:
    """Write CSV files with a header row to a new directory. Strings are written verbatim."""
    df.write.options(**_CSV_OPTIONS).csv(path, encoding=encoding, nullValue=null_marker)


def normalize_column_names(headers: Sequence[str]) -> list[str]:
    """Convert headers to snake case, e.g. ``Language (ISO 639-1)`` to ``language_iso_639_1``.

    Raises an error if two headers normalize to the same name.
    """
    names = [
        re.sub(r"\W+", "_", header).strip("_").lower() or f"column_{position}"
        for position, header in enumerate(headers, start=1)
    ]
    require_distinct_names(names)
    return names
