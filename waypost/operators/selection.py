"""Row filters, column projections, type casts and reshaping operators."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, lower
from pyspark.sql.types import StructType

from waypost.functions.columns import quoted, require_distinct_names
from waypost.functions.geo import BoundingBox
from waypost.functions.parsing import MISSING_MARKER, parse_as
from waypost.functions.temporal import DateLike, is_in_date_range
from waypost.sources.languages import ALL_LANGUAGES, LANGUAGE_CODES, get_language_code


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in `keep` (all by default), excluding those in `drop`."""
    return (df if keep is None else df.select(*keep)).drop(*drop)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Missing columns are ignored."""
    names = [mapping.get(name, name) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given SQL types. Unparseable values become null."""
    return df.withColumns(
        {name: parse_as(name, data_type) for name, data_type in types.items()}
    )


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each of the given columns with a constant."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in values.items()}
    )


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of `cols` is null or NaN."""
    return df.dropna(subset=list(cols))


def drop_sentinel(
    df: DataFrame, cols: Sequence[str], sentinel: str = MISSING_MARKER
) -> DataFrame:
    """Drop rows where any of `cols` is null or exactly equals `sentinel`."""
    return df.filter(
        reduce(and_, (F.col(name).cast("string") != sentinel for name in cols))
    )


def filter_bbox(
    df: DataFrame, lon_col: str, lat_col: str, bbox: BoundingBox
) -> DataFrame:
    """Keep points strictly inside the bounding box."""
    return df.filter(bbox.strictly_contains(lon_col, lat_col))


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows whose columns equal the given values. Filters set to None are ignored."""
    for name, value in values.items():
        if value is not None:
            df = df.filter(F.col(name) == lit(value))
    return df


def filter_date_range(
    df: DataFrame, col: str, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Keep rows within an inclusive date range. A bound of None leaves that side unbounded."""
    return df.filter(is_in_date_range(col, start, end))


def filter_keyword(
    df: DataFrame, col: str, pattern: str, regex: bool = True
) -> DataFrame:
    """Keep rows whose text contains a match. Matching is case-insensitive but accent-sensitive.

    The pattern is a Java regular expression, or a literal string if `regex` is False. An empty
    pattern keeps every row.
    """
    if not pattern:
        return df
    if not regex:
        return df.filter(lower(col).contains(pattern.lower()))
    # Let the (?i) flag handle ASCII, since lowercasing it would turn an escape like \S into \s.
    normalized = "".join(char if char.isascii() else char.lower() for char in pattern)
    return df.filter(lower(col).rlike(f"(?i){normalized}"))


def filter_not_null(df: DataFrame, field_path: str) -> DataFrame:
    """Keep rows where the given field, which may be nested, is not null."""
    return df.filter(isnotnull(field_path))


def filter_language(
    df: DataFrame, col: str, language: str = ALL_LANGUAGES
) -> DataFrame:
    """Keep rows whose language code matches the given language name; ``All`` keeps every row."""
    return (
        df
        if language == ALL_LANGUAGES
        else df.filter(F.col(col) == get_language_code(language))
    )


def filter_supported_languages(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose language code is supported by the dashboard."""
    return df.filter(F.col(col).isin(*LANGUAGE_CODES.values()))


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Recursively flatten struct fields into top-level columns. Arrays and maps are unchanged.

    Raises an error if the flattened column names collide.
    """
    paths = list(_leaf_paths(df.schema))
    names = [sep.join(path) for path in paths]
    require_distinct_names(names)
    return df.select(*(".".join(map(quoted, path)) for path in paths)).toDF(*names)


def select_measure(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Mapping[str, str],
    selected: str | None = None,
) -> DataFrame:
    """Unpivot the selected measure, or all measures, into `id_cols`, ``measure`` and ``value``.

    `measures` maps each measure label to its source column.
    """
    if selected is not None and selected not in measures:
        raise ValueError(
            f"unknown measure {selected!r}; choose from {', '.join(measures)}"
        )
    labels = measures if selected is None else [selected]
    value_cols = [F.col(measures[label]).alias(label) for label in labels]
    return df.unpivot(list(id_cols), value_cols, "measure", "value")


def append_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _leaf_paths(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)
