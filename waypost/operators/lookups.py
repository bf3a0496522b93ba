"""Enrich rows from lookup tables while preserving the row count.

No broadcast hints are used. Spark broadcasts a lookup table whose files are below the session's
broadcast threshold, and otherwise uses a shuffle join with adaptive skew handling.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, floor, lit, try_subtract

from waypost.functions.numeric import weighted_mean
from waypost.functions.parsing import parse_integer
from waypost.operators.groups import join_group_stats


def enrich_by_role(
    df: DataFrame,
    dim: DataFrame,
    roles: Sequence[str],
    dim_key: str,
    cols: Mapping[str, str],
) -> DataFrame:
    """Left-join the role-playing dimension `dim` on each role column. `dim_key` must be unique.

    `cols` maps lookup columns to suffixes: role ``origin`` with ``{"state_code": "state"}`` adds
    ``origin_state``.
    """
    for role in roles:
        role_cols = [
            F.col(name).alias(f"{role}_{suffix}") for name, suffix in cols.items()
        ]
        lookup_df = dim.select(F.col(dim_key).alias("_key"), *role_cols)
        df = df.join(lookup_df, F.col(role) == F.col("_key"), "left").drop("_key")
    return df


def enrich_with_age(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    year_col: str,
    build_year_col: str,
    output: str = "age",
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's age: its year minus the build year from `dim`, or null if either is missing.

    The same join also adds the `extra_cols` of `dim`.
    """
    lookup_df = dim.select(
        F.col(on).alias("_key"),
        parse_integer(build_year_col).alias("_built"),
        *extra_cols,
    )
    return (
        df.join(lookup_df, F.col(on) == F.col("_key"), "left")
        .withColumn(output, try_subtract(parse_integer(year_col), "_built"))
        .drop("_key", "_built")
    )


def impute_floor_mean(
    df: DataFrame, col: str, fallback: int = 10, weight: str | None = None
) -> DataFrame:
    """Fill nulls in `col` with the floor of its mean, or with `fallback` if all values are null.

    For pre-aggregated rows, `weight` is the name of the count column.
    """
    mean = avg(col) if weight is None else weighted_mean(col, weight)
    fill_value = coalesce(floor(mean), lit(fallback)).cast(df.schema[col].dataType)
    joined_df = join_group_stats(df, df.agg(fill_value.alias("_fill")))
    return joined_df.withColumn(col, coalesce(col, "_fill")).drop("_fill")
