"""Column profiling statistics. The table is scanned once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from waypost.functions.columns import quoted
from waypost.functions.numeric import pearson, weighted_mean
from waypost.functions.parsing import (
    MISSING_MARKER,
    finite_or_null,
    parse_integer,
    parse_number,
)
from waypost.functions.text import is_blank
from waypost.operators.groups import sketch_merge_key
from waypost.operators.tallies import (
    with_cumulative_counts,
    count_where,
    sample_stddev,
    approx_summary_aggregates,
    summary_aggregates,
    count_by_value,
    with_group_mean,
)
from waypost.sources.scratch import materialize

# An HLL sketch with 2^14 registers has a standard error of about 0.8%.
_SKETCH_BITS = 14


def missing_value_aggregates(na_value: str = MISSING_MARKER) -> list[Column]:
    """Return row, null and `na_value` count aggregates over ``value`` and its frequency ``n``."""
    return [
        F.sum("n").alias("n_rows"),
        count_where(isnull("value")).alias("n_null"),
        count_where(F.col("value").cast("string") == na_value).alias("n_na"),
    ]


def missing_counts(
    df: DataFrame, cols: Sequence[str], na_value: str = MISSING_MARKER
) -> DataFrame:
    """Return each column's row, null, `na_value` and blank counts, and maximum string length."""

    def build_summary(name: str) -> Column:
        string_col = F.col(quoted(name)).cast("string")
        return struct(
            count("*").alias("n_rows"),
            (count("*") - count(string_col)).alias("n_null"),
            count_if(string_col == na_value).alias("n_na"),
            count_if(is_blank(string_col)).alias("n_blank"),
            F.max(length(string_col)).alias("max_length"),
        )

    return _explode_summaries(
        df.agg(array(*map(build_summary, cols)).alias("summaries")), cols
    )


def describe_columns(
    df: DataFrame, cols: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each column's numbers.

    `extra` adds aggregates over the distinct values (``value``) and their frequencies (``n``).
    """
    counts_df = materialize(_count_by_value(df, cols))
    with_mean_df = with_group_mean(counts_df, "number", ["position"], few_groups=True)
    summary_df = with_mean_df.groupBy("position").agg(
        *extra,
        count_where(isnotnull("number")).alias("n_numbers"),
        weighted_mean("number", "n").alias("mean_value"),
        sample_stddev("number").alias("deviation"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    return _with_column_names(summary_df, cols)


def quartile_summary(
    df: DataFrame, cols: Sequence[str], exact: bool = True, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the count, min, quartiles, mean and max of each column's numeric values.

    `extra` adds aggregates over the numeric values (``value``) and their frequencies (``n``).
    """
    unpivoted_df = _with_numeric_value(_unpivot_columns(df, cols)).selectExpr(
        "position", "number AS value", "1 AS n"
    )
    values_df = _with_placeholder_rows(unpivoted_df, cols)
    aggregates = approx_summary_aggregates("value")
    if exact:
        counts_df = values_df.groupBy("position", "value").agg(F.sum("n").alias("n"))
        values_df = with_cumulative_counts(counts_df, ["position"])
        aggregates = summary_aggregates()
    return _with_column_names(
        values_df.groupBy("position").agg(*aggregates, *extra), cols
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count the rows per distinct value of each column, including null. Values are cast to string."""
    counts_df = count_by_value(
        _unpivot_columns(df, cols, "string"), "value", ["position"]
    )
    return _with_column_names(
        counts_df.toDF("position", "column_value", "n_rows"), cols
    )


def distinct_counts(
    df: DataFrame, cols: Sequence[str], na_value: str = MISSING_MARKER
) -> DataFrame:
    """Return each column's count and approximate distinct count, excluding nulls and `na_value`.

    Per-group sketch updates are slow, so the columns are aggregated in wide format rather than
    unpivoted. Per-task sketches are merged in two stages so that no single task merges them all.
    """
    string_cols = [expr(f"string({quoted(name)})") for name in cols]
    # Hash the values first because the sketch ignores empty strings.
    hashes = [
        when(string_col != na_value, xxhash64(string_col)) for string_col in string_cols
    ]
    hash_names = [f"hash_{position}" for position in range(len(cols))]
    partial_aggregates = [
        expr(
            f"struct(count({name}) n, hll_sketch_agg({name}, {_SKETCH_BITS}) sketch) AS {name}"
        )
        for name in hash_names
    ]
    merge_sql = ", ".join(
        f"struct(zeroifnull(sum({name}.n)) AS n_present,"
        f" zeroifnull(hll_sketch_estimate(hll_union_agg({name}.sketch))) AS n_distinct)"
        for name in hash_names
    )
    summaries_df = (
        df.select(*hashes, sketch_merge_key(df))
        .toDF(*hash_names, "merger")
        .groupBy("merger")
        .agg(*partial_aggregates)
        .selectExpr(f"array({merge_sql}) AS summaries")
    )
    return _explode_summaries(summaries_df, cols)


def infer_types(
    df: DataFrame, cols: Sequence[str], na_value: str = MISSING_MARKER
) -> DataFrame:
    """Infer the narrowest of ``integer``, ``double`` and ``string`` that fits each string column.

    ``inferred_type`` considers all non-empty values; ``type_without_na`` also excludes `na_value`.
    """
    value = F.col("value")
    type_rank = (
        when(isnull("number"), when(value != "", 2))
        .when(value.rlike("[.eE]") | parse_integer(value, "bigint").isNull(), 1)
        .otherwise(0)
    )

    def to_type_name(max_rank: Column) -> Column:
        return (
            when(max_rank == 0, "integer")
            .when(max_rank == 1, "double")
            .otherwise("string")
        )

    types_df = (
        _count_by_value(df, cols)
        .groupBy("position")
        .agg(
            to_type_name(F.max(type_rank)).alias("inferred_type"),
            to_type_name(F.max(when(value != na_value, type_rank))).alias(
                "type_without_na"
            ),
        )
    )
    return _with_column_names(types_df, cols)


def correlate_with(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation between `target` and each numeric or boolean column.

    Each ``feature`` uses the ``n_pairs`` rows where both it and the target are non-null and finite.
    """
    pairs_df = _unpivot_columns(
        df.withColumn("_target", finite_or_null(target)), cols, "double", ["_target"]
    )
    valid_pairs_df = pairs_df.filter(
        isnotnull("_target") & finite_or_null("value").isNotNull()
    )
    correlations_df = (
        _with_placeholder_rows(valid_pairs_df, cols)
        .groupBy("position")
        .agg(
            count("value").alias("n_pairs"),
            pearson("_target", "value").alias("correlation"),
        )
    )
    return _with_column_names(correlations_df, cols, "feature")


def range_aggregates(col: str, prefix: str) -> list[Column]:
    """Return unweighted aggregates ``<prefix>_min``, ``<prefix>_mean`` and ``<prefix>_max``."""
    return [
        F.min(col).alias(f"{prefix}_min"),
        avg(col).alias(f"{prefix}_mean"),
        F.max(col).alias(f"{prefix}_max"),
    ]


def column_range(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``value_min``, ``value_max`` and, for a numeric column, ``value_mean``."""
    min_agg, mean_agg, max_agg = range_aggregates(col, "value")
    is_numeric = isinstance(df.select(col).schema[0].dataType, NumericType)
    aggregates = [min_agg, mean_agg, max_agg] if is_numeric else [min_agg, max_agg]
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *aggregates)


def count_rows_by_stage(
    df: DataFrame, stages: Mapping[str, Column], first_stage: str = "read"
) -> DataFrame:
    """Count the remaining and dropped rows at each stage of a sequence of filters.

    Stage 1, named `first_stage`, is the unfiltered table. A null condition drops the row.
    """
    n_stages_passed = lit(len(stages))
    for position, condition in reversed(list(enumerate(stages.values()))):
        n_stages_passed = when(condition, n_stages_passed).otherwise(position)
    stage_counts = [
        struct(
            lit(position + 1).alias("stage_no"),
            lit(name).alias("stage"),
            count_where(F.col("value") >= position).alias("n_rows"),
            count_where(F.col("value") == position - 1).alias("n_dropped"),
        )
        for position, name in enumerate([first_stage, *stages])
    ]
    return (
        count_by_value(df, n_stages_passed)
        .agg(array(*stage_counts).alias("funnel"))
        .select(inline("funnel"))
    )


def _unpivot_columns(
    df: DataFrame,
    cols: Sequence[str],
    data_type: str | None = None,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per value. ``position`` identifies the column and is cheap to group by.

    By default ``value`` keeps the columns' type if they all match, and is cast to string otherwise.
    """
    if data_type is None:
        first_type, *other_types = {df.schema[name].dataType for name in cols}
        data_type = "string" if other_types else first_type.simpleString()
    casts_sql = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in cols)
    return df.selectExpr(
        *id_cols, f"posexplode(array({casts_sql})) AS (position, value)"
    )


def _count_by_value(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count each column's values before parsing, so each distinct string is parsed only once."""
    return _with_placeholder_rows(
        _with_numeric_value(
            count_by_value(_unpivot_columns(df, cols), "value", ["position"])
        ),
        cols,
    )


def _with_numeric_value(unpivoted_df: DataFrame) -> DataFrame:
    is_numeric = isinstance(unpivoted_df.schema["value"].dataType, NumericType)
    return unpivoted_df.withColumn(
        "number", finite_or_null("value") if is_numeric else parse_number("value")
    )


def _with_placeholder_rows(unpivoted_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a null row with ``n`` = 0 for each column, so empty columns still appear in summaries."""
    positions_df = unpivoted_df.sparkSession.range(0, len(cols), numPartitions=1)
    placeholders_df = positions_df.selectExpr("int(id) AS position", "0 AS n")
    return unpivoted_df.unionByName(placeholders_df, allowMissingColumns=True)


def _explode_summaries(summaries_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Explode the single ``summaries`` array of structs into one row per profiled column."""
    exploded_df = summaries_df.select(posexplode("summaries").alias("position", "own"))
    return _with_column_names(exploded_df.select("position", "own.*"), cols)


def _with_column_names(
    summary_df: DataFrame, cols: Sequence[str], output: str = "column_name"
) -> DataFrame:
    return summary_df.select(get(lit(list(cols)), "position").alias(output), "*").drop(
        "position"
    )
