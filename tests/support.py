"""Shared test helpers."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from waypost.definitions import expand_includes, load_sql_definition
from waypost.sources.tables import create_literal_table


def query(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB on the tables in ``data_dir``, expanding ``${name}`` definition includes."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.sql(expand_includes(statement))


def run_sql_definition(data_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL definition on the tables in ``data_dir``."""
    return query(data_dir, load_sql_definition(name))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*cols) if cols else df).collect()), key=_nulls_first_key
    )


def evaluate(
    spark: SparkSession, expression: Column, schema: str, inputs: list
) -> list:
    """Evaluate an expression for each input, given as a row tuple or a single column value."""
    data = [item if isinstance(item, tuple) else (item,) for item in inputs]
    return [
        row[0]
        for row in create_literal_table(spark, data, schema)
        .select(expression)
        .collect()
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_table(table: pa.Table) -> pa.Table:
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    table = table.cast(pa.schema(normalized_fields))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _is_close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
