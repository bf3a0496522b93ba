"""Parquet tables stored in a data directory as ``<name>.parquet`` files or directories."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypost.functions.temporal import DateLike, is_in_date_range
from waypost.sources.filesystem import count_row_groups, is_file
from waypost.sources.schemas import TABLE_SCHEMAS

# Streams process a backlog in micro-batches of this size, to limit reprocessing after a failure.
BATCH_BYTES = 8 << 30

_TASKS_PER_ROW_GROUP = 8


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the named table from a data directory, using its `TABLE_SCHEMAS` entry if it has one.

    Set `spread` before expensive per-row work. A table with too few row groups to use the available
    cores is then repartitioned; a large table is still read without a shuffle.
    """
    path = get_table_path(data_dir, name)
    df = _get_reader(spark, name).parquet(path)
    return _repartition_for_parallelism(df, path) if spread else df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of local rows.

    Passing the rows as an Arrow table gives the planner their size and avoids Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream.

    Each micro-batch reads whole files up to `bytes_per_batch`, and always at least one file.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    if not is_file(spark, path):
        return reader.parquet(path)
    # The file source only accepts a directory or a glob, so use a glob matching just this file.
    parent, separator, name = path.rpartition("/")
    return _repartition_for_parallelism(
        reader.parquet(f"{parent}{separator}{{{name}}}"), path
    )


def read_series(
    spark: SparkSession,
    path: str,
    symbol: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Read a symbol's quotes in an inclusive date range. Filters are pushed down to the scan."""
    quotes = _get_reader(spark, "prices").parquet(path)
    return quotes.where(
        (col("symbol") == symbol) & is_in_date_range("trade_date", start, end)
    )


def _get_reader(spark: SparkSession, name: str) -> DataFrameReader:
    return (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )


def _repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    num_row_groups = count_row_groups(df.sparkSession, path)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if not num_row_groups or num_row_groups * 2 >= num_cores:
        return df
    return df.repartition(min(num_cores, num_row_groups * _TASKS_PER_ROW_GROUP))
