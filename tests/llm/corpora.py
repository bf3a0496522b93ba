"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waypost.sources.tables import create_literal_table, get_table_path

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "count",
    "words",
    "data",
    "row",
    "size",
    "shard",
    "edges",
    "start",
    "score",
    "a.b",
]
# Null and blank texts, a null id, a duplicate row, and a duplicate id with different texts.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n"),
    (None, "no id"),
    (-4, "said twice"),
    (-4, "said twice"),
    (-5, "lesser text"),
    (-5, "the greater text"),
]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnoprstuéñ"
) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, adding null metadata and conflicting columns."""
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    df = create_literal_table(spark, rows, "doc_id long, text string")
    return add_conflicting_columns(
        df.withColumns({k: lit(None).cast(v) for k, v in metadata_types.items()})
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`, with the name as its value."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def get_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to its maximum text, ordered by id. Null texts become empty strings."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as tuples, without using Spark."""
    table = pq.read_table(get_table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))
