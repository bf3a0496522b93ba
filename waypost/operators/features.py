"""Feature preparation: train/test splits, category indexing, one-hot encoding and scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    StandardScaler,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from waypost.functions.columns import ColumnOrName, quoted
from waypost.operators.profiling import value_counts
from waypost.operators.ranking import rank_by_frequency
from waypost.sources.scratch import materialize, materialize_with_metrics

DEFAULT_SEED = 42
TRAIN, TEST = "train", "test"

_HASH_RANGE = 1 << 32
_COPIES_PER_BLOCK = 100_000


@dataclass(frozen=True)
class Categories:
    """A category lookup table, as built by `category_indexes`, and each column's cardinality."""

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def learn(cls, train: DataFrame, cols: Sequence[str]) -> "Categories":
        """Fit the indexes for all columns in one pass. Only the cardinalities are collected."""
        if not cols:
            return cls(train.sparkSession.range(0), {})
        cardinality_aggs = [count_if(F.col("feature") == name) for name in cols]
        counts, sizes = materialize_with_metrics(
            _category_counts(train, cols), *cardinality_aggs
        )
        return cls(_assign_category_indexes(counts, sum(sizes)), dict(zip(cols, sizes)))

    def among(self, cols: Sequence[str]) -> "Categories":
        """Return a copy restricted to the columns in `cols`."""
        return Categories(
            self.table, {name: n for name, n in self.sizes.items() if name in cols}
        )

    def coded(self, name: str) -> str:
        """Return the name of a feature's numeric column after `index` has been applied."""
        return f"{name}_index" if name in self.sizes else name

    def index(self, df: DataFrame, keep_unseen: bool = False) -> DataFrame:
        """Add ``<col>_index``. Null or unseen values drop the row, or get null if `keep_unseen`."""
        for name in self.sizes:
            lookup = self.table.filter(F.col("feature") == name).select(
                "category", "category_index"
            )
            df = df.join(
                lookup.toDF("_category", self.coded(name)),
                F.col(name).cast("string") == F.col("_category"),
                "left" if keep_unseen else "inner",
            ).drop("_category")
        return df

    def encoder(self) -> OneHotEncoderModel:
        """Return a fitted encoder that one-hot encodes each index column as ``<col>_vector``."""
        # The encoder reads the cardinalities from column metadata, so one row is enough to fit it.
        index_cols = [
            lit(0).alias(self.coded(name), metadata=_nominal_metadata(size))
            for name, size in self.sizes.items()
        ]
        dummy_df = self.table.sparkSession.range(1, numPartitions=1).select(*index_cols)
        output_cols = [f"{name}_vector" for name in self.sizes]
        return OneHotEncoder(inputCols=dummy_df.columns, outputCols=output_cols).fit(
            dummy_df
        )


def with_random_draw(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``draw``, a pseudorandom number in [0, 1) that is deterministic for a given seed.

    It is a hash of the row and its index among its duplicates, so identical rows get different
    draws and neither file layout nor row order matters. Duplicates are counted before the shuffle,
    and heavily duplicated rows are re-expanded across several tasks to avoid skew.
    """
    df = df.drop("draw")
    n_copies = F.col("_n_copies")
    block_start = F.col("_first")
    row_counts = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_n_copies"))
    block_starts = explode(sequence(lit(0), n_copies - 1, lit(_COPIES_PER_BLOCK)))
    skewed_df = row_counts.filter(n_copies > _COPIES_PER_BLOCK).withColumn(
        "_first", block_starts
    )
    regular_df = row_counts.filter(n_copies <= _COPIES_PER_BLOCK).withColumn(
        "_first", lit(0)
    )
    copy_indexes = sequence(
        block_start, least(block_start + _COPIES_PER_BLOCK, n_copies) - 1
    )
    return (
        regular_df.unionByName(skewed_df.repartition("_n_copies", "_first"))
        .select(*map(quoted, df.columns), explode(copy_indexes).alias("_copy"))
        .withColumn("draw", uniform(seed, ["*"]))
        .drop("_copy")
    )


def assign_split(
    df: DataFrame,
    train: float = 0.7,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``side``, which is ``train`` for a random fraction of the rows and ``test`` for the rest.

    With `key`, the split is based on a hash of those columns, so rows with the same key stay
    together. Otherwise each row gets its own ``draw``, and the result is materialized with that
    column. In both cases the split is deterministic for a seed, regardless of row order or layout.

    `derived` columns do not affect the split. They are added before materialization.
    """
    if not 0 < train < 1:
        raise ValueError(f"the training share must be between 0 and 1, not {train}")
    df_with_draw = (
        with_random_draw(df, seed)
        if key is None
        else df.withColumn("draw", uniform(seed, key))
    )
    side = when(F.col("draw") < train, TRAIN).otherwise(TEST)
    split_df = df_with_draw.withColumns({**(derived or {}), "side": side})
    return materialize(split_df) if key is None else split_df.drop("draw")


def train_test_split(
    df: DataFrame,
    train: float = 0.7,
    seed: int = DEFAULT_SEED,
    key: Sequence[str] | None = None,
    derived: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, as assigned by `assign_split`."""
    split_df = assign_split(df, train, seed, key, derived)
    is_training = F.col("side") == TRAIN
    return split_df.filter(is_training).drop("side"), split_df.filter(
        ~is_training
    ).drop("side")


def category_indexes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0 by descending frequency, then lexicographically.

    Returns ``feature``, ``category``, ``n_rows`` and ``category_index``. The indexes match MLlib's
    ``StringIndexer`` but stay in a DataFrame, so there is no limit on a column's cardinality.
    """
    return _assign_category_indexes(_category_counts(df, cols))


def index_categories(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_index``, fitted on `train`. Rows with null or unseen values are dropped."""
    return Categories.learn(train, cols).index(df)


def one_hot(train: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index the columns as in `index_categories`, and add the one-hot vector ``<col>_vector``.

    The least frequent category is encoded as all zeros, so K categories give vectors of size K - 1.
    """
    categories = Categories.learn(train, cols)
    return categories.encoder().transform(categories.index(df))


def assemble_features(
    df: DataFrame, cols: Sequence[str], output: str = "features"
) -> DataFrame:
    """Assemble `cols`, in order, into a feature vector. Rows with null or NaN in them are dropped."""
    assembler = VectorAssembler(
        inputCols=list(cols), outputCol=output, handleInvalid="skip"
    )
    return assembler.transform(df)


def scale_features(
    train: DataFrame,
    df: DataFrame,
    col: str = "features",
    output: str = "scaled_features",
) -> DataFrame:
    """Divide each feature by its sample standard deviation in `train`, without centring it.

    A feature that is constant in `train` becomes 0.
    """
    if train.isEmpty():
        return df.limit(0).withColumn(output, F.col(col))
    return StandardScaler(inputCol=col, outputCol=output).fit(train).transform(df)


def uniform(seed: int, cols: Sequence[ColumnOrName]) -> Column:
    """Hash `seed` and `cols` to a uniformly distributed number in [0, 1)."""
    return pmod(xxhash64(lit(seed), *cols), _HASH_RANGE) / _HASH_RANGE


def _nominal_metadata(n_values: int) -> dict:
    """Build nominal attribute metadata. MLlib rejects a size of 1, so it is left to infer that."""
    return (
        {"ml_attr": {"type": "nominal", "num_vals": n_values}} if n_values > 1 else {}
    )


def _category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return value_counts(df, cols).toDF("feature", "category", "n_rows").dropna()


def _assign_category_indexes(
    counts: DataFrame, n_counts: int | None = None
) -> DataFrame:
    ranked = rank_by_frequency(
        counts, "category", "n_rows", ["feature"], n_rows=n_counts
    )
    return ranked.withColumn("category_index", (F.col("rank") - 1).cast("int")).drop(
        "rank"
    )
