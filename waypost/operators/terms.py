"""Extract and count tokens, terms, stems and n-grams from a text column.

Counts are partially aggregated before the shuffle, so common words do not become hot keys.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    xxhash64,
)

from waypost.functions.columns import ColumnOrName, as_column, evaluate_once
from waypost.functions.text import (
    MIN_TERM_LENGTH,
    Tokenizer,
    delete_digits_and_punctuation,
    find_hashtags,
    split_terms,
    split_words,
)
from waypost.operators.groups import sketch_merge_key
from waypost.operators.stemming import stem_words
from waypost.operators.word_lists import drop_listed_words

# Tokens left over from URLs after punctuation is removed.
URL_FRAGMENTS = ("https", "tco", "com")

# Maximum combined row count at which the stop word and stem tables are broadcast.
BROADCAST_ENTRIES = 500_000

# Minimum support threshold for hot key detection, which bounds the sketch size.
_MIN_HOT_KEY_SHARE = 0.0001

# A frequent-items sketch tracking m items has a count error of at most 3.5 / m of the total.
_SKETCH_ERROR_FACTOR = 3.5


def extract_hashtags(
    df: DataFrame, text: str, drop_empty: bool = False, output: str = "hashtags"
) -> DataFrame:
    """Add an array column of each row's hashtags, optionally dropping rows that have none."""
    tagged_df = df.withColumn(output, find_hashtags(text))
    return tagged_df.filter(size(output) > 0) if drop_empty else tagged_df


def tokenize_with(
    df: DataFrame, id_col: str, text: ColumnOrName, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per ``token``, with its 1-based position in the input row as ``token_no``.

    `tokenizer` is any function that maps a text column to an array column.
    """
    tokens_df = df.select(
        id_col, posexplode(tokenizer(as_column(text))).alias("token_no", "token")
    )
    return tokens_df.withColumn("token_no", F.col("token_no") + 1)


def term_frequencies(
    df: DataFrame,
    text: ColumnOrName,
    min_len: int = MIN_TERM_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences (``n_uses``) of each ``term``. Punctuation is not stripped."""
    return count_occurrences(
        df.select(*by, explode(split_terms(text, min_len)).alias("term"))
    )


def term_document_counts(
    df: DataFrame, id_col: str, text: ColumnOrName, min_len: int = MIN_TERM_LENGTH
) -> DataFrame:
    """Build a sparse term-document matrix. Rows with the same id are treated as one document."""
    return term_frequencies(df, text, min_len, [id_col])


def word_frequencies(
    df: DataFrame, text: ColumnOrName, min_len: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Count each ``term`` after lowercasing the text and removing digits and punctuation."""
    words = split_words(delete_digits_and_punctuation(lower(text)), min_len)
    return count_occurrences(df.select(*by, explode(words).alias("term")))


def clean_term_counts(
    df: DataFrame,
    id_col: str,
    text: ColumnOrName,
    stopwords: DataFrame,
    stems: DataFrame,
    stemmed: bool | None = None,
) -> DataFrame:
    """Build a sparse term-document matrix with stop words, digits and punctuation removed.

    Returns both stemmed and unstemmed counts, flagged by ``is_stemmed``, unless `stemmed` selects
    one variant. Words missing from `stems` are left unchanged, and terms shorter than
    `MIN_TERM_LENGTH` are dropped.

    A document is much smaller than its exploded terms, so documents are repartitioned by id and
    their terms are counted within each partition. If the lookup tables are too large to broadcast,
    the terms are shuffled instead.
    """

    def explode_words(docs_df: DataFrame) -> DataFrame:
        return docs_df.select(id_col, explode(split_words("_text")).alias("term"))

    cleaned_df = df.select(
        id_col, delete_digits_and_punctuation(lower(text)).alias("_text")
    )
    stems = stems.select("term", "stem").filter(lit(stemmed is not False))
    if stopwords.count() + stems.count() > BROADCAST_ENTRIES:
        words_df = drop_listed_words(explode_words(cleaned_df), "term", stopwords).join(
            stems, "term", "left"
        )
        return _count_terms_and_stems(words_df, id_col, stemmed)

    # Combine stop words and stems into one lookup table so each word needs only one join.
    flagged_stopwords_df = stopwords.select(
        F.col("word").alias("term"), lit(True).alias("_is_stop_word")
    )
    filtered_stems_df = drop_listed_words(stems, "term", broadcast(stopwords))
    lookup_df = filtered_stems_df.unionByName(
        flagged_stopwords_df, allowMissingColumns=True
    )
    word_dfs = (
        explode_words(docs_df)
        .join(broadcast(lookup_df), "term", "left")
        .filter(isnull("_is_stop_word"))
        for docs_df in _split_by_key_skew(cleaned_df, id_col)
    )
    return reduce(
        DataFrame.union,
        (_count_terms_and_stems(words_df, id_col, stemmed) for words_df in word_dfs),
    )


def stemmed_vocabulary(
    df: DataFrame, text: ColumnOrName, lang_col: str | None = None
) -> DataFrame:
    """Return `word_frequencies` with a rule-based ``stem`` for each ``term``.

    Terms are stemmed as English by default. If `lang_col` is given, each term is stemmed using the
    language in which it occurs most often.
    """
    if lang_col is None:
        return stem_words(word_frequencies(df, text), "term")
    dominant_language = max_by(lang_col, struct("n_uses", lang_col))
    vocabulary_df = (
        word_frequencies(df, text, by=[lang_col])
        .groupBy("term")
        .agg(dominant_language.alias(lang_col), F.sum("n_uses").alias("n_uses"))
    )
    return stem_words(vocabulary_df, "term", lang_col)


def stem_frequencies(
    df: DataFrame,
    text: ColumnOrName,
    stems: DataFrame | None = None,
    stopwords: DataFrame | None = None,
    min_len: int = MIN_TERM_LENGTH,
    lang_col: str | None = None,
) -> DataFrame:
    """Count cleaned words by ``stem``, excluding `stopwords` and stems shorter than `min_len`.

    `stems` maps each ``term`` to its ``stem``; unmatched words are left unchanged. If it is
    omitted, stems come from `stemmed_vocabulary`. In both cases, words are counted before stemming.
    """
    if stems is None:
        stemmed_df = stemmed_vocabulary(df, text, lang_col)
    else:
        stemmed_df = word_frequencies(df, text).join(
            stems.select("term", "stem"), "term", "left"
        )
    if stopwords is not None:
        stemmed_df = drop_listed_words(stemmed_df, "term", stopwords)
    return (
        stemmed_df.groupBy(coalesce("stem", "term").alias("stem"))
        .agg(F.sum("n_uses").alias("n_uses"))
        .filter(length("stem") >= min_len)
    )


def hashtag_terms(
    df: DataFrame,
    hashtags: str,
    lang_col: str,
    stop_words: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per hashtag, normalized to a ``term``: ``#Top_10Hits`` becomes ``tophits``.

    `hashtags` is the array column added by `extract_hashtags`. Stop words in the row's language,
    URL fragments and terms shorter than `MIN_TERM_LENGTH` are dropped.
    """
    # With a plain explode, the optimizer would infer a filter that extracts the hashtags again.
    tags_df = df.select(lang_col, *by, explode_outer(hashtags).alias("term"))
    words_df = tags_df.withColumn(
        "term", evaluate_once(regexp_replace(lower("term"), "[#0-9]", ""))
    )
    return (
        drop_listed_words(words_df, "term", stop_words, lang_col)
        .select(lang_col, *by, replace("term", lit("_")).alias("term"))
        .filter(
            (length("term") >= MIN_TERM_LENGTH) & ~F.col("term").isin(*URL_FRAGMENTS)
        )
    )


def ngrams(
    df: DataFrame, text: ColumnOrName, n: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``ngram``: `n` consecutive words from one input row, joined by spaces."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    ngram_count = greatest(size("_words") - (n - 1), lit(0))
    word_cols = [f"_word_{position}" for position in range(n)]
    shifted_slices = [
        F.slice("_words", start, ngram_count) for start in range(1, n + 1)
    ]
    return (
        df.select(*by, split_words(text).alias("_words"))
        .select(*by, inline(arrays_zip(*shifted_slices)).alias(*word_cols))
        .select(*by, concat_ws(" ", *word_cols).alias("ngram"))
    )


def ngram_frequencies(
    df: DataFrame, text: ColumnOrName, n: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n_uses``) of each ``ngram``, including overlapping ones."""
    return count_occurrences(ngrams(df, text, n, by))


def frequent_items(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Find a column's frequent values in a single pass, without counting every distinct value.

    Given ``n_total`` non-null values, the result includes every value that occurs at least
    `support` * ``n_total`` times, and none that occurs fewer than (`support` - `error`) *
    ``n_total`` times. ``n_estimate`` is within `error` * ``n_total`` / 2 of the true count.

    Each task builds a fixed-size Misra-Gries sketch. The sketches are merged in two stages, so no
    single task has to merge them all.
    """
    if not 0 < error < support <= 1:
        raise ValueError(f"need 0 < error < support <= 1, not {error} and {support}")
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / (error / 2))
    top_k = math.ceil(1 / (support - error))
    return (
        df.select(F.col(col).alias("item"), sketch_merge_key(df).alias("merger"))
        .filter(isnotnull("item"))
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(n) n_total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_total")
        .filter(F.col("count") >= F.col("n_total") * (support - error / 2))
        .toDF(col, "n_estimate", "n_total")
    )


def count_occurrences(df: DataFrame) -> DataFrame:
    """Count the occurrences (``n_uses``) of each distinct row."""
    return df.groupBy(*df.columns).agg(count("*").alias("n_uses"))


def _count_terms_and_stems(
    words: DataFrame, id_col: str, stemmed: bool | None
) -> DataFrame:
    """Count each document's words by ``term``, by ``stem``, or both."""
    forms = {False: F.col("term"), True: coalesce("stem", "term")}
    selected_forms = [
        struct(lit(is_stemmed).alias("is_stemmed"), form.alias("term"))
        for is_stemmed, form in forms.items()
        if stemmed in (None, is_stemmed)
    ]
    terms_df = words.select(id_col, inline(array(*selected_forms))).select(
        "is_stemmed", id_col, "term"
    )
    return count_occurrences(terms_df.filter(length("term") >= MIN_TERM_LENGTH))


def _split_by_key_skew(docs_df: DataFrame, id_col: str) -> list[DataFrame]:
    """Split rows into non-skewed ids, repartitioned by id, and hot keys, if there are any.

    A hot key is an id with roughly one partition's worth of rows or more. Its rows are not
    repartitioned.
    """
    # Each task holds both partial and final aggregates, so use twice the usual partition count.
    num_partitions = 2 * int(
        docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    support = max(1 / num_partitions, _MIN_HOT_KEY_SHARE)
    # Hash the id to get a key that is never null.
    key = xxhash64(id_col)
    hot_keys_df = frequent_items(
        docs_df.select(key.alias("key")), "key", support, support / 2
    )
    hot_keys = [row.key for row in hot_keys_df.collect()]
    non_skewed_df = docs_df.filter(~key.isin(hot_keys)).repartition(
        num_partitions, id_col
    )
    return (
        [non_skewed_df, docs_df.filter(key.isin(hot_keys))]
        if hot_keys
        else [non_skewed_df]
    )
