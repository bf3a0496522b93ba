"""Lexicon-based sentiment scoring.

A lexicon is a DataFrame with ``word`` and ``category`` columns, and may contain duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import size, try_divide

from waypost.functions.text import split_terms
from waypost.operators.selection import filter_equals
from waypost.operators.terms import term_frequencies
from waypost.operators.word_lists import filter_tokens

MEASURES = ("sentiment", "positivity", "negativity")


def sentiment_scores(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Add ``n_terms``, ``positivity``, ``negativity`` and ``sentiment`` columns.

    Positivity and negativity are the fractions of a row's terms in the lexicon's ``positive`` and
    ``negative`` categories, and sentiment is their difference. Rows with no terms get null scores.
    """
    word_lists = {
        f"_{name}": filter_equals(lexicon, category=name)
        for name in ("positive", "negative")
    }
    matched_df = filter_tokens(
        df.withColumn("_terms", split_terms(text_col)), "_terms", word_lists
    )
    n_terms, n_positive, n_negative = map(size, ("_terms", "_positive", "_negative"))
    scores = {
        "n_terms": n_terms,
        "positivity": try_divide(n_positive, n_terms),
        "negativity": try_divide(n_negative, n_terms),
        "sentiment": try_divide(n_positive - n_negative, n_terms),
    }
    return matched_df.withColumns(scores).drop("_terms", "_positive", "_negative")


def lexicon_word_counts(
    df: DataFrame, text_col: str, lexicon: DataFrame, category: str
) -> DataFrame:
    """Count the occurrences (``n_uses``) of each ``word`` in the given lexicon category."""
    counts_df = term_frequencies(df, text_col).withColumnRenamed("term", "word")
    return counts_df.join(
        filter_equals(lexicon, category=category), "word", "left_semi"
    )
