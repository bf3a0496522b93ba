"""Column expressions for splitting text into words and word n-grams."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    lit,
    regexp_extract_all,
    translate,
)

from waypost.functions.columns import ColumnOrName


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Return the UTF-8 bytes of a text, treating null as empty."""
    return null_to_empty(text).cast("binary")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_words(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern in order, treating null text as empty."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_ngram_structs(words_col: str, ngram_size: int, count: Column) -> Column:
    """Return the first `count` n-grams of `ngram_size` words as an array of structs.

    N-grams that extend past the last word are padded with nulls.
    """
    return arrays_zip(
        *[F.slice(words_col, offset + 1, count) for offset in range(ngram_size)]
    )


def get_ngram_words(ngram: Column, n_words: int) -> list[Column]:
    """Return the first `n_words` words of an n-gram struct."""
    return [ngram[str(offset)] for offset in range(n_words)]
