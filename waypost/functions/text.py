"""Text cleaning steps and tokenizers, using Unicode classes for letters, punctuation and whitespace."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
)

from waypost.functions.columns import ColumnOrName, as_column

CleaningStep = Callable[[Column], Column]
Tokenizer = Callable[[Column], Column]

WORD_CHARACTER = r"[\p{L}\p{N}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# Shorter tokens do not count as terms.
MIN_TERM_LENGTH = 3


def clean_text(col: ColumnOrName, steps: Iterable[CleaningStep]) -> Column:
    """Apply cleaning steps in order. A step is any function that transforms a string column."""
    text = as_column(col)
    for step in steps:
        text = step(text)
    return text


def regex_step(pattern: str, replacement: str = " ") -> CleaningStep:
    """Build a cleaning step that replaces every match of a Java regular expression."""
    return lambda text: regexp_replace(text, pattern, replacement)


def delete_words_step(words: Iterable[str]) -> CleaningStep:
    """Build a cleaning step that removes whole-word matches of a few literal words.

    For large word lists, ``operators.word_lists.remove_stopwords`` is faster.
    """
    alternation = "|".join(escape_regex(word) for word in words)
    return regex_step(
        rf"(\A|{NON_WORD_CHARACTER})(?:{alternation})(?!{WORD_CHARACTER})", "$1"
    )


separators_to_spaces = regex_step("[/@|]", " ")
delete_digits = regex_step("[0-9]+", "")
delete_punctuation = regex_step(r"[\p{P}\p{S}]+", "")
delete_digits_and_punctuation = regex_step(r"[0-9\p{P}\p{S}]+", "")


def collapse_white_space(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def trim_white_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, f"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)


def normalize_quotes(col: ColumnOrName, replacement: str = '"') -> Column:
    """Replace curly double quotes, or remove them if the replacement is empty."""
    text = as_column(col)
    for quote in "“”":
        text = replace(text, lit(quote), lit(replacement))
    return text


def is_blank(col: ColumnOrName) -> Column:
    """Return whether a string is empty or only whitespace; null for null input."""
    text = as_column(col)
    # Fast path: most strings start with a visible ASCII character, which short-circuits the regex.
    return ~(text.between("!", "~") | text.rlike(NON_SPACE))


def escape_regex(text: str) -> str:
    """Escape a string so that it matches literally in a Java regular expression."""
    return "".join(char if char.isalnum() else rf"\x{{{ord(char):x}}}" for char in text)


def regex_tokenizer(pattern: str) -> Tokenizer:
    """Build a tokenizer that extracts every match of a pattern. Null input yields no tokens."""
    return lambda text: regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def split_words(text: ColumnOrName, min_len: int = 1) -> Column:
    """Split on whitespace, keeping tokens of at least `min_len` characters."""
    return regex_tokenizer(f"{NON_SPACE}{{{max(min_len, 1)},}}")(as_column(text))


def split_terms(text: ColumnOrName, min_len: int = MIN_TERM_LENGTH) -> Column:
    """Split text into terms: lowercase words of at least `min_len` characters."""
    return split_words(lower(text), min_len)


def find_hashtags(text: ColumnOrName) -> Column:
    """Extract hashtags in order, preserving the ``#`` prefix, case and duplicates."""
    return regex_tokenizer(f"#{WORD_CHARACTER}+")(as_column(text))
