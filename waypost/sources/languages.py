"""Languages supported by the dashboard and their stop word lists."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from waypost.sources.tables import create_literal_table

ALL_LANGUAGES = "All"

# Dashboard language names mapped to their ISO 639-1 codes, in menu order.
LANGUAGE_CODES = {
    "Spanish": "es",
    "English": "en",
    "Portuguese": "pt",
    "Danish": "da",
    "French": "fr",
    "Italian": "it",
    "German": "de",
    "Turkish": "tr",
    "Dutch": "nl",
    "Hungarian": "hu",
    "Finnish": "fi",
    "Russian": "ru",
    "Swedish": "sv",
}


def get_language_code(name: str) -> str:
    """Return the ISO 639-1 code for a dashboard language name."""
    if name not in LANGUAGE_CODES:
        raise ValueError(
            f"unknown language {name!r}; choose from {', '.join(LANGUAGE_CODES)}"
        )
    return LANGUAGE_CODES[name]


def build_language_table(spark: SparkSession, with_all: bool = False) -> DataFrame:
    """Return a ``language_name`` to ``lang`` lookup; `with_all` adds ``All`` with a null code."""
    rows = [*LANGUAGE_CODES.items(), *([(ALL_LANGUAGES, None)] if with_all else [])]
    return create_literal_table(spark, rows, "language_name string, lang string")


def load_default_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default stop words for the dashboard languages as (``lang``, ``word``)."""
    rows = [
        (code, word)
        for name, code in LANGUAGE_CODES.items()
        for word in StopWordsRemover.loadDefaultStopWords(name.lower())
    ]
    return create_literal_table(spark, rows, "lang string, word string")
