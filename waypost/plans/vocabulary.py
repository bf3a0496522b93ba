"""Text analysis of posts: cleaning, tokenization, term frequencies, stemming and bigrams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from waypost.functions import text
from waypost.operators import terms
from waypost.operators.ranking import filter_min_frequency, rank_by_frequency, top_k
from waypost.operators.selection import filter_equals, filter_not_null, rename_columns
from waypost.operators.stemming import get_stemmer_name
from waypost.operators.word_lists import drop_listed_words, remove_stopwords
from waypost.sources.tables import read_table

# Corpus-wide reports use the stop words of the most common language.
MAIN_LANGUAGE = "es"
MIN_WORD_CLOUD_COUNT = 75
TOP_BIGRAMS = 75
URL_PATTERN = f"https?://{text.NON_SPACE}*"

tokenize_post_text = text.regex_tokenizer(f"[#@]?{text.WORD_CHARACTER}+")


def with_clean_text(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``clean_text``: the lowercased post text with normalized whitespace.

    Digits, punctuation, URL fragments and stop words in the post's language are removed.
    """
    pre_steps = [text.separators_to_spaces, lower, text.delete_digits]
    post_steps = [
        text.delete_punctuation,
        text.delete_words_step(terms.URL_FRAGMENTS),
        text.collapse_white_space,
    ]
    normalized_df = posts.withColumn(
        "clean_text", text.clean_text("post_text", pre_steps)
    )
    filtered_df = remove_stopwords(
        normalized_df, "clean_text", lang_col="lang", stop_words=stop_words
    )
    return filtered_df.withColumn(
        "clean_text", text.clean_text("clean_text", post_steps)
    )


def extract_content_words(
    posts: DataFrame, stop_words: DataFrame, language: str
) -> DataFrame:
    """Return each post's lowercased text as ``words``, without stop words, digits or punctuation."""
    lowercased_df = posts.select(lower("post_text").alias("words"))
    filtered_df = remove_stopwords(
        lowercased_df, "words", language, stop_words=stop_words
    )
    return filtered_df.withColumn(
        "words", text.delete_digits_and_punctuation(col("words"))
    )


def count_frequent_stems(
    posts: DataFrame,
    stems: DataFrame,
    stop_words: DataFrame,
    at_least: int = MIN_WORD_CLOUD_COUNT,
    language: str = MAIN_LANGUAGE,
) -> DataFrame:
    """Count the stems of the cleaned words, keeping those with ``at_least`` or more occurrences."""
    language_stop_words = filter_equals(stop_words, lang=language)
    counts = terms.stem_frequencies(posts, "post_text", stems, language_stop_words)
    return filter_min_frequency(counts, "n_uses", at_least)


def rank_bigrams(
    posts: DataFrame,
    stop_words: DataFrame,
    k: int = TOP_BIGRAMS,
    language: str = MAIN_LANGUAGE,
) -> DataFrame:
    """Rank the top ``k`` bigrams in the output of `extract_content_words`."""
    counts = terms.ngram_frequencies(
        extract_content_words(posts, stop_words, language), "words"
    )
    return top_k(counts, "ngram", "n_uses", k).toDF("bigram", "n_uses", "bigram_rank")


def post_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dashboard's text cleaning steps to each exported post."""
    export_df = read_table(spark, data_dir, "post_export", spread=True)
    cleaned_df = with_clean_text(export_df, read_table(spark, data_dir, "stop_words"))
    return cleaned_df.select("post_id", "lang", "clean_text")


def post_custom_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = URL_PATTERN,
    replacement: str = " ",
    tokenizer: text.Tokenizer = tokenize_post_text,
) -> DataFrame:
    """Tokenize each post using a custom regex replacement and tokenizer.

    By default, URLs are removed and hashtags and mentions are kept as single tokens.
    """
    cleaned_text = text.clean_text("post_text", [text.regex_step(pattern, replacement)])
    return terms.tokenize_with(
        _read_post_docs(spark, data_dir), "post_id", cleaned_text, tokenizer
    )


def term_document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each post document."""
    return terms.term_document_counts(
        _read_post_docs(spark, data_dir), "post_id", "post_text"
    )


def clean_term_document_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    stemmed: bool | None = None,
    language: str = MAIN_LANGUAGE,
) -> DataFrame:
    """Count the cleaned words, stems or both (the default) in each post document."""
    return terms.clean_term_counts(
        _read_post_docs(spark, data_dir),
        "post_id",
        "post_text",
        filter_equals(read_table(spark, data_dir, "stop_words"), lang=language),
        read_table(spark, data_dir, "stems"),
        stemmed,
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all terms across the post documents."""
    counts = terms.term_frequencies(_read_post_docs(spark, data_dir), "post_text")
    return rank_by_frequency(counts, "term", "n_uses", rank="term_rank")


def top_terms_by_language(
    spark: SparkSession, data_dir: str, *, k: int = 25
) -> DataFrame:
    """Return the top ``k`` cleaned words per language, excluding that language's stop words."""
    posts = filter_not_null(_read_post_docs(spark, data_dir), "lang")
    counts = terms.word_frequencies(posts, "post_text", text.MIN_TERM_LENGTH, ["lang"])
    filtered_counts = drop_listed_words(
        counts, "term", read_table(spark, data_dir, "stop_words"), "lang"
    )
    return top_k(filtered_counts, "term", "n_uses", k, ["lang"], "term_rank")


def stem_word_cloud(
    spark: SparkSession,
    data_dir: str,
    *,
    at_least: int = MIN_WORD_CLOUD_COUNT,
    language: str = MAIN_LANGUAGE,
) -> DataFrame:
    """Return frequent stems for a word cloud, using dictionary-based stemming."""
    stems, stop_words = (
        read_table(spark, data_dir, name) for name in ("stems", "stop_words")
    )
    return count_frequent_stems(
        _read_post_docs(spark, data_dir), stems, stop_words, at_least, language
    )


def rule_stem_word_cloud(
    spark: SparkSession,
    data_dir: str,
    *,
    at_least: int = MIN_WORD_CLOUD_COUNT,
    language: str = MAIN_LANGUAGE,
) -> DataFrame:
    """Return frequent stems for a word cloud, using rule-based stemming instead of a dictionary."""
    stop_words = filter_equals(read_table(spark, data_dir, "stop_words"), lang=language)
    posts = _read_post_docs(spark, data_dir)
    counts = terms.stem_frequencies(
        posts, "post_text", stopwords=stop_words, lang_col="lang"
    )
    return filter_min_frequency(counts, "n_uses", at_least)


def vocabulary_stemming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct cleaned word to its rule-based stem, for use as a stemming dictionary."""
    vocabulary = terms.stemmed_vocabulary(
        _read_post_docs(spark, data_dir), "post_text", "lang"
    )
    return vocabulary.select(
        "term", "stem", "lang", get_stemmer_name("lang").alias("rules"), "n_uses"
    )


def top_bigrams(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_BIGRAMS,
    language: str = MAIN_LANGUAGE,
) -> DataFrame:
    """Return the top ``k`` bigrams. Stop words are removed first, so a bigram can span them."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return rank_bigrams(_read_post_docs(spark, data_dir), stop_words, k, language)


def frequent_bigrams_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    support: float = 0.0005,
    error: float = 0.0001,
    language: str = MAIN_LANGUAGE,
) -> DataFrame:
    """Find bigrams whose relative frequency meets ``support``, with counts estimated by a sketch."""
    stop_words = read_table(spark, data_dir, "stop_words")
    bigrams = terms.ngrams(
        extract_content_words(_read_post_docs(spark, data_dir), stop_words, language),
        "words",
    )
    return rename_columns(
        terms.frequent_items(bigrams, "ngram", support, error), {"ngram": "bigram"}
    )


def _read_post_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_docs", spread=True)
