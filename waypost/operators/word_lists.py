"""Filter token arrays against word lists, such as stop words or a lexicon."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    collect_list,
    collect_set,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from waypost.functions.columns import quoted
from waypost.functions.text import NON_WORD_CHARACTER, WORD_CHARACTER, delete_words_step
from waypost.operators.groups import join_groups
from waypost.operators.selection import filter_equals
from waypost.sources.languages import load_default_stop_words

# Maximum number of distinct entries to inline in the query plan as hash sets. Above it, use a join.
INLINE_LIMIT = 20_000


def filter_tokens(
    df: DataFrame,
    tokens_col: str,
    word_lists: Mapping[str, DataFrame],
    *,
    listed: bool = True,
    lang_col: str | None = None,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Filter a token array against each word list, adding one column named after each list.

    Keeps the tokens that are in the list or, if `listed` is false, those that are not. Order and
    duplicates are preserved. Each list has a ``word`` column and, if `lang_col` is given, a
    ``lang`` column: each row is then matched against the words of its own language.

    Small lists are inlined and need no shuffle. For larger ones, each distinct token array is
    exploded, joined to all lists at once, and reassembled. Spark does not support that plan on
    streaming DataFrames, so apply this function to each micro-batch instead.
    """
    lang_expr = F.col("lang") if lang_col else lit("")
    tagged_lists = [
        words_df.select(lit(name), lang_expr, "word")
        for name, words_df in word_lists.items()
    ]
    entries = (
        reduce(DataFrame.union, tagged_lists).toDF("_list", "_lang", "_token").dropna()
    )
    rows = df.withColumn("_lang", F.col(lang_col) if lang_col else lit(""))
    sample = entries.limit(inline_limit + 1).toArrow()
    if sample.num_rows > inline_limit:
        sample = entries.distinct().limit(inline_limit + 1).toArrow()
    if sample.num_rows > inline_limit:
        return _filter_tokens_by_join(
            rows, tokens_col, entries, list(word_lists), listed
        ).drop("_lang")

    words_by_list: dict[str, dict[str, set[str]]] = {name: {} for name in word_lists}
    for entry in sample.to_pylist():
        words_by_list[entry["_list"]].setdefault(entry["_lang"], set()).add(
            entry["_token"]
        )
    output_cols = {
        name: _filter_tokens_inline(tokens_col, words_by_list[name], listed)
        for name in word_lists
    }
    return rows.withColumns(output_cols).drop("_lang")


def remove_stopwords(
    df: DataFrame,
    text: str,
    language: str | None = None,
    lang_col: str | None = None,
    extra: Sequence[str] = (),
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Remove stop words from a text column, preserving whitespace and punctuation.

    A word is a maximal run of letters, numbers and underscores, and is matched exactly. The list
    is selected by the `language` code or by each row's `lang_col`; `extra` words are always removed.
    `stop_words` has the columns ``lang`` and ``word``, and defaults to Spark's built-in lists.
    """
    if (language is None) == (lang_col is None):
        raise ValueError("give either language or lang_col")
    if stop_words is None:
        stop_words = load_default_stop_words(df.sparkSession)
    whole_words = filter_equals(stop_words, lang=language).filter(
        F.col("word").rlike(rf"\A{WORD_CHARACTER}+\z")
    )
    tokens = regexp_extract_all(
        text, lit(f"{WORD_CHARACTER}+|{NON_WORD_CHARACTER}+"), 0
    )
    tokenized_df = df.withColumn("_pieces", tokens)
    filtered_df = filter_tokens(
        tokenized_df,
        "_pieces",
        {"_pieces": whole_words},
        listed=False,
        lang_col=lang_col,
    )
    joined_text = array_join("_pieces", "")
    cleaned_text = delete_words_step(extra)(joined_text) if extra else joined_text
    return filtered_df.withColumn(text, cleaned_text).drop("_pieces")


def drop_listed_words(
    df: DataFrame, col: str, words_df: DataFrame, lang_col: str | None = None
) -> DataFrame:
    """Drop rows whose token in `col` is in a word list. See `filter_tokens` for the list schema."""
    column_mapping = {"word": col, **({"lang": lang_col} if lang_col else {})}
    entries = words_df.select(
        *(F.col(old).alias(new) for old, new in column_mapping.items())
    )
    return df.join(entries, list(column_mapping.values()), "left_anti").select(
        *df.columns
    )


def _filter_tokens_inline(
    tokens_col: str, words_by_lang: Mapping[str, set[str]], listed: bool
) -> Column:
    # A SQL string needs a single JVM call, whereas `Column.isin` makes several per word.
    array_sql = quoted(tokens_col)
    operator = "IN" if listed else "NOT IN"
    default_sql = f"slice({array_sql}, 1, 0)" if listed else array_sql
    branches = " ".join(
        f"WHEN {_to_sql_literal(lang)} THEN"
        f" filter({array_sql}, token -> token {operator} ({', '.join(map(_to_sql_literal, sorted(words)))}))"
        for lang, words in sorted(words_by_lang.items())
    )
    return expr(
        f"CASE _lang {branches} ELSE {default_sql} END"
        if words_by_lang
        else default_sql
    )


def _to_sql_literal(text: str) -> str:
    return (
        "'"
        + "".join(char if char.isalnum() else rf"\U{ord(char):08x}" for char in text)
        + "'"
    )


def _filter_tokens_by_join(
    rows: DataFrame,
    tokens_col: str,
    entries: DataFrame,
    list_names: Sequence[str],
    listed: bool,
) -> DataFrame:
    def collect_tokens(name: str) -> Column:
        should_keep = coalesce(array_contains("_lists", name), lit(False)) == listed
        return sort_array(
            collect_list(when(should_keep, struct("_position", "_token")))
        )

    # Use a content hash as the join key: unlike a generated row id, it is stable across task retries.
    keyed_df = rows.withColumn(
        "_digest", sha2(to_json(struct("_lang", tokens_col)), 256)
    )
    memberships = entries.groupBy("_lang", "_token").agg(
        collect_set("_list").alias("_lists")
    )
    filtered_tokens = (
        keyed_df.select("_digest", "_lang", tokens_col)
        .distinct()
        .select("_digest", "_lang", posexplode(tokens_col).alias("_position", "_token"))
        .join(memberships, ["_lang", "_token"], "inner" if listed else "left")
        .groupBy("_digest")
        .agg(
            array(*(collect_tokens(name)["_token"] for name in list_names)).alias(
                "_selected"
            )
        )
    )
    empty_array = F.slice(tokens_col, 1, 0)
    output_cols = {
        name: coalesce(get("_selected", i), empty_array)
        for i, name in enumerate(list_names)
    }
    joined_df = join_groups(keyed_df, filtered_tokens, ["_digest"], "left")
    return joined_df.withColumns(output_cols).drop("_digest", "_selected")
