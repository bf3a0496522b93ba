"""Tests for word lists, n-grams, stemming and sentiment scoring."""

import pytest

from tests.support import run_sql_definition, get_physical_plan, rows
from waypost.operators import terms
from waypost.operators.sentiment import sentiment_scores
from waypost.operators.stemming import stem_words
from waypost.operators.word_lists import INLINE_LIMIT, remove_stopwords, filter_tokens
from waypost.plans.vocabulary import rule_stem_word_cloud, vocabulary_stemming
from waypost.sources.tables import create_literal_table, read_table

# Expected word:stem pairs covering each step of the published Porter2 algorithm.
STEMS = """
    by:by skies:sky news:news dying:die youth:youth saying:say caresses:caress ties:tie cries:cri
    gas:gas this:this gaps:gap kiwis:kiwi census:census innings:inning agreed:agre feed:feed
    hopping:hop hoping:hope luxuriated:luxuri sing:sing bled:bled falling:fall cry:cri say:say
    generously:generous communication:communic conditional:condit rational:ration
    relational:relat hopefulness:hope sensibility:sensibl analogy:analog quickly:quick
    happily:happili formative:format electrical:electr adjustment:adjust adoption:adopt
    opinion:opinion agreement:agreement controlling:control consolation:consol constable:constabl
    conspiracy:conspiraci knackeries:knackeri knightly:knight knives:knive rate:rate cease:ceas
"""


def create_texts_df(spark, *texts):
    return create_literal_table(spark, [(text,) for text in texts], "text string")


@pytest.mark.parametrize("listed", [True, False])
@pytest.mark.parametrize("inline_limit", [100, 1])
def test_inlined_and_joined_word_lists_select_same_tokens(spark, listed, inline_limit):
    entries = [("en", "a"), ("en", "a"), ("en", "${x}\\'😀"), ("es", "b")]
    tokens = ["b", "a", "${x}\\'😀", "a", "c"]
    posts = [(lang, tokens) for lang in ("en", "en", "es", None)] + [
        ("en", []),
        ("en", None),
    ]
    filtered_df = filter_tokens(
        create_literal_table(spark, posts, "code string, tokens array<string>"),
        "tokens",
        {"chosen": create_literal_table(spark, entries, "lang string, word string")},
        listed=listed,
        lang_col="code",
        inline_limit=inline_limit,
    )
    assert ("Join" in get_physical_plan(filtered_df)) == (inline_limit == 1)
    actual = filtered_df.collect()
    assert len(actual) == len(posts)
    for lang, input_tokens, output_tokens in actual:
        assert output_tokens == (
            input_tokens
            and [t for t in input_tokens if ((lang, t) in entries) == listed]
        )


def test_remove_stopwords_defaults_to_spark_stop_words(spark):
    cleaned_df = remove_stopwords(
        create_texts_df(spark, "the theory, and tco"), "text", "en", extra=["tco"]
    )
    assert rows(cleaned_df) == [(" theory,  ",)]


def test_ngrams_do_not_cross_document_boundaries(spark):
    texts = create_texts_df(spark, "a a\na a b", "b c", None, "")
    assert rows(terms.ngram_frequencies(texts, "text", 3)) == [
        ("a a a", 2),
        ("a a b", 1),
    ]


def test_posts_without_hashtags_can_be_dropped(spark):
    hashtags_df = terms.extract_hashtags(
        create_texts_df(spark, "#a #a", "#", None), "text", drop_empty=True
    )
    assert rows(hashtags_df, "hashtags") == [(["#a", "#a"],)]


def test_sentiment_avoids_shuffle_with_duplicate_lexicon_entries(spark):
    entries = [
        ("good", "positive"),
        ("good", "positive"),
        ("bad", "negative"),
        ("day", "joy"),
    ]
    lexicon = create_literal_table(
        spark, entries * INLINE_LIMIT, "word string, category string"
    )
    scores = sentiment_scores(
        create_texts_df(spark, "Good good bad day", "no"), "text", lexicon
    )
    assert rows(scores.drop("text")) == [(0, None, None, None), (4, 0.5, 0.25, 0.25)]
    assert "Exchange" not in get_physical_plan(scores)


def test_sentiment_uses_single_join_for_large_lexicon(spark):
    entries = [
        (f"word{n}", "positive" if n % 3 else "negative")
        for n in range(4 * INLINE_LIMIT)
    ]
    entries.append(("word1", "negative"))
    lexicon = create_literal_table(spark, entries, "word string, category string")
    scores = sentiment_scores(
        create_texts_df(spark, "word1 word2 word2 day", None), "text", lexicon
    )
    assert rows(scores.drop("text")) == [(0, None, None, None), (4, 0.75, 0.25, 0.5)]
    assert get_physical_plan(scores).count("Generate posexplode") == 1


def test_stem_words_matches_porter2(spark):
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert dict(rows(stem_words(create_texts_df(spark, *expected), "text"))) == expected


def test_stem_words_applies_language_specific_rules(spark):
    expected = {
        ("es", "cantando"): "cant",
        ("es", "niñas"): "niñ",
        ("es", "ando"): "and",
        ("pt", "canções"): "canç",
        ("fr", "parlaient"): "parl",
        ("it", "tre"): "tre",
        ("en", "hoping"): "hope",
        (None, "hoping"): "hope",
    }
    stemmed_df = stem_words(
        create_literal_table(spark, expected, "lang string, word string"),
        "word",
        "lang",
    )
    assert {(lang, word): stem for lang, word, stem in stemmed_df.collect()} == expected


def test_rule_based_stems_mostly_match_dictionary(spark, sample_dir):
    dictionary = read_table(spark, sample_dir, "stems").withColumnRenamed(
        "stem", "listed"
    )
    joined = vocabulary_stemming(spark, sample_dir).join(dictionary, "term").toPandas()
    assert (joined.stem == joined.listed).mean() > 0.85


def test_stemmed_vocabulary_is_complete_and_usable_as_dictionary(spark, awkward_dir):
    dictionary = vocabulary_stemming(spark, awkward_dir)
    counts = run_sql_definition(awkward_dir, "cleaned_word_counts")
    assert rows(dictionary, "term", "n_uses") == sorted(counts.fetchall())
    for lang, rules in rows(dictionary, "lang", "rules"):
        assert rules == (
            f"light-{lang}" if lang in ("es", "pt", "fr", "it") else "porter2"
        )

    posts = read_table(spark, awkward_dir, "post_docs")
    stems = dict(rows(terms.stem_frequencies(posts, "post_text", dictionary)))
    assert {"joy", "mix"} <= stems.keys()
    assert "joyful" not in stems

    del stems["the"], stems["and"], stems["red"]
    assert dict(rows(rule_stem_word_cloud(spark, awkward_dir, at_least=1))) == stems
    assert [stem for stem, _ in rows(rule_stem_word_cloud(spark, awkward_dir))] == [
        "good"
    ]
