"""Tests for language identification on held-out documents and mixtures of known proportions."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import documents, generate_text, read_table_rows
from tests.support import rows
from waypost.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
    select_mixtures,
)
from waypost.llm.reports import language_id
from waypost.sources.tables import create_literal_table, read_table

ALPHABETS = {"left": "aeqwrtsd", "right": "aeuiopkl", "greek": "αβγδεο"}


def written(lang, n_words, seed=99):
    return generate_text(seed, n_words, ALPHABETS[lang])


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (written(lang, 3000, seed), lang) for lang in ALPHABETS for seed in range(3)
    ]
    examples += [(None, "left"), ("", "right"), (written("left", 9000), None)]
    return create_literal_table(spark, examples, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = language_id(spark, sample_dir).collect()
    assert {r.doc_id: r.held_out for r in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([r.lang_pred == labels[r.doc_id] for r in predictions if r.held_out])
        > 0.97
    )
    assert all(0 <= r.score <= 1 for r in predictions)


def test_held_out_labels_are_excluded_from_training(spark, tiny_dir, tmp_path):
    relabelled_lang = expr("if(crc32(string(doc_id)) % 3 = 1, 'other', lang)")
    docs = read_table(spark, tiny_dir, "documents").withColumn("lang", relabelled_lang)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(language_id(spark, str(tmp_path))) == rows(language_id(spark, tiny_dir))


def test_estimates_language_shares_in_mixed_text(spark, model):
    texts = [
        f"{written('left', 700)} {written('right', 300)}",
        written("greek", 60_000),
        f"{written('right', 500)} {written('left', 1)} {written('right', 500)}",
    ]
    predictions = sorted(
        identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    )
    shares = [
        {component.lang: component.share for component in row.languages}
        for row in predictions
    ]
    assert shares[0] == pytest.approx({"left": 0.7, "right": 0.3}, abs=0.02)
    assert shares[1:] == [{"greek": 1}, {"right": 1}]
    assert [row.lang_pred for row in predictions] == ["left", "greek", "right"]


def test_penalty_controls_selection_of_second_language():
    log_probs = np.array([[0.0] * 9 + [-20.0], [-20.0] * 9 + [0.0]])
    mixtures = [
        select_mixtures(log_probs, np.ones(10), np.array([10]), penalty)[:, 0]
        for penalty in (1, 5)
    ]
    assert np.array(mixtures) == pytest.approx(np.array([[0.9, 0.1], [1, 0]]))


def test_returns_one_prediction_per_edge_case_row(spark, model):
    texts = [
        (1, None),
        (2, ""),
        (3, "12 € 😀"),
        (None, written("left", 9)),
        (4, "語"),
        (4, "語"),
    ]
    predictions = rows(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions[:4] == [
        (None, "left", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
    ]
    assert predictions[4:] == [(4, "greek", 0)] * 2


def test_filters_out_unknown_and_excluded_languages(spark, model):
    texts = [
        written("left", 50),
        written("greek", 50),
        generate_text(1, 50, "яюжщы"),
        "1234",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert rows(filter_by_language(docs, model)) == rows(docs.filter("doc_id < 2"))
    assert rows(filter_by_language(docs, model, ["greek"]), "doc_id") == [(1,)]


def test_model_respects_size_limit(spark, labelled):
    small_model = fit_language_model(labelled, model_cells=50_000)
    assert small_model.log_probabilities.size <= 50_000
    result_df = identify_languages(
        documents(spark, [(1, written("right", 80))]), small_model
    )
    assert result_df.first().lang_pred == "right"


def test_handles_missing_labels_and_empty_input(spark, model):
    docs = documents(spark, [(1, "some words")])
    assert rows(identify_languages(docs, fit_language_model(docs))) == [
        (1, "und", 0, [])
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
