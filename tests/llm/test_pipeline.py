"""Tests that the output of each corpus pipeline stage is reflected in the packed sequences."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from waypost.llm.reports import default_tokenizer_path
from waypost.llm.tokens import TOKEN_ID_DTYPE
from waypost.sources.tables import create_literal_table

LETTERS = "aeinrst"
BENCHMARK_ITEM = generate_text(0, 30, LETTERS)


def write_input_tables(spark, data_dir, texts):
    docs = documents(spark, texts).withColumn(
        "lang", when(col("doc_id") < 50, "made-up")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = create_literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_removes_bad_content_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 900, LETTERS) for n in range(1, 12)}
    unique_text = generate_text(60, 80, LETTERS)
    repeated_passage = clean_texts[3][1000:1500]
    bad_texts = {
        50: clean_texts[1],
        51: f"{clean_texts[2]} rest",
        52: f"{unique_text}!{repeated_passage}",
        53: f"{generate_text(61, 80, LETTERS)} {BENCHMARK_ITEM}",
        54: generate_text(62, 80, "яюжщы"),
        55: "12 34",
        56: None,
    }
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [*(clean_texts | bad_texts).items()])
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    actual = {
        n: np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for n, ids in rows(packed_df, "doc_id", "ids")
    }
    expected_texts = clean_texts | {52: f"{unique_text}!"}
    assert actual == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", {1}),
        ("simhash_near_dedup", {-5, -4, -3, 1}),
        ("suffix_array_dedup", {-5, -4, -3, 1}),
        ("benchmark_decontamination", {-5, -4, -3, -2, -1, 1}),
        ("best_fit_packing", {-5, -4, -3, -2, -1, 1}),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    docs = documents(spark, [(1, generate_text(1, 30_000, "αβγδ")), *EDGE_CASE_ROWS])
    docs = docs.withColumn("lang", when(col("doc_id") == 1, "made-up"))
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_input_tables(spark, tmp_path, [])
    )
    assert {doc_id for (doc_id,) in rows(result, "doc_id")} == kept
    assert result.dtypes == docs.dtypes or name == "best_fit_packing"


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
