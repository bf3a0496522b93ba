"""Tests for tokenization and packing: lossless round trips and bounds on the optimal packing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import rows
from waypost.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
)
from waypost.llm.reports import default_tokenizer_path, sequence_packing
from waypost.llm.tokens import TOKEN_ID_DTYPE, tokenize_into_chunks
from waypost.sources.tables import create_literal_table


def encode_texts(texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }


def compute_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {tuple(sorted((*loads, first)))}
    options |= {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(compute_min_bins(rest, capacity, option) for option in options)


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21, 24])
)
def test_optimum_lies_between_lower_bound_and_best_fit(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= compute_min_bins(lengths, capacity)
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 9, 5), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


def test_report_contains_every_document_chunk(spark, tiny_dir):
    tokens_by_doc = encode_texts(
        get_texts_by_id(read_table_rows(tiny_dir, "documents", "doc_id", "text")),
        default_tokenizer_path(),
    )
    chunks = [
        (
            doc_id,
            start // 4096,
            start,
            np.array(token_ids[start : start + 4096], TOKEN_ID_DTYPE),
        )
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids), 4096)
    ]
    packed_df = sequence_packing(spark, tiny_dir)
    assert rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == [
        (*chunk_key, len(token_ids), zlib.crc32(token_ids))
        for *chunk_key, token_ids in chunks
    ]
    assert (
        count_gapless_sequences(packed_df, 4096)
        <= sum(map(len, tokens_by_doc.values())) // 4096 + 2
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trip_preserves_document_tokens(spark, vocabulary):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [
        (1, "It's  ΟΔΟΣ é ́ x\x1c😀\0 <|endoftext|>a"),
        (2, generate_text(1, 5000)),
    ]
    texts += [(3, " ".join("a" * 63)), (4, " ".join("a" * 64)), *EDGE_CASE_ROWS]
    chunks_df = tokenize_into_chunks(
        documents(spark, texts), tokenizer_path, end_id=1, length=64
    )
    unpacked_chunks = []
    for sequence in assemble_sequences(pack_pieces(chunks_df, 64)).collect():
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        unpacked_chunks += [
            (p.doc_id, p.piece, token_ids[p.offset :][: p.length])
            for p in sequence.pieces
        ]
    tokens_by_doc = defaultdict(list)
    for doc_id, _, token_ids in sorted(unpacked_chunks):
        tokens_by_doc[doc_id] += token_ids
    assert tokens_by_doc == encode_texts(get_texts_by_id(texts), tokenizer_path)


def test_repacking_suboptimal_partitions_reduces_sequence_count(spark):
    lengths = np.random.default_rng(0).integers(15, 70, 640).tolist()
    chunk_rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    chunks_df = add_conflicting_columns(
        create_literal_table(spark, chunk_rows, "doc_id long, piece int, length long")
    )
    baseline_df = pack_pieces(chunks_df, 100, partition_pieces=80, max_rounds=0)
    repacked_df = pack_pieces(chunks_df, 100, partition_pieces=80)
    assert count_gapless_sequences(repacked_df, 100) < count_gapless_sequences(
        baseline_df, 100
    )
    assert rows(repacked_df, "doc_id", "piece", "length") == chunk_rows

    for _, partition_pdf in repacked_df.toPandas().groupby("partition"):
        assert set(partition_pdf.n_sequences) == {partition_pdf.sequence_id.nunique()}
        assert set(partition_pdf.lower_bound) == {
            lower_bound(partition_pdf.length.to_numpy(), 100)
        }
    assert set(rows(baseline_df.where("n_sequences = lower_bound"))) <= set(
        rows(repacked_df)
    )
    assert rows(
        pack_pieces(repacked_df.repartition(5), 100, partition_pieces=80)
    ) == rows(repacked_df)


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_into_chunks(
        documents(spark, []), default_tokenizer_path(), end_id=1, length=8
    )
    assert assemble_sequences(pack_pieces(chunks_df, 8)).collect() == []
