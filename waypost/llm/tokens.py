"""Tokenize documents into chunks of token ids that fit in a training sequence."""

import os
import string
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from waypost.llm.batches import (
    Batches,
    build_binary_array,
    flatten_binary_array,
    concat_ranges,
    slice_batches,
)
from waypost.llm.tables import deduplicate_by_id
from waypost.llm.words import null_to_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 22
_WORD_CACHE_SIZE = 2_000_000
_ENCODE_BATCH_SIZE = 256

_SPACE, _LETTER, _MARK = 1, 2, 3
_BYTE_CLASS_TABLE = np.zeros(256, np.uint8)
_BYTE_CLASS_TABLE[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASS_TABLE[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASS_TABLE[list(b'!"#$%&()*+,-./:;?')] = _MARK
# Encoding this text word by word gives different ids if the tokenizer is case-sensitive or uses
# context across whitespace or punctuation.
_PROBE_TEXT = (
    " It's  A Probe:\n\n\t12 345 Of (the) words , in-the\r\nend. ΟΔΟΣ \u0301e - - "
)
_PROBE_TEXT += " ".join(
    f"Word{separator}s" for separator in string.punctuation + string.whitespace
)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str, end_id: int, length: int
) -> DataFrame:
    """Tokenize each ``text``, append `end_id`, and split the ids into chunks of at most `length`.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Only a document's last chunk can be shorter than
    `length`. The tokenizer's JSON file is read only on the driver. If the tokenizer is found to
    encode words independently, each worker caches the token ids of the words it encodes.

    A null or empty text yields only `end_id`, and texts are never truncated. Rows with a null id
    are dropped, and duplicate ids resolve to the row with the greatest text. Empty input returns
    no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_file).read_bytes()}
    )
    texts_df = deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    return texts_df.mapInArrow(
        partial(
            _tokenize_and_chunk_batches, shared=shared, end_id=end_id, length=length
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Encodes texts into a flat array of token ids and the offset of each text in that array."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = self._ids = pa.chunked_array([], pa.large_binary())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)]
        )
        self._is_word_by_word = self._by_words(probe_texts) == self._whole(probe_texts)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._by_words(texts) if self._is_word_by_word else self._whole(texts)
        data, offsets = flatten_binary_array(encoded)
        return data.view(np.uintc), offsets // TOKEN_ID_DTYPE.itemsize

    def _whole(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        return pa.array(self._encode(strings), pa.large_binary())

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words, first_word_idx = _split_words(*flatten_binary_array(texts))
        dict_encoded = words.dictionary_encode()
        data, offsets = flatten_binary_array(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return build_binary_array(data, offsets[first_word_idx])

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, caching new words until the worker's cache is full."""
        positions = pc.index_in(self._words, unique_words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(unique_words)), hit_idx)
        new_ids = self._whole(unique_words.take(miss_idx))
        ids = pa.concat_arrays(
            [*self._ids.filter(positions.is_valid()).chunks, new_ids]
        )
        if len(self._words) < _WORD_CACHE_SIZE and len(miss_idx):
            self._words = pa.chunked_array(
                [*self._words.chunks, unique_words.take(miss_idx)]
            )
            self._ids = pa.chunked_array([*self._ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for offset in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[offset : offset + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()


def _split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split concatenated texts into words, and return the words and each text's word offset.

    To reduce the number of distinct words, punctuation after a letter starts a new word, and a
    leading capital is lowercased.
    """
    byte_classes = _BYTE_CLASS_TABLE[data]
    prev_classes = np.append(np.uint8(_SPACE), byte_classes)
    prev_classes[offsets] = _SPACE
    non_space = byte_classes != _SPACE
    is_start = non_space & (prev_classes[:-1] == _SPACE) | (byte_classes == _MARK) & (
        prev_classes[:-1] == _LETTER
    )
    starts = np.flatnonzero(is_start[non_space])
    data = data[non_space]
    data[starts[_BYTE_CLASS_TABLE[data[starts]] == _LETTER]] |= ord("a") - ord("A")
    words = build_binary_array(data, np.append(starts, len(data)))
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)


def _tokenize_and_chunk_batches(
    batches: Batches, shared: Broadcast, end_id: int, length: int
) -> Batches:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(shared.value["json"])
    encode = shared.value["encoder"]
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE, copy=False)
        n_tokens = np.diff(offsets) + 1
        n_chunks = -(-n_tokens // length)
        doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_lengths = np.minimum(length, n_tokens[doc_idx] - chunk_idx * length)
        byte_offsets = np.append(0, np.cumsum(chunk_lengths)) * TOKEN_ID_DTYPE.itemsize
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * length,
                "length": chunk_lengths,
                "ids": build_binary_array(ids, byte_offsets).cast("binary"),
            }
        )
