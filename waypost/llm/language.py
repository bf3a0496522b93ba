"""Language identification for monolingual and multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, and each document as a
mixture: every short segment comes from one language, or from a uniform background component that
covers text no language explains. Expectation-maximisation estimates the mixture proportions.
Languages are selected greedily, largest proportion first, while the penalised likelihood improves.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from waypost.llm.batches import Batches, concat_ranges, slice_batches
from waypost.llm.tables import deduplicate_by_id, exclude_stored_ids
from waypost.llm.words import to_utf8_bytes
from waypost.sources.scratch import materialize

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 4)
_SEGMENT_BYTES = 32
_MAX_HASH_BITS = 18
_SMOOTHING = 0.05
_EM_STEPS = 8
_SLICE_BYTES = 1 << 19
_CELLS_PER_BATCH = 1 << 18
# Lowercases A-Z and maps every non-letter ASCII byte to zero, which represents a blank.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities with one row per n-gram bucket and one column per language.

    An extra last column holds the background distribution.
    """

    languages: tuple[str, ...]
    bits: int
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, model_cells: int = 1 << 23
) -> LanguageModel:
    """Fit an n-gram model on the full ``text`` of every row with a non-null ``lang``.

    The model is collected to the driver and broadcast, so the number of hash buckets shrinks as
    the number of languages grows, capping its size at roughly `model_cells` values.
    """
    labelled_docs = labelled_docs.filter(col("lang").isNotNull())
    languages = sorted(
        row.lang for row in labelled_docs.select("lang").distinct().collect()
    )
    n_columns = len(languages) + 1
    bits = int(
        np.clip(
            np.log2(model_cells / n_columns / len(_NGRAM_ORDERS)), 1, _MAX_HASH_BITS
        )
    )
    observed = (
        labelled_docs.select("lang", to_utf8_bytes("text").alias("data"))
        .mapInArrow(
            partial(_count_ngrams, bits=bits), "lang string, bucket long, n long"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(_NGRAM_ORDERS) << bits, n_columns), np.float32)
    lang_index = pc.index_in(observed["lang"], pa.array(languages, pa.string()))
    counts[observed["bucket"].to_numpy(), lang_index.to_numpy()] = observed[
        "n"
    ].to_numpy()

    # Ignore bucket 0 of each order: it holds the all-blank n-gram, which carries no signal.
    counts = counts.reshape(len(_NGRAM_ORDERS), 1 << bits, n_columns)
    counts[:, 0] = 0
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probs[..., -1] = 1 / (1 << bits)
    log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING / (1 << bits))
    log_probs[:, 0] = 0
    return LanguageModel(tuple(languages), bits, log_probs.reshape(-1, n_columns))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Predict the languages of each row from its ``text`` only.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``languages``. ``languages`` lists the selected
    (``lang``, ``share``) pairs by descending share; if the shares sum to less than 1, the remainder
    is background. ``lang_pred`` is the language with the largest share, and ``score`` is that
    share. Ties are broken by likelihood, then by name. Each additional language must improve the
    log-likelihood by `penalty` times the logarithm of the n-gram count.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model was
    fitted without labels. Texts are never truncated. Rows are scored independently, even if their
    ids are null or duplicated. Empty input produces empty output.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    text_bytes = when(
        col("text").rlike(r"\p{L}") & lit(bool(model.languages)), to_utf8_bytes("text")
    )
    mixtures = docs.select(
        col("doc_id").cast("long"), text_bytes.alias("data")
    ).mapInArrow(
        partial(_predict_batches, shared=shared, bits=model.bits, penalty=penalty),
        "doc_id long, best int, shares array<double>",
    )
    labels = lit([*model.languages, UNDETERMINED])
    components = zip_with(
        labels, "shares", lambda a, b: struct(b.alias("share"), a.alias("lang"))
    )
    selected = F.filter(
        F.slice(components, 1, len(model.languages)), lambda x: x.share > 0
    )
    return mixtures.select(
        "doc_id",
        get(labels, "best").alias("lang_pred"),
        get("shares", "best").alias("score"),
        sort_array(selected, asc=False).alias("languages"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep documents in which the `wanted` languages have a total share of at least `min_share`.

    All columns are preserved. `wanted` defaults to every language in the model. Rows with a null id
    are dropped, and the rest are deduplicated by id, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs)
    target_languages = list(model.languages if wanted is None else wanted)
    target_share = aggregate(
        F.filter("languages", lambda x: x.lang.isin(target_languages)),
        lit(0.0),
        lambda acc, x: acc + x.share,
    )
    rejected = identify_languages(docs, model).filter(target_share < min_share)
    return exclude_stored_ids(docs, materialize(rejected.select("doc_id")))


def _segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold texts and pad them with blanks to whole segments, so no n-gram spans two texts.

    Returns the 4-byte window at each position (one row per segment) and the segment count per text.
    """
    byte_lengths = pc.binary_length(texts).to_numpy()
    n_segments = (byte_lengths + max(_NGRAM_ORDERS)) // _SEGMENT_BYTES + 1
    padded = [
        (b" " + text).ljust(count * _SEGMENT_BYTES)
        for text, count in zip(texts.to_pylist(), n_segments.tolist())
    ]
    data = b"".join([*padded, b"   "]).translate(_CASE_FOLD_TABLE)
    shape = (n_segments.sum(), _SEGMENT_BYTES)
    ngrams = np.ndarray(shape, "<u4", data, strides=(_SEGMENT_BYTES, 1)).copy()
    ngrams[np.cumsum(n_segments) - 1, -3:] = 0
    return ngrams, n_segments


def _hash_ngrams(ngrams: np.ndarray, bits: int) -> np.ndarray:
    """Return the hash buckets for the n-grams of every order, with one column per segment."""
    buckets = [
        (ngrams.T & np.uint32(256**order - 1)) * np.uint32(0x9E3779B1) >> 32 - bits
        | index << bits
        for index, order in enumerate(_NGRAM_ORDERS)
    ]
    return np.concatenate(buckets)


def _count_ngrams(batches: Batches, bits: int) -> Batches:
    counts = defaultdict(lambda: np.zeros(len(_NGRAM_ORDERS) << bits, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            lang_counts = counts[lang.as_py()]
            for chunk in slice_batches([lang_batch], "data", _SLICE_BYTES):
                buckets = _hash_ngrams(_segment_texts(chunk["data"])[0], bits)
                lang_counts += np.bincount(
                    buckets.ravel("K"), minlength=len(lang_counts)
                )
    for lang, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "n": lang_counts[nonzero],
            }
        )


def _predict_batches(
    batches: Batches, shared: Broadcast, bits: int, penalty: float
) -> Batches:
    log_probs = shared.value
    n_columns = log_probs.shape[1]
    step = max(1, _CELLS_PER_BATCH // (n_columns * len(_NGRAM_ORDERS) * _SEGMENT_BYTES))
    for batch in slice_batches(batches, "data", _SLICE_BYTES):
        ngrams, n_segments = _segment_texts(batch["data"].fill_null(b""))
        segment_sums = [
            log_probs.take(
                _hash_ngrams(ngrams[start : start + step], bits), axis=0
            ).sum(axis=0)
            for start in range(0, len(ngrams), step)
        ]
        # Each byte appears in several n-grams, so normalise to count it only once.
        log_likelihoods = np.concatenate(segment_sums).T.astype(
            np.float64, order="C"
        ) / sum(_NGRAM_ORDERS)
        weights = np.count_nonzero(ngrams, axis=1) / _SEGMENT_BYTES
        shares = select_mixtures(log_likelihoods, weights, n_segments, penalty)

        doc_scores = np.add.reduceat(
            log_likelihoods, np.cumsum(n_segments) - n_segments, axis=1
        )
        is_top = shares == shares[:-1].max(axis=0, initial=0)
        is_top[-1] = False
        is_null = batch["data"].is_null().to_numpy(zero_copy_only=False)
        best = np.where(
            is_null, n_columns - 1, np.where(is_top, doc_scores, -np.inf).argmax(axis=0)
        )
        shares[:, is_null] = 0
        offsets = np.arange(len(batch) + 1) * n_columns
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "best": best.astype(np.int32),
                "shares": pa.ListArray.from_arrays(offsets, shares.T.ravel()),
            }
        )


def select_mixtures(
    log_likelihoods: np.ndarray,
    weights: np.ndarray,
    n_segments: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Select the best set of languages for each document and return its mixture proportions.

    `log_likelihoods` has shape (languages, segments), and `weights` gives the non-blank fraction of
    each segment. The result has shape (languages, documents).
    """
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    weights = np.maximum(weights, 1e-9)
    starts = np.cumsum(n_segments) - n_segments
    language_cost = penalty * np.log(
        2 + np.add.reduceat(weights, starts) * _SEGMENT_BYTES
    )
    all_allowed = np.ones((len(log_likelihoods), len(starts)), bool)
    full_shares, _ = _fit_mixture_proportions(
        likelihoods, weights, n_segments, all_allowed
    )
    rank = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)

    best_shares = np.zeros_like(full_shares)
    best_scores = np.full(len(starts), -np.inf)
    active_docs = np.arange(len(starts))
    for n_components in range(1, len(log_likelihoods) + 1):
        lengths = n_segments[active_docs]
        allowed = rank[:, active_docs] < n_components
        indices = concat_ranges(starts[active_docs], lengths)
        shares, scores = _fit_mixture_proportions(
            likelihoods.take(indices, axis=1), weights[indices], lengths, allowed
        )
        penalised = scores - n_components * language_cost[active_docs]
        improved = penalised > best_scores[active_docs]
        active_docs = active_docs[improved]
        best_shares[:, active_docs], best_scores[active_docs] = (
            shares[:, improved],
            penalised[improved],
        )
        if not len(active_docs):
            break
    return best_shares


def _fit_mixture_proportions(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    n_segments: np.ndarray,
    allowed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed languages; return the proportions and log-likelihoods."""
    starts = np.cumsum(n_segments) - n_segments
    shares = allowed / allowed.sum(axis=0)
    for _ in range(_EM_STEPS if allowed.sum(axis=0).max() > 1 else 1):
        joint = np.repeat(shares, n_segments, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        joint *= weights / marginal
        shares = np.add.reduceat(joint, starts, axis=1)
        shares /= shares.sum(axis=0)
    return shares, np.add.reduceat(weights * np.log(marginal), starts)
