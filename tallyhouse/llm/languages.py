"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, estimated from all labelled documents. A document
is a mixture in which every word comes from one language. Expectation-maximisation (EM) estimates the mixture weights,
and languages are added in descending weight order while the log-likelihood gain exceeds a per-language penalty. An
extra background component, uniform over all n-grams, accounts for scripts not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    Columns,
    with_arrow_columns,
    build_struct_lists,
    distribute_library,
)
from tallyhouse.llm.textblocks import (
    BLOCK_BYTES,
    LETTER,
    MARK,
    TextBlock,
    counts_to_offsets,
    iter_text_blocks,
)

UNDETERMINED = "und"
# The model uses 1 MB per language.
MAX_LANGUAGES = 256

_HASH_BITS = 18
_NGRAM_BYTES = (2, 4)
# Overlapping n-grams count the same letters several times, so their log-likelihood ratios are scaled down.
_TEMPERING_FACTOR = 1 / 3
# Smoothing weights for the distribution pooled over all languages and for the uniform distribution.
_POOLED, _UNIFORM = 0.02, 0.001
_EM_ITERATIONS = 10
# Log-likelihood penalty per additional language, multiplied by the log of the word count.
_PENALTY = 4.0
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted languages, each with a row of n-gram log-likelihood ratios against the uniform distribution."""

    languages: tuple[str, ...]
    evidence: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-grams of every ``text`` with a ``lang``. Raises ValueError above `MAX_LANGUAGES` languages."""
    distribute_library(docs.sparkSession)
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram long, count long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toArrow()

    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    ngram_freqs = np.zeros((len(languages), 1 << _HASH_BITS), np.float32)
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    ngram_freqs[lang_indices, totals["gram"].to_numpy()] = totals["count"].to_numpy()
    ngram_freqs /= ngram_freqs.sum(axis=1, keepdims=True)
    smoothed = (1 - _POOLED - _UNIFORM) * ngram_freqs + _POOLED * ngram_freqs.sum(
        axis=0
    ) / max(len(languages), 1)
    return LanguageModel(
        tuple(languages),
        _TEMPERING_FACTOR * np.log(smoothed * (1 << _HASH_BITS) + _UNIFORM),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, computed only from the full ``text`` and without a shuffle.

    ``languages`` lists the selected languages by descending ``share`` of the words. ``lang_pred`` is the trained
    language with the largest share, with ties broken by name. ``score`` is that share or, for a monolingual text, the
    posterior probability of that language. Text in an unknown script scores close to 0.

    The result is `UNDETERMINED` with a score of 0 if the text is null or has no letters, or if the model has no
    languages. All rows are preserved, and identical texts get identical results.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Iterator[Columns]:
        for _, block in iter_text_blocks(
            pc.utf8_lower(texts),
            4 * BLOCK_BYTES // (len(broadcast_model.value.languages) + 4),
        ):
            yield _predict_languages(block, broadcast_model.value)

    return with_arrow_columns(docs, predict_batch, _PREDICTION_SCHEMA)


def _hash_ngrams(block: TextBlock) -> list[np.ndarray]:
    """For each length, hash the n-gram starting one byte before each byte of a word. N-grams never span two words."""
    in_word = block.kinds >= MARK
    padded = np.concatenate(
        [np.zeros(1, np.uint8), block.data * in_word, np.zeros(2, np.uint8)]
    )
    four_grams = np.ndarray(len(in_word), "<u4", padded, strides=(1,))[in_word]
    four_grams = np.where(four_grams & 0xFF0000, four_grams, four_grams & 0xFFFF)
    hashed = (
        (four_grams << 32 - 8 * length) * np.uint32(0x9E3779B1) + length
        for length in _NGRAM_BYTES
    )
    return [
        ((hashes ^ hashes >> 15) * np.uint32(0x85EBCA6B) >> 32 - _HASH_BITS).astype(
            np.intp
        )
        for hashes in hashed
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = np.zeros(1 << _HASH_BITS, np.int64)
            for _, block in iter_text_blocks(
                pc.utf8_lower(batch["text"].filter(pc.equal(batch["lang"], language)))
            ):
                for ngrams in _hash_ngrams(block):
                    counts += np.bincount(ngrams, minlength=len(counts))
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "gram": seen,
                    "count": counts[seen],
                }
            )


def _predict_languages(block: TextBlock, model: LanguageModel) -> Columns:
    num_langs = len(model.languages)
    words = block.runs(block.kinds >= MARK)
    is_scorable = np.logical_or.reduceat(block.kinds == LETTER, block.offsets[:-1]) & (
        num_langs > 0
    )
    shares, scores = np.zeros((2, num_langs + 1, len(block)))
    if is_scorable.any():
        ngrams = _hash_ngrams(block)
        word_offsets = counts_to_offsets(words.ends - words.starts)[:-1]
        word_logliks = np.zeros((num_langs + 1, len(word_offsets)), np.float32)
        for lang_index, log_ratios in enumerate(model.evidence):
            word_logliks[lang_index] = np.add.reduceat(
                sum(log_ratios.take(hashes) for hashes in ngrams), word_offsets
            )
        word_logliks = word_logliks.compress(is_scorable[words.owners], axis=1)
        shares[:, is_scorable], scores[:, is_scorable] = _select_components(
            word_logliks, words.counts[is_scorable]
        )

    # From here on, the last component represents an undetermined language.
    shares[num_langs], scores[num_langs] = 0, np.where(is_scorable, -1, 0)
    best_langs = np.where(is_scorable, scores.argmax(axis=0), num_langs)
    labels = pa.array([*model.languages, UNDETERMINED])
    order = np.argsort(-shares.T, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares.T, order, axis=1)
    selected = sorted_shares > 0
    return {
        "lang_pred": labels.take(best_langs),
        "score": np.minimum(scores[best_langs, np.arange(len(block))], 1),
        "languages": build_struct_lists(
            counts_to_offsets(selected.sum(axis=1)),
            lang=labels.take(order[selected]),
            share=sorted_shares[selected],
        ),
    }


def _select_components(
    word_logliks: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's components, given the log-likelihood of each word (column) under each component (row).

    ``word_counts`` holds the number of words per document. Returns the shares and scores of the selected components.
    Scores equal the shares, except in single-component documents, where they are posterior probabilities.
    """
    max_logliks = word_logliks.max(axis=0)
    doc_logliks = np.add.reduceat(
        word_logliks - max_logliks,
        counts_to_offsets(word_counts)[:-1],
        axis=1,
        dtype=np.float64,
    )
    likelihoods = np.exp(np.maximum(word_logliks - max_logliks, -30))
    penalty = _PENALTY * np.log1p(word_counts)
    best_objective = doc_logliks.max(axis=0)
    shares = (
        np.arange(len(doc_logliks))[:, None] == doc_logliks.argmax(axis=0)
    ).astype(float)
    scores = np.exp(np.maximum(doc_logliks - best_objective, -700))
    scores /= scores.sum(axis=0)

    full_weights, upper_bound = _fit_mixture_weights(
        likelihoods, word_counts, np.ones(doc_logliks.shape, bool)
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    for num_extra in range(1, len(doc_logliks)):
        active = upper_bound - num_extra * penalty > best_objective
        if not active.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(active, word_counts), axis=1
        )
        weights, loglik = _fit_mixture_weights(
            active_likelihoods, word_counts[active], ranks[:, active] <= num_extra
        )
        objective = loglik - num_extra * penalty[active]
        improved = objective > best_objective[active]
        indices = np.flatnonzero(active)[improved]
        best_objective[indices], shares[:, indices], scores[:, indices] = (
            objective[improved],
            weights[:, improved],
            weights[:, improved],
        )
    return shares, scores


def _fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed components and return the mixture weights and log-likelihood."""
    doc_offsets = counts_to_offsets(word_counts)[:-1]
    # Clamp near-zero weights to avoid subnormal floats, which are slow.
    min_weights = allowed * np.float32(1e-12)
    weights = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(_EM_ITERATIONS):
        responsibilities = np.repeat(weights, word_counts, axis=1) * likelihoods
        responsibilities /= responsibilities.sum(axis=0)
        weights = np.maximum(
            np.add.reduceat(responsibilities, doc_offsets, axis=1)
            / word_counts.astype(np.float32),
            min_weights,
        )
    word_likelihoods = (np.repeat(weights, word_counts, axis=1) * likelihoods).sum(
        axis=0
    )
    return weights, np.add.reduceat(
        np.log(word_likelihoods), doc_offsets, dtype=np.float64
    )
