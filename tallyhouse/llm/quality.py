"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Shards of the
examples are trained in parallel from the same state, and their states are averaged after each epoch. L1
regularisation keeps the model sparse, and scoring is a single sparse dot product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.examples import MAX_EXAMPLES, sample_labelled_documents
from tallyhouse.llm.tasks import Columns, with_arrow_columns, distribute_library
from tallyhouse.llm.textblocks import (
    DIGIT,
    SPACE,
    TextBlock,
    splitmix64,
    flag_run_starts,
    iter_text_blocks,
    top_bits,
)
from tallyhouse.plans.scratch import workspace

_HASH_BITS = 20
_EXAMPLES_PER_SHARD = 2_500
# Digits, marks and letters share one character class; line feeds have their own.
_WORD, _LINE_END = DIGIT, DIGIT + 1


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. The optimiser state has two rows: the per-feature accumulators ``z`` and ``n``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        squared_gradient_sum = n + gradient**2
        state[0, features] = (
            z
            + gradient
            - (np.sqrt(squared_gradient_sum) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = squared_gradient_sum


@dataclass(frozen=True)
class QualityModel:
    """A sparse model: the indices of hashed features with non-zero weights (at most 2 ** 20), and those weights."""

    features: np.ndarray
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Fit a model on up to ``max_examples`` texts from `sample_labelled_documents`. With none, every score is 0.5."""
    spark = docs.sparkSession
    distribute_library(spark)
    state = np.zeros((2, 1 << _HASH_BITS), np.float32)
    with workspace(spark) as store:
        examples = store(sample_labelled_documents(docs, labels, label, max_examples))
        num_shards = ceil(examples.count() / _EXAMPLES_PER_SHARD)
        for epoch in range(ftrl.epochs if num_shards else 0):
            state = _train_epoch(
                examples.withColumn("draw", F.xxhash64(F.lit(epoch), "text")),
                num_shards,
                state,
                ftrl,
            )
    weights = ftrl.weights(state)
    return QualityModel(np.flatnonzero(weights), weights[weights != 0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full ``text`` alone and without a shuffle.

    All rows are returned, and identical texts get identical scores. Null texts are scored as empty strings.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> Iterator[Columns]:
        weights = np.zeros(1 << _HASH_BITS, np.float32)
        weights[broadcast_model.value.features] = broadcast_model.value.weights
        for _, block in iter_text_blocks(texts):
            offsets, features, values = _vectorize_texts(block)
            yield {
                "score": _sigmoid(
                    np.add.reduceat(weights[features] * values, offsets[:-1])
                )
            }

    return with_arrow_columns(docs, score_texts, "score double")


def _train_epoch(
    examples: DataFrame, num_shards: int, state: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        local_state = broadcast_state.value.copy()
        labels = shard["label"].to_pylist()
        # Make multiple passes over a small shard so it gets about as many updates as a full one.
        for _ in range(min(_EXAMPLES_PER_SHARD // len(shard), 10) or 1):
            for rows, block in iter_text_blocks(shard["text"]):
                offsets, features, values = _vectorize_texts(block)
                for (start, end), label in zip(pairwise(offsets), labels[rows]):
                    ftrl.update(
                        local_state, features[start:end], values[start:end], label
                    )
        updated_features = np.flatnonzero(
            (local_state != broadcast_state.value).any(axis=0)
        )
        z, n = (local_state - broadcast_state.value)[:, updated_features]
        return pa.table({"feature": updated_features.astype(np.int32), "z": z, "n": n})

    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(num_shards))).groupBy(
        "shard"
    )
    deltas = sharded.applyInArrow(train_shard, "feature int, z float, n float").groupBy(
        "feature"
    )
    mean_deltas = deltas.agg(
        *[(F.sum(name) / num_shards).cast("float").alias(name) for name in "zn"]
    ).toArrow()
    broadcast_state.destroy()
    new_state = state.copy()
    new_state[:, mean_deltas["feature"].to_numpy()] += [
        mean_deltas[name].to_numpy() for name in "zn"
    ]
    return new_state


def _vectorize_texts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unit-length sparse vectors in CSR form: row offsets, feature indices and square roots of frequencies.

    Tokens are words, runs of symbols and line breaks. Features are unigrams and bigrams of both tokens and token
    shapes. Shape features let capitalisation and word repetition patterns generalise to unseen words.
    """
    char_classes = np.where(
        block.data == ord("\n"), _LINE_END, np.minimum(block.kinds, _WORD)
    )
    is_run_start = flag_run_starts(char_classes)
    is_run_start[block.offsets[:-1]] = True
    boundaries = np.append(np.flatnonzero(is_run_start), len(char_classes))
    is_token = char_classes[boundaries[:-1]] != SPACE
    spans = block.spans(boundaries[:-1][is_token], boundaries[1:][is_token])
    tokens = block.hashes(spans)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[spans.bounds[:-1]] = 0
        return shifted

    first_chars = block.data[spans.starts]
    last_chars = block.data[spans.ends - 1]
    prev_tokens = lag(tokens)
    shape_flags = [
        _is_ascii_upper(first_chars),
        _is_ascii_upper(last_chars),
        first_chars <= ord("9"),
        tokens == prev_tokens,
        tokens == lag(prev_tokens),
    ]
    word_shapes = sum(
        flag.view(np.uint8) << bit for bit, flag in enumerate(shape_flags)
    )
    shapes = splitmix64(
        np.where(char_classes[spans.starts] == _WORD, word_shapes, tokens)
    )
    ngrams = [
        tokens,
        splitmix64(prev_tokens) + tokens,
        shapes,
        splitmix64(lag(shapes)) + shapes,
    ]

    keys = np.sort(
        np.concatenate(
            [
                spans.owners << _HASH_BITS | top_bits(hashes, _HASH_BITS)
                for hashes in ngrams
            ]
        )
    )
    run_starts = np.flatnonzero(flag_run_starts(keys))
    text_indices, features = np.divmod(keys[run_starts], 1 << _HASH_BITS)
    values = np.sqrt(
        np.diff(run_starts, append=len(keys))
        / (len(ngrams) * spans.counts[text_indices])
    )
    return np.searchsorted(text_indices, np.arange(len(block) + 1)), features, values


def _is_ascii_upper(characters: np.ndarray) -> np.ndarray:
    return (characters >= ord("A")) & (characters <= ord("Z"))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
