"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and word prefixes, and a noisy-OR combines the sentence scores.
Only documents are labelled, so training maximises the noisy-OR likelihood; the resulting sentence scores then locate
the toxic spans. Weights are non-negative, so harmless words cannot offset an insult. Nor can harmless text accumulate
a toxic score, as it would under a plain noisy-OR on a document much longer than the training examples.

Spark counts the features and reduces each example to its cues, the features associated with toxic documents. The
model is fitted on this reduced dataset, whose size is capped by dropping examples, never features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.examples import MAX_EXAMPLES, sample_labelled_documents
from tallyhouse.llm.tasks import (
    Columns,
    with_arrow_columns,
    build_struct_lists,
    distribute_library,
)
from tallyhouse.llm.textblocks import (
    DIGIT,
    Spans,
    TextBlock,
    enumerate_groups,
    splitmix64,
    flag_run_starts,
    iter_text_blocks,
)
from tallyhouse.plans.scratch import workspace

MAX_OCCURRENCES = 2_000_000

_STEM_BYTES = (4, 5, 6, 7)
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
# Feature selection thresholds: the z-score of a feature's toxic document count, and its odds ratio to the base rate.
_LEAST_LEANING, _LEAST_ODDS_RATIO = 3.0, 2.0
_STEPS, _LASSO, _DAMPING = 300, 0.1, 10.0
_NEVER, _ALWAYS = -40.0, 40.0
_BAGS_SCHEMA = "draw long, label int, sentences long, hits array<struct<sentence: long, cue: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Selected feature hashes in ascending order, their weights, and the log-odds of a sentence with none of them.

    The bias is only calibrated for up to ``longest`` sentences, the maximum in any training example. If a text has
    more sentences without a selected feature, their combined hazard is scaled down to that of ``longest`` sentences.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    longest: float = np.inf


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_occurrences: int = MAX_OCCURRENCES,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` texts from `sample_labelled_documents`.

    If the sample has more than ``max_occurrences`` feature hits in total, the texts with the most hits are dropped.
    With no toxic examples the model flags no sentence; with only toxic examples it flags every sentence.
    """
    distribute_library(docs.sparkSession)
    with workspace(docs.sparkSession) as store:
        examples = store(sample_labelled_documents(docs, labels, label, max_examples))
        toxic_rate = examples.agg(F.avg("label")).first()[0] or 0
        if toxic_rate in (0, 1):
            return _build_constant_model(toxic_rate == 1)
        cues = _select_features(examples, toxic_rate)
        encoded = examples.withColumn("draw", F.xxhash64("text")).mapInArrow(
            partial(_encode_bags, cues), _BAGS_SCHEMA
        )
        bags = _limit_by_total_hits(store(encoded), max_occurrences).toArrow()
    if not bags["label"].to_numpy().any():
        return _build_constant_model(False)
    weights, bias = _fit_weights(bags, len(cues))
    return ToxicityModel(
        cues[weights > 0], weights[weights > 0], bias, pc.max(bags["sentences"]).as_py()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that any sentence of ``text`` is toxic, and the ``offending`` sentences.

    A sentence ends at a line feed, or at whitespace after ``.``, ``!`` or ``?``. Sentences scoring at least
    ``sentence_threshold`` are listed in order, with ``start`` and ``end`` (zero-based character offsets, end exclusive)
    and their own ``score``. All rows are preserved, no shuffle is needed, and identical texts get identical results.
    A null or empty text has no sentences and scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Iterator[Columns]:
        for _, block in iter_text_blocks(texts):
            sentences = _split_sentences(block)
            hazards = _compute_sentence_hazards(block, sentences, broadcast_model.value)
            scores = -np.expm1(-hazards)
            flagged = np.flatnonzero(scores >= sentence_threshold)
            byte_ranges = np.array([sentences.starts[flagged], sentences.ends[flagged]])
            start, end = _byte_to_char_offsets(
                block, byte_ranges, sentences.owners[flagged]
            ).astype(np.int32)
            yield {
                "score": 0.0
                - np.expm1(-np.bincount(sentences.owners, hazards, len(block))),
                "offending": build_struct_lists(
                    np.searchsorted(flagged, sentences.bounds),
                    start=start,
                    end=end,
                    score=scores[flagged],
                ),
            }

    return with_arrow_columns(
        docs,
        score_batch,
        "score double, offending array<struct<start: int, end: int, score: double>>",
    )


def _build_constant_model(is_toxic: bool) -> ToxicityModel:
    return ToxicityModel(
        np.empty(0, np.uint64), np.empty(0), _ALWAYS if is_toxic else _NEVER
    )


def _compute_sentence_hazards(
    block: TextBlock, sentences: Spans, model: ToxicityModel
) -> np.ndarray:
    """Return each sentence's hazard: the negative log-probability that it is non-toxic."""
    sentence_ids, feature_ids = _find_feature_hits(block, sentences, model.cues)
    weight_sums = np.bincount(
        sentence_ids, model.weights[feature_ids], len(sentences.starts)
    )
    hazards = np.logaddexp(0, weight_sums + model.bias)
    is_featureless = weight_sums == 0
    doc_ids = sentences.owners[is_featureless]
    hazards[is_featureless] *= np.minimum(
        model.longest / np.bincount(doc_ids)[doc_ids], 1
    )
    return hazards


def _split_sentences(block: TextBlock) -> Spans:
    words = block.words()
    ends_sentence = np.isin(block.data[words.ends - 1], _SENTENCE_ENDS)
    last_on_line = (
        np.searchsorted(words.starts, np.flatnonzero(block.data == ord("\n"))) - 1
    )
    ends_sentence[last_on_line[last_on_line >= 0]] = True
    return block.spans(
        words.starts[np.roll(ends_sentence, 1)], words.ends[ends_sentence]
    )


def _byte_to_char_offsets(
    block: TextBlock, byte_offsets: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    continuation_offsets = np.flatnonzero(block.data & 0xC0 == 0x80)
    doc_starts = block.offsets[doc_ids]
    return (
        byte_offsets
        - doc_starts
        - (
            np.searchsorted(continuation_offsets, byte_offsets)
            - np.searchsorted(continuation_offsets, doc_starts)
        )
    )


def _extract_features(
    block: TextBlock, sentences: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and hash of every lowercased word and word prefix."""
    offsets = np.append(sentences.starts, len(block.data)).astype(np.int32)
    texts = pa.StringArray.from_buffers(
        len(sentences.starts), pa.py_buffer(offsets), pa.py_buffer(block.bytes)
    )
    lowercased = TextBlock(pc.utf8_lower(texts))
    words = lowercased.runs(lowercased.kinds >= DIGIT)
    sentence_ids = [words.owners]
    hashes = [lowercased.hashes(words)]
    for length in _STEM_BYTES:
        long_enough = words.ends - words.starts >= length
        sentence_ids.append(words.owners[long_enough])
        hashes.append(
            splitmix64(lowercased.leading_bytes(words.starts[long_enough], length))
        )
    return np.concatenate(sentence_ids), np.concatenate(hashes)


def _find_feature_hits(
    block: TextBlock, sentences: Spans, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (sentence index, feature index) pairs for the features in ``cues``."""
    sentence_ids, hashes = _extract_features(block, sentences)
    feature_ids = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(feature_ids >= 0)
    return np.divmod(
        np.unique(sentence_ids[matched] * len(cues) + feature_ids[matched]), len(cues)
    )


def _select_features(examples: DataFrame, toxic_rate: float) -> np.ndarray:
    """Return the sorted hashes of features that are significantly overrepresented in toxic documents."""
    counts = examples.mapInArrow(
        _count_features, "feature long, toxic long, documents long"
    )
    totals = counts.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
    expected = F.col("documents") * toxic_rate
    z_score = (F.col("toxic") - expected) / F.sqrt(expected * (1 - toxic_rate))
    min_odds = _LEAST_ODDS_RATIO * toxic_rate / (1 - toxic_rate)
    meets_min_odds = F.col("toxic") >= min_odds * (F.col("documents") - F.col("toxic"))
    selected = (
        totals.filter(
            (F.col("toxic") > 1) & (z_score > _LEAST_LEANING) & meets_min_odds
        )
        .select("feature")
        .toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"]):
            sentences = _split_sentences(block)
            sentence_ids, hashes = _extract_features(block, sentences)
            order = np.lexsort((sentence_ids, hashes))
            doc_ids = sentences.owners[sentence_ids[order]]
            is_new_feature = flag_run_starts(hashes[order])
            is_new_document = (is_new_feature | flag_run_starts(doc_ids)).astype(
                np.int64
            )
            feature_starts = np.flatnonzero(is_new_feature)
            yield pa.record_batch(
                {
                    "feature": hashes[order][feature_starts].view(np.int64),
                    "toxic": np.add.reduceat(
                        is_new_document * batch["label"].to_numpy()[rows][doc_ids],
                        feature_starts,
                    ),
                    "documents": np.add.reduceat(is_new_document, feature_starts),
                }
            )


def _encode_bags(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each example as a bag with its label, sentence count and feature hits."""
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"]):
            sentences = _split_sentences(block)
            sentence_ids, feature_ids = _find_feature_hits(block, sentences, cues)
            hits = build_struct_lists(
                np.searchsorted(sentence_ids, sentences.bounds),
                sentence=sentence_ids,
                cue=feature_ids,
            )
            passthrough = {name: batch[name][rows] for name in ("draw", "label")}
            yield pa.record_batch(
                {**passthrough, "sentences": sentences.counts, "hits": hits}
            )


def _limit_by_total_hits(bags: DataFrame, max_occurrences: int) -> DataFrame:
    """Keep the examples with the fewest hits, up to ``max_occurrences`` hits in total. Break ties by ``draw``."""
    sort_keys = sorted(bags.select(F.size("hits"), "draw").collect())
    cutoff = np.searchsorted(
        np.cumsum([hit_count for hit_count, _ in sort_keys]), max_occurrences, "right"
    )
    if cutoff == len(sort_keys):
        return bags
    hit_count, tiebreaker = sort_keys[cutoff]
    return bags.filter(
        (F.size("hits") < hit_count)
        | (F.size("hits") == hit_count) & (F.col("draw") < tiebreaker)
    )


def _fit_weights(bags: pa.Table, num_features: int) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by maximum likelihood, using projected gradient descent with an L1 penalty."""
    is_toxic = bags["label"].to_numpy() == 1
    bag_sizes = bags["sentences"].to_numpy()
    hit_bags, _ = enumerate_groups(pc.list_value_length(bags["hits"]).to_numpy())
    hit_sentences, hit_features = (
        field.to_numpy() for field in pc.list_flatten(bags["hits"]).flatten()
    )
    is_new_sentence = flag_run_starts(hit_bags) | flag_run_starts(hit_sentences)
    hit_instances = np.cumsum(is_new_sentence) - 1
    # Sentences without feature hits all score the same, so collapse them into one weighted instance per document.
    instance_bags = np.concatenate([hit_bags[is_new_sentence], np.arange(len(bags))])
    featureless_counts = bag_sizes - np.bincount(
        hit_bags[is_new_sentence], minlength=len(bags)
    )
    instance_counts = np.concatenate(
        [np.ones(is_new_sentence.sum()), featureless_counts]
    )

    parameters = np.append(
        np.zeros(num_features), np.log(is_toxic.sum() / (bag_sizes.sum() + len(bags)))
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        hazards = np.logaddexp(
            0,
            np.bincount(hit_instances, parameters[hit_features], len(instance_bags))
            + parameters[-1],
        )
        bag_hazards = np.clip(
            np.bincount(instance_bags, instance_counts * hazards), 1e-9, 50
        )
        logit_grads = (
            np.where(is_toxic, -1 / np.expm1(bag_hazards), 1)[instance_bags]
            * instance_counts
            * -np.expm1(-hazards)
        )
        gradient = np.append(
            np.bincount(hit_features, logit_grads[hit_instances], num_features)
            + _LASSO,
            logit_grads.sum(),
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        parameters -= (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + _DAMPING)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])
