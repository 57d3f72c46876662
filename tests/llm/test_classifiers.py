"""Tests for the quality and toxicity classifiers on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality, queries
from tallyhouse.llm.examples import sample_labelled_documents
from tallyhouse.llm.quality import FtrlConfig, score_quality, train_quality_model
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, words

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
VOCABULARY = words(300, "vocabulary")
# Made-up words used as placeholders for insults.
INSULTS = ["grobnak", "snörgle"]


def random_sentences(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        " ".join(rng.choices(VOCABULARY, k=rng.randint(4, 12))).capitalize() + "."
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark) -> ToxicityModel:
    texts = [random_sentences(10, n) for n in range(240)]
    for n in range(0, 240, 3):
        texts[n][n % 10] = texts[n][n % 10].replace(" ", f" {INSULTS[n % 2]} ", 1)
    labels = make_df(
        spark, [(n, None, int(n % 3 == 0)) for n in range(240)], LABEL_SCHEMA
    )
    return train_toxicity_model(make_df(spark, enumerate(map(" ".join, texts))), labels)


def test_learns_toxic_sentences_from_document_labels(spark, toxicity_model):
    clean = " ".join(random_sentences(5, "new"))
    toxic = [f"İİ, {INSULTS[1].upper()}!", f"you {INSULTS[0]}"]
    texts = [
        clean,
        f"😀 {clean} {toxic[0]} {clean}\n  {toxic[1]}\n{clean}",
        f"{clean} " * 2_000 + toxic[1],
    ]
    rows = (
        score_toxicity(make_df(spark, enumerate(texts)), toxicity_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [row.text[start:end] for start, end, _ in row.offending] for row in rows
    ] == [[], toxic, toxic[1:]]
    assert rows[0].score < 0.05 and rows[1].score > 0.9 and rows[2].score > 0.9


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    text = " ".join([*random_sentences(6, "other"), f"Some {INSULTS[0]}."])
    row = score_toxicity(
        make_df(spark, [(1, text)]), toxicity_model, sentence_threshold=0
    ).first()
    assert len(row.offending) == 7
    assert row.score == pytest.approx(
        1 - np.prod([1 - sentence.score for sentence in row.offending]), rel=1e-12
    )


def test_toxicity_score_is_robust_to_document_length(spark, toxicity_model):
    long_text = " ".join(random_sentences(50, "book") * 4_000)
    # A plain noisy-or over this many clean sentences would give a toxicity score close to 1.
    assert 200_000 * np.logaddexp(0, toxicity_model.bias) > 3
    docs = make_df(
        spark, enumerate([long_text, f"{long_text} You {INSULTS[0]}. {long_text}"])
    )
    clean, toxic = (
        score_toxicity(docs, toxicity_model).drop("text").orderBy("doc_id").collect()
    )
    assert clean.score < 0.05 and clean.offending == []
    assert toxic.score > 0.9 and len(toxic.offending) == 1


def test_oversized_training_document_does_not_drop_cues(spark):
    texts = [
        " ".join([*random_sentences(10, n), INSULTS[0] * (n % 3 == 0)])
        for n in range(90)
    ] + [f"{INSULTS[0]}! " * 5_000]
    docs = make_df(spark, enumerate(texts))
    labels = make_df(spark, [(n, 0, int(n % 3 == 0)) for n in range(91)], LABEL_SCHEMA)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels, max_occurrences=1_000)
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 3 == 0) for row in scored)
    assert not len(train_toxicity_model(docs, labels, max_occurrences=0).cues)


def test_sharded_quality_model_generalizes_to_unseen_words(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_SHARD", 100)
    styles = [
        str,
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} {word} {word}",
    ]
    texts = [" ".join(map(styles[n % 3], words(40, n))) for n in range(330)]
    docs = make_df(spark, enumerate(texts))
    labels = make_df(spark, [(n, int(n % 3 == 0), 0) for n in range(300)], LABEL_SCHEMA)
    held_out = score_quality(
        docs.filter("doc_id >= 300"), train_quality_model(docs, labels)
    ).collect()
    assert all((row.score > 0.5) == (row.doc_id % 3 == 0) for row in held_out)


def test_ftrl_updates_match_hand_computed_values():
    ftrl = FtrlConfig(alpha=1, beta=1, l1=0.2, l2=0)
    state = np.zeros((2, 3))
    indices = np.array([0, 1])
    ftrl.update(state, indices, np.array([1, 0.2]), 1)
    assert ftrl.weights(state).tolist() == pytest.approx(
        [(0.5 - 0.2) / (1 + 0.5), 0, 0]
    )
    ftrl.update(state, indices[:1], np.array([1.0]), 0)
    gradient = 1 / (1 + np.exp(-0.2))
    gradient_norm = np.sqrt(0.25 + gradient**2)
    assert state[:, 0].tolist() == pytest.approx(
        [-0.5 + gradient - (gradient_norm - 0.5) * 0.2, gradient_norm**2]
    )


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = make_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (3, None),
            (4, "d"),
            (5, "e"),
            (None, "f"),
            (6, "g"),
        ],
    )
    labels = [
        (1, 0, 0),
        (2, 1, 0),
        (3, 0, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 7, 0),
        (None, 1, 0),
        (6, 0, 0),
        (9, 1, 0),
    ]
    labels = make_df(spark, labels, LABEL_SCHEMA)
    assert sorted(
        map(tuple, sample_labelled_documents(docs, labels, "quality").collect())
    ) == [("", 0), ("a", 1), ("g", 0)]
    assert (
        sample_labelled_documents(docs, labels, "quality", max_examples=1).count() == 1
    )


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_quality_model, score_quality), (train_toxicity_model, score_toxicity)],
)
def test_training_and_scoring_handle_edge_case_rows(spark, train, score):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "one")]
    docs = corpus.with_clashing_columns(make_df(spark, rows), "score").withColumn(
        "label", F.lit("own")
    )
    model = train(
        docs,
        make_df(
            spark,
            [(n, n % 2, n % 2) for n in range(len(EDGE_CASE_TEXTS))],
            LABEL_SCHEMA,
        ),
    )
    scored = corpus.assert_clashing_columns_survive(score(docs, model))
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert (
        len({(row.text or "", row.score) for row in scored}) == len(EDGE_CASE_TEXTS) - 1
    )
    assert score(make_df(spark, []), model).collect() == []


def test_models_handle_empty_or_single_class_training_data(spark):
    empty_inputs = (make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    docs = make_df(spark, [(1, "Some text.")])
    assert score_quality(docs, train_quality_model(*empty_inputs)).first().score == 0.5
    assert (
        score_toxicity(docs, train_toxicity_model(*empty_inputs)).first().score < 1e-9
    )
    assert (
        score_toxicity(
            docs, train_toxicity_model(docs, make_df(spark, [(1, 1, 1)], LABEL_SCHEMA))
        )
        .first()
        .score
        == 1
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_recall"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.9),
        (queries.toxicity_scores, "toxic", 3, 1, 0.6),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_data, tmp_path, query, label, folds, fold, least_recall
):
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    }
    rows = sorted(query(spark, sample_data).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    recalls = [
        np.mean(
            [pred == value for n, pred in held_out.items() if true_labels[n] == value]
        )
        for value in (0, 1)
    ]
    assert min(recalls) >= least_recall and max(recalls) >= 0.97

    flipped = {
        "doc_id": list(true_labels),
        label: [value ^ (n in held_out) for n, value in true_labels.items()],
    }
    pq.write_table(pa.table(flipped), tmp_path / "labels.parquet")
    texts = pq.read_table(
        f"{sample_data}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    rerun_rows = sorted(query(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-9
    )
