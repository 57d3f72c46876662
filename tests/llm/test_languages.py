"""Test language identification on synthetic languages and held-out documents."""

import random

import pytest

from tallyhouse.llm import languages, queries
from tallyhouse.llm.languages import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "ka": "ka ki ku ta to na ni ma",
    "sh": "sch ung ei ber ta ö ach lich",
    "ru": "ра то ни ко ва ст ль ом",
}


def generate_text(language: str, count: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (generate_text(language, 100, seed), language)
        for language in SYLLABLES
        for seed in range(1, 20)
    ]
    rows += [
        (generate_text("ka", 100), None),
        (None, "ka"),
        ("123", "digits"),
        (None, "silent"),
    ]
    return train_language_model(
        corpus.with_clashing_columns(make_df(spark, rows, LABELLED_SCHEMA))
    )


def predict_languages(spark, model: LanguageModel, texts: list[str | None]) -> list:
    return (
        identify_languages(make_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_training_ignores_texts_without_letters(model):
    assert model.languages == ("ka", "ru", "sh")


def test_estimates_language_proportions_in_mixed_text(spark, model):
    texts = [
        f"{generate_text('sh', 30)} {generate_text('ka', 70)}",
        f"{generate_text('ka', 20_000)} {generate_text('sh', 30_000)} {generate_text('ru', 50_000)}",
    ]
    bilingual, trilingual = predict_languages(spark, model, texts)
    assert dict(bilingual.languages) == pytest.approx({"ka": 0.7, "sh": 0.3}, abs=0.02)
    assert dict(trilingual.languages) == pytest.approx(
        {"ru": 0.5, "sh": 0.3, "ka": 0.2}, abs=0.02
    )
    assert (trilingual.lang_pred, trilingual.score) == tuple(trilingual.languages[0])


def test_single_foreign_word_does_not_add_second_language(spark, model):
    [row] = predict_languages(
        spark, model, [f"{generate_text('ka', 500).upper()} eiber"]
    )
    assert (row.lang_pred, row.score, list(map(tuple, row.languages))) == (
        "ka",
        1.0,
        [("ka", 1.0)],
    )


def test_unknown_script_gets_low_confidence_prediction(spark, model):
    [row] = predict_languages(spark, model, ["αβγ δεζ ηθι κλμ νξο πρσ"])
    assert row.lang_pred in model.languages and row.score < 0.01 and row.languages == []


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\u0301", "Ⅷ ² _"]
    docs = corpus.with_clashing_columns(
        make_df(spark, [(None, text) for text in texts]), "score", "lang_pred"
    )
    rows = corpus.assert_clashing_columns_survive(identify_languages(docs, model))
    assert len(rows) == len(texts) and len(
        {(row.text, row.lang_pred, row.score) for row in rows}
    ) == len(set(texts))
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (model.languages if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        make_df(spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA)
    )
    [row] = predict_languages(spark, tied_model, ["same words"])
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_handles_empty_inputs(spark, model):
    assert predict_languages(spark, model, []) == []
    [row] = predict_languages(
        spark, train_language_model(make_df(spark, [], LABELLED_SCHEMA)), ["words"]
    )
    assert (row.lang_pred, row.score) == ("und", 0)


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(make_df(spark, [("x", "a"), ("y", "b")], LABELLED_SCHEMA))


def test_accuracy_on_held_out_documents(spark, sample_data):
    result = queries.document_languages(spark, sample_data).filter("held_out")
    rows = result.join(
        queries.read_table(spark, sample_data, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 100 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.98 * len(rows)
