"""Test that each corpus pipeline stage removes exactly the bad data injected for it."""

import pytest

import corpus_pipeline
from tallyhouse.llm.stages import keep_known_languages
from tallyhouse.plans.scratch import spill
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    make_df,
    words,
)

ITEM = random_text(20, "item")
PASSAGE = random_text(60, "passage")
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def make_documents(spark, texts: dict[int, str | None]):
    return make_df(
        spark,
        [
            (n, text, "en", f"src{n % 20}", text and len(text))
            for n, text in texts.items()
        ],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Create a corpus directory with one benchmark item and no documents."""
    path = tmp_path_factory.mktemp("corpus")
    make_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    make_documents(spark, {}).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_injected_cases_are_removed_at_expected_stage(spark, folder):
    clean = {n: random_text(100, n) for n in range(10)} | {
        10: "Short.",
        11: random_text(80_000, "long"),
    }
    injected = {
        20: None,
        21: "1234 5678",
        30: clean[1],
        31: f"{clean[2]} more",
        50: f"{random_text(50, 50)} {ITEM}",
    }
    injected |= {
        40: f"{random_text(50, 40)}\n{PASSAGE}",
        41: f"{PASSAGE} {random_text(50, 41)}",
        42: PASSAGE,
    }
    docs, texts = make_documents(spark, clean | injected), clean | injected
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {30, 31}, {42}, {50}]
    ):
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        if name == "substring_dedup":
            texts |= {40: f"{random_text(50, 40)}\n", 41: random_text(50, 41)}
        docs = spill(stage(spark, docs, folder))
        expected = make_documents(spark, texts)
        assert docs.dtypes == expected.dtypes and sorted(docs.collect()) == sorted(
            expected.collect()
        ), name

    mixture = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert (
        sum(row.tokens_taken for row in mixture)
        == sum(len(text.split()) for text in texts.values()) * 80 // 100
    )
    assert all(row.text == texts[row.doc_id] for row in mixture)


@pytest.mark.parametrize(
    ("name", "survivors"), list(zip(STAGE_NAMES, [9, 9, 19, 19, None]))
)
def test_stage_handles_nulls_duplicates_and_extra_columns(
    spark, folder, name, survivors
):
    rows = [
        (n, text, "en", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "one", None, "src1", 3)]
    docs = corpus.with_clashing_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "'own' score", "'own' n_removed")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    output_rows = corpus.assert_clashing_columns_survive(result)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert {(row.score, row.n_removed) for row in output_rows} == {("own",) * 2}
    assert survivors is None or (len(output_rows), result.columns) == (
        survivors,
        docs.columns,
    )


def test_drops_unknown_script_and_fills_missing_language(spark, folder):
    known_words = words(200, "known")
    rows = [
        (1, " ".join(known_words), "en"),
        (2, " ".join(known_words[::3]), None),
        (3, "αβγ δεζ ηθι κλμ", None),
        (4, "42", None),
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    assert sorted(
        keep_known_languages(spark, docs, folder).select("doc_id", "lang").collect()
    ) == [(1, "en"), (2, "en")]
    assert {
        row.doc_id
        for row in keep_known_languages(
            spark, docs.filter("doc_id > 1"), folder
        ).collect()
    } == {2, 3}


def test_empty_corpus_produces_empty_mixture(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
