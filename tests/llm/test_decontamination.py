"""Test benchmark decontamination against brute-force containment over all document-item pairs."""

import random

import pytest
import regex

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    ContainmentRule,
    find_contained_items,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, make_df, words

ITEM_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


@pytest.mark.parametrize("huge", [False, True])
def test_finds_contained_items_of_any_length(spark, request, monkeypatch, huge):
    if huge:
        request.getfixturevalue("split_hot_groups")
        monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 0)
    rng = random.Random(3)
    items = [
        words(length, length) for length in (3, 5, 6, 8, 12, 19, 20, 35, 36, 68, 300)
    ]
    excerpts = [
        item[: round(len(item) * rng.uniform(0.6, 1.05))]
        for item in items
        for _ in range(12)
    ]
    texts = [
        f"{random_text(rng.randrange(50), n)} {' '.join(excerpt)} {random_text(9, -n)}"
        for n, excerpt in enumerate(excerpts, 1_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(items[0]),
        f"{random_text(100_000, 'long')} {', '.join(items[4]).upper()}!",
    ]
    item_texts = [*map(" ".join, items), *EDGE_CASE_TEXTS]

    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, item_texts))
        if item_shingles
        and 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles)
    ]
    matches_df = find_contained_items(
        make_df(spark, enumerate(texts)),
        make_df(spark, enumerate(item_texts), ITEM_SCHEMA),
    )
    assert sorted(map(tuple, matches_df.collect())) == expected
    assert {0.75, 1.0} <= {containment for *_, containment in expected}


def test_shared_template_does_not_cause_join_explosion(spark):
    template = random_text(30, "template")
    items = [f"{template} {random_text(15, n)}" for n in range(200)]
    # Item 200 consists almost entirely of the template, so it matches every document.
    benchmark = make_df(
        spark, [*enumerate(items), (200, f"{template} why")], ITEM_SCHEMA
    )
    docs = make_df(
        spark,
        [
            (n, items[n] if n % 50 == 0 else f"{template} {random_text(40, -n)}")
            for n in range(200)
        ],
    )
    expected = [(n, n) for n in range(0, 200, 50)] + [(n, 200) for n in range(200)]
    assert sorted(
        row[:2] for row in find_contained_items(docs, benchmark).collect()
    ) == sorted(expected)

    item_signatures = decontamination._build_item_signatures(
        benchmark, ContainmentRule()
    ).collect()
    hashes = [value for item in item_signatures for value in item.signature]
    assert len(hashes) == len(set(hashes))


def test_handles_ties_null_ids_duplicates_and_extra_columns(spark):
    item = random_text(20, "item")
    clean = random_text(60, "clean")
    benchmark = make_df(
        spark, [(9, item), (9, item), (4, item), (None, None)], ITEM_SCHEMA
    )
    docs = make_df(
        spark,
        [
            (1, f"Quiz: {item}"),
            (1, f"Quiz: {item}"),
            (1, clean),
            (None, item),
            (None, None),
        ],
    )
    flagged_df = flag_contaminated(
        corpus.with_clashing_columns(docs, "item_id", "contaminated"), benchmark
    )
    actual = [
        (r.doc_id, r.contaminated, r.n_items, r.item_id)
        for r in corpus.assert_clashing_columns_survive(flagged_df)
    ]
    expected = [
        (1, False, 0, None),
        (1, True, 2, 4),
        (1, True, 2, 4),
        (None, False, 0, None),
        (None, True, 2, 4),
    ]
    assert sorted(actual, key=str) == expected
    clean_rows = corpus.assert_clashing_columns_survive(
        drop_contaminated(corpus.with_clashing_columns(docs), benchmark)
    )
    assert sorted((row[:2] for row in clean_rows), key=str) == [
        (1, clean),
        (None, None),
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, random_text(20, "text"))]
    assert (
        drop_contaminated(
            make_df(spark, []), make_df(spark, rows, ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_df(spark, rows), make_df(spark, [], ITEM_SCHEMA)
        ).collect()
        == rows
    )


def test_query_matches_reference_sql(spark, sample_data):
    corpus.assert_matches_sql(queries.benchmark_contamination, spark, sample_data)
