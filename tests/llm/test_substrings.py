"""Test substring deduplication against brute-force sliding window counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, substrings
from tallyhouse.llm.documents import WORD_PATTERN
from tallyhouse.llm.substrings import remove_repeated_substrings
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, make_df


def brute_force_deduplicate(rows: list[tuple], width: int) -> Counter:
    tokenized_texts = [re.findall(WORD_PATTERN, text or "") for _, text in rows]
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = Counter()
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_texts, windows):
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return expected


def normalize_results(rows: list) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(re.findall(WORD_PATTERN, row.text or "")),
        )
        for row in rows
    )


@pytest.mark.parametrize(("width", "passes"), [(1, 1), (9, 3)])
def test_matches_brute_force_on_small_vocabulary_with_null_and_duplicate_ids(
    spark, split_hot_groups, width, passes
):
    rng = random.Random(width)
    vocabulary = ["a ", "b\t", "é\r\n", "longer-than-eight-bytes  "]
    rows = [
        (
            rng.choice([n, n, 7, None]),
            "".join(rng.choices(vocabulary, k=rng.randrange(90))),
        )
        for n in range(80)
    ]
    rows += [*rows[:3], *enumerate(EDGE_CASE_TEXTS, 100)]
    assert normalize_results(
        remove_repeated_substrings(make_df(spark, rows), width, passes).collect()
    ) == brute_force_deduplicate(rows, width)


def test_removes_only_repeats_spanning_a_full_window(spark, split_hot_groups):
    long = random_text(35, "long")
    short = random_text(34, "short")
    repeated = random_text(40, "twice")
    texts = [
        f" One\n{long}\n\nTwo  three\t",
        f"Four {long}",
        f"{short} five",
        f"six {short}",
        f"{repeated} x {repeated}",
    ]
    docs = corpus.with_clashing_columns(
        make_df(spark, enumerate([*texts, long.upper(), None, ""])),
        "n_words",
        "removed",
    )
    rows = sorted(
        corpus.assert_clashing_columns_survive(remove_repeated_substrings(docs)),
        key=lambda row: row.doc_id,
    )
    assert [row.text for row in rows] == [
        " One\nTwo  three\t",
        "Four ",
        *texts[2:4],
        "x ",
        long.upper(),
        None,
        "",
    ]
    assert [list(map(tuple, row.removed)) for row in rows[:5]] == [
        [(1, 36)],
        [(1, 36)],
        [],
        [],
        [(0, 40), (41, 81)],
    ]


def test_text_larger_than_block_is_fully_processed(spark):
    suffix = random_text(50, "ending")
    rows = [
        (1, f"{' '.join(map(str, range(400_000)))} {suffix}"),
        (2, suffix),
        (3, "again " * 50_000),
    ]
    result = (
        remove_repeated_substrings(make_df(spark, rows))
        .select("doc_id", "n_words", "n_removed")
        .collect()
    )
    assert sorted(map(tuple, result)) == [
        (1, 400_050, 50),
        (2, 50, 50),
        (3, 50_000, 50_000),
    ]


def test_passage_in_every_document_does_not_cause_bucket_skew(monkeypatch):
    monkeypatch.setattr(substrings, "_COMBINE_BYTES", 2_000)
    ids = np.arange(3_000)
    batch = pa.record_batch(
        {"id": ids, "digest": ids, "text": [random_text(35, "hot")] * len(ids)}
    )
    bucket_sizes = Counter()
    for output_batch in substrings._WindowCounter(35, 1, 16).deal(0, iter([batch])):
        bucket_sizes.update(
            {row["bucket"]: len(row["records"]) for row in output_batch.to_pylist()}
        )
    assert max(bucket_sizes.values()) < 0.15 * bucket_sizes.total()


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(make_df(spark, [])).collect() == []


def test_oversized_bucket_is_counted_in_chunks(monkeypatch):
    monkeypatch.setattr(substrings, "_WINDOWS_AT_ONCE", 100)
    windows = np.zeros(1_000, substrings._WINDOW_DTYPE)
    windows["hash"], windows["place"]["id"] = np.random.default_rng(1).integers(
        1, 900, 1_000
    ), np.arange(1_000)
    windows["hash"][::3] = 0
    input_batches = (
        substrings._pack_records(chunk, np.zeros(len(chunk), np.int64))
        for chunk in np.split(windows, 20)
    )
    output_batches = list(
        substrings._WindowCounter(width=35, passes=1, buckets=4).keep_repeated(
            input_batches
        )
    )
    repeated_ids = np.concatenate(
        [
            substrings._unpack_records(batch, substrings._POSITION_DTYPE)["id"]
            for batch in output_batches
        ]
    )
    hashes = windows["hash"].tolist()
    assert len(output_batches) == 10
    assert sorted(repeated_ids) == [
        position for position, value in enumerate(hashes) if hashes.count(value) > 1
    ]


def test_passage_from_heavily_duplicated_rows_is_removed_from_other_documents(spark):
    passage = random_text(40, "passage")
    unique_text = random_text(40, "own")
    docs = make_df(
        spark,
        [(None, passage)] * 3_000
        + [(1, f"{passage} {unique_text}"), (2, random_text(40, 2))],
    )
    counts = (
        remove_repeated_substrings(docs).groupBy("doc_id", "text").count().collect()
    )
    assert set(counts) == {
        (None, "", 3_000),
        (1, unique_text, 1),
        (2, random_text(40, 2), 1),
    }


def test_query_matches_reference_sql(spark, sample_data):
    corpus.assert_matches_sql(queries.repeated_substrings, spark, sample_data)
