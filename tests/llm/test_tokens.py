"""Test token counts against encoding each full text directly with the tokenizer."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tallyhouse.llm import queries
from tallyhouse.llm.tokens import TokenCountCache, count_tokens
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, make_df

# Synthetic fragments that may produce unexpected token boundaries.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2028\u3000.,;:!?'-_<|>",
    *[
        "  ",
        "the",
        "The",
        "'s",
        "'LL",
        "42",
        "İ",
        "Σ",
        "ß",
        "e\u0301",
        "\u0301",
        "\u0338",
        "\u037e",
        "漢字",
        "😀",
        "\x00",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<s>", "</s>", "▁"],
]


@pytest.fixture(scope="module")
def tokenizers() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


def expected_counts(path: Path, texts: list[str | None]) -> list[tuple[int, int]]:
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        encoded = SentencePieceProcessor(model_file=str(path)).encode(texts)
    else:
        encoded = [
            encoding.ids
            for encoding in Tokenizer.from_file(str(path)).encode_batch(
                texts, add_special_tokens=False
            )
        ]
    return [(len(text.encode()), len(ids)) for text, ids in zip(texts, encoded)]


@pytest.mark.parametrize(
    ("name", "sample"),
    [
        ("word_bpe_49k.json", 500),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 500),
        ("piece_bpe_32k.model", 500),
    ],
)
def test_counts_are_exact_for_edge_case_texts(spark, tokenizers, name, sample):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"{random_text(700, 'long')}. " * 100]
    docs = corpus.with_clashing_columns(
        make_df(spark, [(None, text) for text in texts]), "n_tokens", "n_bytes"
    )
    rows = corpus.assert_clashing_columns_survive(
        count_tokens(docs, str(tokenizers / name), sample)
    )
    assert len(rows) == len(texts)
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected_counts(
        tokenizers / name, [row.text for row in rows]
    )


def test_cache_never_returns_count_for_different_key():
    cache = TokenCountCache(bits=2)
    hashes = np.array([1, 2, 1 << 63, 3 << 62], np.uint64)
    cache.put(hashes, np.array([7, 8, 0, 1_000]))
    assert cache.get(hashes).tolist() == [7, -1, 0, -1]


def test_rejects_tokenizer_without_word_splitting(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        path := str(tmp_path / "whole_texts.json")
    )
    with pytest.raises(ValueError, match="independently"):
        count_tokens(make_df(spark, []), path)


def test_handles_empty_input(spark, tokenizers):
    assert (
        count_tokens(
            make_df(spark, []), str(tokenizers / "word_bpe_49k.json")
        ).collect()
        == []
    )


def test_query_returns_exact_counts_without_shuffle(spark, sample_data, tokenizers):
    texts = (
        pq.read_table(f"{sample_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (size, count, count > 2048)
        for size, count in expected_counts(tokenizers / "word_bpe_49k.json", texts)
    ]
    result = queries.token_counts(spark, sample_data)
    assert [row[1:] for row in sorted(result.collect())] == expected
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
