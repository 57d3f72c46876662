"""Test source mixing against hand-computed quotas and a sequential scan of each leaf."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import md5

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import MixtureConfig, allocate_token_quotas, mix_sources
from tests.llm import corpus
from tests.llm.corpus import make_df

SOURCE_SCHEMA = "doc_id long, text string, lang string, source string"


def exact_quotas(
    available_tokens: dict[tuple, int],
    config: MixtureConfig,
    budget: Fraction,
    path: tuple = (),
) -> dict[tuple, Fraction]:
    """Compute exact leaf quotas, capping each child at its capacity and redistributing the excess to its siblings."""
    if path in available_tokens:
        return {path: budget}
    capacities, allocations = Counter(), {}
    for leaf, tokens in available_tokens.items():
        if leaf[: len(path)] == path:
            capacities[leaf[: len(path) + 1]] += tokens * config.max_epochs
    while pending := {
        child: config.weights.get(child, 1)
        for child in capacities.keys() - allocations.keys()
    }:
        tokens_per_weight = Fraction(budget - sum(allocations.values())) / sum(
            pending.values()
        )
        capped = {
            child: capacities[child]
            for child, weight in pending.items()
            if capacities[child] <= tokens_per_weight * weight
        }
        allocations |= capped or {
            child: tokens_per_weight * weight for child, weight in pending.items()
        }
    return {
        leaf: q
        for child, allocation in allocations.items()
        for leaf, q in exact_quotas(available_tokens, config, allocation, child).items()
    }


def assert_matches_mixture(
    result: list, rows: list[tuple], config: MixtureConfig, percent: int
) -> None:
    leaves = defaultdict(dict)
    sampled_tokens = Counter()
    for doc_id, text, lang, source in rows:
        if size := len((text or "").encode().split()):
            leaves[config.domains.get(source, "other"), lang, source][doc_id] = size
    for row in result:
        sampled_tokens[row.domain, row.lang, row.source] += row.tokens_taken
    available_tokens = {leaf: sum(sizes.values()) for leaf, sizes in leaves.items()}
    assert sampled_tokens.total() == sum(available_tokens.values()) * percent // 100
    assert all(
        abs(sampled_tokens[leaf] - quota) < 3
        for leaf, quota in exact_quotas(
            available_tokens, config, sampled_tokens.total()
        ).items()
    )

    expected = []
    for leaf, sizes in leaves.items():
        remaining = sampled_tokens[leaf]
        for epoch in range(config.max_epochs):
            for doc_id in sorted(
                sizes, key=lambda n: md5(f"{config.seed}:{epoch}:{n}".encode()).digest()
            ):
                expected += [
                    (doc_id, epoch, sizes[doc_id], min(remaining, sizes[doc_id]))
                ] * (remaining > 0)
                remaining -= sizes[doc_id]
    assert sorted(
        (row.doc_id, row.epoch, row.n_tokens, row.tokens_taken) for row in result
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        # The small source's unused quota goes to its sibling, not to the other language.
        (400, [10, 90, 100, 200]),
        # Both English sources are exhausted, so their unused quota goes to French, not to the other domain.
        (1_000, [10, 100, 390, 500]),
        (3_000, [10, 100, 1_000, 1_890]),
        (10**15, [10, 100, 1_000, 10**14]),
    ],
)
def test_redistributes_unused_quota_to_siblings_first(spark, budget, expected):
    leaves = [
        ["a", "en", "small"],
        ["a", "en", "wide"],
        ["a", "fr", "wide"],
        ["b", "en", "vast"],
        ["c", "en", "banned"],
    ]
    available_tokens = make_df(
        spark,
        zip(leaves, [10, 100, 1_000, 10**14, 50]),
        "leaf array<string>, tokens long",
    )
    quotas = allocate_token_quotas(
        available_tokens, MixtureConfig(weights={("c",): 0}), budget
    )
    assert [row.quota for row in quotas.orderBy("leaf").collect()] == expected


def test_samples_each_leaf_in_seeded_epoch_order(spark, split_hot_groups):
    rng = random.Random(4)
    texts = [
        None,
        "",
        "long " * 30_000,
        *["word " * rng.randrange(1, 400) for _ in range(900)],
    ]
    sources = ["hot", "hot", "hot", "warm", "rare", None]
    rows = [
        (n, text, rng.choice(["en", "en", "fr", None]), rng.choice(sources))
        for n, text in enumerate(texts)
    ]
    weights = {("books",): 6, ("web",): 3, ("web", None): 5, ("web", "en", "warm"): 4}
    config = MixtureConfig(
        {"hot": "web", "warm": "web", "rare": "books"}, weights, max_epochs=3, seed=11
    )
    result = (
        mix_sources(make_df(spark, rows, SOURCE_SCHEMA), config, percent=110)
        .drop("text")
        .collect()
    )
    assert_matches_mixture(result, rows, config, 110)
    assert {row.epoch for row in result} == {0, 1, 2}


def test_handles_null_ids_duplicates_and_extra_columns(spark):
    rows = [
        (1, "a b", "en", "s"),
        (1, "a b", "en", "s"),
        (1, "c", "en", "s"),
        (None, "d e f", None, None),
    ]
    docs = corpus.with_clashing_columns(
        make_df(spark, rows, SOURCE_SCHEMA), "epoch", "domain"
    )
    result = corpus.assert_clashing_columns_survive(
        mix_sources(docs, MixtureConfig(), budget=1_000)
    )
    assert sorted((row.text, row.epoch, row.tokens_taken) for row in result) == [
        ("a b", 0, 2),
        ("c", 0, 1),
        ("d e f", 0, 3),
    ]


def test_handles_empty_input(spark):
    assert (
        mix_sources(make_df(spark, [], SOURCE_SCHEMA), MixtureConfig()).collect() == []
    )


def test_query_uses_production_config(spark, sample_data):
    columns = pq.read_table(
        f"{sample_data}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    result = queries.source_mixture(spark, sample_data).collect()
    assert_matches_mixture(
        result,
        list(zip(*columns.to_pydict().values())),
        queries.MIXTURE_CONFIG,
        queries.MIXTURE_PERCENT,
    )
