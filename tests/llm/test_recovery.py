"""Test that operators return the same rows when their shuffle files are lost during execution."""

import numpy as np
import pytest

from tallyhouse.llm.decontamination import find_contained_items
from tallyhouse.llm.mixing import MixtureConfig, mix_sources
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import DOCUMENT_SCHEMA, random_text, make_df
from tests.support.losses import losing_shuffles

pytestmark = pytest.mark.usefixtures("split_hot_groups")

ITEM = random_text(20, "item")
OWN_WORDS = 50
COUNT = 90
CONTAMINATED_TEXT = f"{random_text(60, 'copied')} {ITEM}"


@pytest.fixture
def docs(spark):
    """Build documents where every third contains `ITEM` and duplicates the first except for a unique last word."""
    texts = [
        random_text(OWN_WORDS, n) if n % 3 else f"{CONTAMINATED_TEXT} {n}"
        for n in range(COUNT)
    ]
    return make_df(
        spark,
        [(n, text, "en", f"src{n % 2}", len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def test_near_duplicate_grouping_recovers_from_shuffle_loss(spark, docs):
    with losing_shuffles(spark):
        groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert sorted(groups) == [(n, n if n % 3 else 0) for n in range(COUNT)]


def test_substring_deduplication_recovers_from_shuffle_loss(spark, docs):
    with losing_shuffles(spark):
        deduplicated = (
            remove_repeated_substrings(docs).select("doc_id", "text").collect()
        )
    assert sorted(deduplicated) == [
        (n, random_text(OWN_WORDS, n) if n % 3 else str(n)) for n in range(COUNT)
    ]


def test_decontamination_recovers_from_shuffle_loss(spark, docs):
    with losing_shuffles(spark):
        matches = find_contained_items(
            docs, make_df(spark, [(7, ITEM)], "item_id long, text string")
        ).collect()
    assert sorted(matches) == [(n, 7, 1.0) for n in range(0, COUNT, 3)]


def test_source_mixing_recovers_from_shuffle_loss(spark, docs):
    config = MixtureConfig(max_epochs=2)
    with losing_shuffles(spark):
        mixture = mix_sources(docs, config, percent=150).collect()
    assert sorted(mixture) == sorted(mix_sources(docs, config, percent=150).collect())


def test_nearest_neighbour_search_recovers_from_shuffle_loss(spark):
    points = np.random.default_rng(4).normal(size=(400, 8)).tolist()
    vectors = make_df(spark, enumerate(points), "vec_id long, embedding array<float>")
    with losing_shuffles(spark):
        neighbours = nearest_neighbours(vectors, vectors, 5).collect()
    assert sorted(neighbours) == sorted(
        nearest_neighbours(vectors, vectors, 5).collect()
    )
