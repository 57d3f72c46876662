"""Duplicate postings and overlap across sources.

Each source is treated as a set of items, the distinct contents of its live postings. Items that occur in
exactly the same sources contribute identically to every overlap, so they are collapsed into one weighted item
before any pairwise comparison. A thousand copies of the same ledger then need only one item each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import value_at_max_weight
from tallyhouse.functions.digests import content_digest, multiset_digest
from tallyhouse.functions.postings import is_live
from tallyhouse.operators.reports.current import with_labels
from tallyhouse.plans.graphs import connected_components
from tallyhouse.plans.groups import running, total
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.pairs import (
    Blocks,
    chunk_groups,
    explode_pairs,
    has_multiple_values,
    many_to_many_join,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import CONTENT_COLUMNS


def cross_source_duplicates(sources: DataFrame, content: DataFrame) -> DataFrame:
    """Return posting contents that are live under multiple labels, with those labels and the total copy count.

    Most contents occur in only one source. These are filtered out by hash, so only the rest are joined to their
    labels and compared in full.
    """
    live = content.filter(is_live()).select(
        "source_id", *CONTENT_COLUMNS, F.xxhash64(*CONTENT_COLUMNS).alias("hash")
    )
    hashes = live.groupBy("hash").agg(
        (F.min("source_id") != F.max("source_id")).alias("shared")
    )
    candidates = lookup_join(
        live, hashes.filter("shared").select("hash"), ["hash"], "left_semi"
    )
    per_label = (
        with_labels(candidates, sources)
        .groupBy(*CONTENT_COLUMNS, "ledger_label")
        .count()
    )
    per_content = per_label.groupBy(*CONTENT_COLUMNS).agg(
        F.sort_array(F.collect_list("ledger_label")).alias("labels"),
        F.count("*").alias("label_count"),
        F.sum("count").alias("copies"),
    )
    return per_content.filter(F.col("label_count") > 1)


def build_content_sets(content: DataFrame) -> DataFrame:
    """Return the distinct (``source_id``, ``item``) pairs of live postings, where ``item`` is the content digest."""
    return materialize(
        content.filter(is_live())
        .select("source_id", content_digest().alias("item"))
        .distinct()
    )


def compute_set_sizes(sets: DataFrame) -> DataFrame:
    """Return the item count (``size``) for each ``source_id``."""
    return sets.groupBy("source_id").agg(F.count("*").alias("size"))


def find_shared_items(sets: DataFrame) -> DataFrame:
    """Return the items that occur in multiple sources, with the source count as ``holders``.

    Items with the same set of sources are collapsed into one representative, with their count as ``weight``.
    """
    items = sets.groupBy("item").agg(
        F.count("*").alias("holders"), multiset_digest("source_id").alias("held_by")
    )
    representatives = (
        items.filter(F.col("holders") > 1)
        .groupBy("held_by", "holders")
        .agg(F.min("item").alias("item"), F.count("*").alias("weight"))
    )
    return materialize(lookup_join(sets, representatives.drop("held_by"), ["item"]))


def count_intersections(sets: DataFrame) -> DataFrame:
    """Return ``source_a``, ``source_b`` and their ``shared`` item count for every overlapping pair of sources."""
    chunks = chunk_groups(find_shared_items(sets), ["item", "weight"], ["source_id"])
    left, right = (chunks.toDF("item", "weight", f"{side}_no", side) for side in "ab")
    # Pair each chunk with itself and all earlier ones, so a frequent item's tiles are built in one task per chunk.
    replicated = right.withColumn("a_no", F.explode(F.sequence(F.lit(0), "b_no")))
    tiles = left.join(replicated, ["item", "weight", "a_no"])
    pairs = explode_pairs(tiles, "a", "b").filter("a.source_id < b.source_id")
    return pairs.groupBy(
        F.col("a.source_id").alias("source_a"), F.col("b.source_id").alias("source_b")
    ).agg(F.sum("weight").alias("shared"))


def enrich_source_pairs(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes`` (one row per source) to both sides of each pair, suffixing columns with ``_a`` and ``_b``."""
    for side in "ab":
        names = [
            f"source_{side}" if name == "source_id" else f"{name}_{side}"
            for name in attributes.columns
        ]
        pairs = lookup_join(pairs, attributes.toDF(*names), [f"source_{side}"])
    return pairs


def source_overlap(content: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity and containment for every pair of sources that share an item."""
    sets = build_content_sets(content)
    shared = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return enrich_source_pairs(
        count_intersections(sets), compute_set_sizes(sets)
    ).select(
        "source_a",
        "source_b",
        shared,
        size_a,
        size_b,
        (shared / (size_a + size_b - shared)).alias("jaccard"),
        (shared / F.least(size_a, size_b)).alias("containment"),
    )


def overlap_clusters(content: DataFrame) -> DataFrame:
    """Cluster sources, linking two if they share at least half of the smaller one's items.

    Two optimizations avoid an all-pairs comparison on frequent items. First, prefix filtering: a source
    probes only its rarer items, because any half of its items must include one of them. Second, each probe
    is initially checked against only the largest source containing that item, which connects a group of
    copies with one edge per member. The remaining candidates are checked only if they would merge two clusters.
    """
    sets = build_content_sets(content)
    sizes = materialize(compute_set_sizes(sets))
    shared_items = materialize(
        lookup_join(find_shared_items(sets), sizes, ["source_id"])
    )
    by_frequency = running(
        shared_items,
        ["source_id"],
        [F.desc("holders"), "item"],
        covered=total("weight"),
    )
    probes = materialize(by_frequency.filter("2 * covered >= size"))

    largest_sources = shared_items.groupBy("item").agg(
        value_at_max_weight("source_id", "size").alias("other_id")
    )
    initial_clusters = connected_components(
        _verify_candidate_edges(
            lookup_join(probes, largest_sources, ["item"]), shared_items
        )
    )
    cross_cluster_edges = _verify_candidate_edges(
        _find_cross_cluster_pairs(probes, shared_items, initial_clusters), shared_items
    )
    members = _with_cluster(
        sizes, connected_components(initial_clusters.union(cross_cluster_edges))
    )

    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        value_at_max_weight("source_id", "size").alias("fullest"),
    )
    is_largest = (F.col("source_id") == F.col("fullest")).alias("is_fullest")
    return lookup_join(members, clusters, ["cluster_id"]).select(
        "source_id",
        F.col("size").alias("contents"),
        "cluster_id",
        "cluster_size",
        is_largest,
    )


def _with_cluster(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(
        df, components.toDF("source_id", "cluster_id"), ["source_id"], "left"
    )
    return joined.withColumn("cluster_id", F.coalesce("cluster_id", "source_id"))


def _find_cross_cluster_pairs(
    probes: DataFrame, shared_items: DataFrame, components: DataFrame
) -> DataFrame:
    probe_blocks, index_blocks = (
        Blocks(
            _with_cluster(df, components), ["item"], ["cluster_id", "source_id", "size"]
        )
        for df in (probes, shared_items)
    )
    matches = many_to_many_join(
        probe_blocks.named("a"), index_blocks.named("b"), ["item"]
    ).filter(has_multiple_values("a", "b"))
    tiles = index_blocks.fill(probe_blocks.fill(matches, "a"), "b")
    pairs = explode_pairs(tiles, "a", "b").filter(
        "a.cluster_id <> b.cluster_id AND a.size <= b.size"
    )
    return pairs.select("a.source_id", F.col("b.source_id").alias("other_id"))


def _verify_candidate_edges(
    candidates: DataFrame, shared_items: DataFrame
) -> DataFrame:
    """Keep the candidate pairs where ``other_id`` contains at least half of the items of ``source_id``."""
    pairs = (
        candidates.filter("source_id <> other_id")
        .select("source_id", "other_id")
        .distinct()
    )
    other_items = shared_items.select(F.col("source_id").alias("other_id"), "item")
    common_items = lookup_join(
        lookup_join(shared_items, pairs, ["source_id"]),
        other_items,
        ["other_id", "item"],
    )
    overlaps = common_items.groupBy("source_id", "other_id", "size").agg(
        F.sum("weight").alias("shared")
    )
    return overlaps.filter("2 * shared >= size").select("source_id", "other_id")
