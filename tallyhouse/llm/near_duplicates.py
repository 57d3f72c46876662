"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate graphs.

Identical shingle sets are first deduplicated into one node. The members of each bucket are then compared with a single
centre, so a bucket of n members costs n - 1 comparisons. This finds nearly all edges, but misses pairs that match
each other and not the centre.

Members of buckets that still span multiple components therefore go through an exact pass. They are rebucketed by
their rarest shingles, at least one of which any matching pair must share, and new centres are selected iteratively
until each bucket has a single component. Comparisons are skipped within a component and when shingle counts rule out
a match. This avoids all-pairs comparison for both large near-duplicate clusters and unrelated texts sharing a passage.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import document_key, limit_per_group, doc_id_from_key
from tallyhouse.llm.minhash import MinHashConfig
from tallyhouse.llm.tasks import with_arrow_columns
from tallyhouse.plans.graphs import connected_components
from tallyhouse.plans.joins import salted_join, unique_column_name
from tallyhouse.plans.scratch import Store, materialize_if_shuffled, spill, workspace

# Centres per bucket in each round after the first. For limits up to 1,000, Spark selects them before the shuffle.
_LATER_ROUND_CENTRES = 256
_LINKS_PER_TASK = 1_000_000
_SETS_PER_BATCH = 256


def near_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    A component contains documents that match directly or transitively. Its id is its smallest ``doc_id``, and that
    document is kept as the representative. Null texts and texts with no words never match.

    Rows with the same id and text count as one document and get identical results. Null ids sort last, and a hash
    of the text breaks ties between equal ids. Memory use per task is proportional to its longest text.
    """
    return _find_representatives(materialize_if_shuffled(docs), similarity).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        doc_id_from_key(F.col("keeper")).alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that `near_duplicate_groups` keeps."""
    docs = materialize_if_shuffled(docs)
    key_col = unique_column_name(docs, "key")
    representative_keys = (
        _find_representatives(docs, similarity)
        .filter("key = keeper")
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    return (
        limit_per_group(docs.withColumn(key_col, document_key()), 1, [key_col])
        .join(representative_keys, key_col)
        .drop(key_col)
    )


def _find_representatives(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and the key of its component's representative (``keeper``)."""
    texts = docs.select(document_key().alias("key"), "text")
    with workspace(docs.sparkSession) as store:
        schema = "size long, fingerprint binary, buckets array<long>"
        sketches = store(
            with_arrow_columns(texts, similarity.sketch, schema, F.col("text")).drop(
                "text"
            )
        )
        distinct_sets = sketches.filter("size > 0").groupBy("fingerprint", "size")
        distinct_sets = distinct_sets.agg(
            F.min("key").alias("key"), F.first("buckets").alias("buckets")
        )
        nodes = store(distinct_sets.withColumn("node", F.monotonically_increasing_id()))

        memberships = _build_bucket_memberships(nodes, store)
        candidate_nodes = nodes.join(
            memberships.select("node").distinct(), "node"
        ).select("key", "node")
        candidates = store(
            texts.join(candidate_nodes, "key")
            .groupBy("key", "node")
            .agg(F.first("text").alias("text"))
        )
        components = _resolve_components(
            memberships, candidates.select("node", "text"), similarity, store
        )

        matched_nodes = store(
            nodes.join(components, "node").select("node", "component", "key")
        )
        representatives = matched_nodes.groupBy("component").agg(
            F.min("key").alias("keeper")
        )
        node_representatives = salted_join(
            matched_nodes.select("node", "component"), representatives, ["component"]
        )
        set_representatives = nodes.join(node_representatives, "node", "left").select(
            "fingerprint", F.coalesce("keeper", "key").alias("keeper")
        )
        result = salted_join(
            sketches.drop("buckets"), set_representatives, ["fingerprint"], "left"
        )
        return spill(
            result.select("key", "size", F.coalesce("keeper", "key").alias("keeper"))
        )


def _build_bucket_memberships(nodes: DataFrame, store: Store) -> DataFrame:
    """Return one membership row per node and bucket, excluding singleton buckets.

    Each row includes the node's ``component``, that component's node count (``family``), an upper bound on the
    shingle overlap with any match found in this bucket (``shared``), and the total size of the node's buckets
    (``company``), which is largest for the most typical text in a cluster.
    """
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    candidate_nodes = salted_join(members, shared_buckets, ["bucket"]).groupBy("node")
    candidate_nodes = candidate_nodes.agg(
        F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    initial_columns = {
        "shared": F.col("size"),
        "component": F.col("node"),
        "family": F.lit(1).cast("long"),
    }
    memberships = candidate_nodes.join(
        nodes.select("node", "size"), "node"
    ).withColumns(initial_columns)
    return store(memberships.withColumn("bucket", F.explode("buckets")).drop("buckets"))


def _resolve_components(
    memberships: DataFrame, texts: DataFrame, similarity: MinHashConfig, store: Store
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one verified edge."""

    def run_matching_round(
        memberships: DataFrame, components: DataFrame, centres_per_bucket: int
    ) -> tuple[DataFrame, DataFrame]:
        assignments = store(
            _assign_bucket_centres(memberships, centres_per_bucket, similarity)
        )
        candidate_edges = store(
            assignments.select("node", F.explode("partners").alias("centre")).distinct()
        )
        verified_edges = store(
            _verify_candidate_edges(candidate_edges, texts, similarity)
        )
        memberships = assignments.filter("NOT is_centre").drop("partners", "is_centre")
        if not verified_edges.isEmpty():
            components = store(
                _find_connected_components(verified_edges.union(components))
            )
            memberships = store(_with_components(memberships, components))
        return (
            store(_filter_unresolved_memberships(memberships, similarity)),
            components,
        )

    memberships, components = run_matching_round(
        memberships, memberships.select("node", "component").limit(0), 1
    )
    if not memberships.isEmpty():
        memberships = store(
            _filter_unresolved_memberships(
                store(
                    _rebucket_by_rare_shingles(memberships, texts, similarity, store)
                ),
                similarity,
            )
        )
    while not memberships.isEmpty():
        memberships, components = run_matching_round(
            memberships, components, _LATER_ROUND_CENTRES
        )
    return components


def _meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, similarity: MinHashConfig
) -> Column:
    """Check whether sets of these sizes with ``overlap`` shingles in common meet the Jaccard threshold."""
    return 100 * overlap >= similarity.percent * (size + other_size - overlap)


def _assign_bucket_centres(
    memberships: DataFrame, centres_per_bucket: int, similarity: MinHashConfig
) -> DataFrame:
    """Add an ``is_centre`` flag and ``partners``, the earlier-ranked centres each member must be compared with.

    Small components rank first, so members of a large component never need to become centres.
    """
    sort_key = F.struct("family", (-F.col("company")).alias("solitude"), "node")
    ranked = memberships.withColumn(
        "place", F.row_number().over(Window.partitionBy("bucket").orderBy(sort_key))
    )
    centres = ranked.filter(F.col("place") <= centres_per_bucket).groupBy("bucket")
    centres = centres.agg(
        F.collect_list(
            F.struct(sort_key.alias("turn"), "size", "shared", "component")
        ).alias("centres")
    )

    def should_compare(centre: Column) -> Column:
        can_match = _meets_similarity_threshold(
            F.least("shared", centre["shared"]),
            F.col("size"),
            centre["size"],
            similarity,
        )
        return (
            (centre["component"] != F.col("component"))
            & can_match
            & (centre["turn"] < sort_key)
        )

    return salted_join(memberships, centres, ["bucket"]).select(
        *memberships.columns,
        F.filter("centres", should_compare)["turn"]["node"].alias("partners"),
        F.array_contains("centres.turn.node", F.col("node")).alias("is_centre"),
    )


def _verify_candidate_edges(
    edges: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    # Force a sort-merge join: repeated centre texts compress so well that they can look small enough to broadcast.
    texts = texts.hint("merge")
    pairs = salted_join(edges, texts.toDF("centre", "centre_text"), ["centre"]).join(
        texts, "node"
    )
    compared_pairs = with_arrow_columns(
        pairs, similarity.confirm, "linked boolean", F.col("text"), F.col("centre_text")
    )
    return compared_pairs.filter("linked").select("node", "centre")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components, merging within each partition first to avoid most global iterations."""
    partitioned_edges = edges.repartition(ceil(edges.count() / _LINKS_PER_TASK))
    return connected_components(
        partitioned_edges.mapInArrow(_find_local_components, "node long, root long")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *[[column.to_numpy() for column in batch.columns] for batch in batches],
        ]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _with_components(memberships: DataFrame, components: DataFrame) -> DataFrame:
    component_sizes = components.groupBy("component").agg(F.count("*").alias("family"))
    joined = memberships.drop("component", "family").join(
        salted_join(components, component_sizes, ["component"]), "node", "left"
    )
    return joined.withColumns(
        {
            "component": F.coalesce("component", "node"),
            "family": F.coalesce("family", F.lit(1)),
        }
    )


def _filter_unresolved_memberships(
    memberships: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Keep memberships whose bucket spans multiple components and contains a set small enough to match."""
    has_multiple_components = (F.min("component") != F.max("component")).alias("mixed")
    buckets = (
        memberships.groupBy("bucket")
        .agg(has_multiple_components, F.min("size").alias("smallest"))
        .filter("mixed")
    )
    can_match = _meets_similarity_threshold(
        F.col("shared"), F.col("size"), F.col("smallest"), similarity
    )
    return (
        salted_join(memberships, buckets, ["bucket"])
        .filter(can_match)
        .select(*memberships.columns)
    )


def _rebucket_by_rare_shingles(
    memberships: DataFrame, texts: DataFrame, similarity: MinHashConfig, store: Store
) -> DataFrame:
    """Rebucket the same nodes by shingle, using the prefix filter of Xiao et al. (2008).

    Two sets are paired on their rarest shared shingle, so any other shingle they share is more frequent. A node is
    therefore assigned to a shingle's bucket only if enough of its shingles are at least as frequent. Texts made up
    mostly of unique shingles get no bucket.
    """
    nodes = store(memberships.drop("bucket", "shared").distinct())
    node_shingles = nodes.select("node", "component").join(texts, "node")
    node_shingles = store(
        node_shingles.mapInArrow(
            partial(_emit_shingles, similarity),
            "node long, component long, bucket long",
        )
    )
    has_multiple_components = (F.min("component") != F.max("component")).alias("mixed")
    shingle_counts = (
        node_shingles.groupBy("bucket")
        .agg(F.count("*").alias("holders"), has_multiple_components)
        .filter("mixed")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    ranked = salted_join(node_shingles.drop("component"), shingle_counts, ["bucket"])
    ranked = ranked.select(
        "node",
        "bucket",
        F.row_number().over(frequency_window).cast("long").alias("shared"),
    )
    return ranked.join(nodes, "node").filter(
        _meets_similarity_threshold(
            F.col("shared"), F.col("size"), F.col("shared"), similarity
        )
    )


def _emit_shingles(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_BATCH):
            chunk = batch.slice(start, _SETS_PER_BATCH)
            shingle_sets = list(similarity.sets(chunk["text"]))
            repeated_rows = chunk.drop_columns("text").take(
                np.repeat(np.arange(len(chunk)), list(map(len, shingle_sets)))
            )
            yield repeated_rows.append_column(
                "bucket", np.concatenate(shingle_sets).view(np.int64)
            )
