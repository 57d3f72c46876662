"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where the largest inner product is the smallest distance. Each
vector is indexed in a few hash tables, and a query probes each table's buckets in order of estimated hit probability.
Buckets are grouped into cells, which Spark cogroups with the queries that probe them. Cells with many vectors or
probes are split into tiles of bounded size. Each tile ranks its candidates by exact score, and the per-tile top-k
lists are merged for each query, in multiple rounds if there are many.

Bucket granularity and probe count are tuned against brute-force results for a sample of the queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import limit_per_group
from tallyhouse.llm.pstable import HashTables
from tallyhouse.llm.tasks import build_struct_lists, distribute_library
from tallyhouse.llm.textblocks import enumerate_groups, splitmix64, flag_run_starts
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import Store, materialize, spill, workspace

# Target number of vector elements per tile, and the approximate limit on probes per tile.
TILE_NUMBERS = 1 << 21
# Merge fan-in: the approximate number of hit lists merged at a time for one query.
LISTS_PER_MERGE = 1 << 10
_SCORE_BATCH_SIZE = 1 << 20
_QUERY_BATCH_SIZE = 128
_HITS_SCHEMA = "query_id long, hits array<struct<loss: double, vec_id: long>>"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: ``tables`` hash tables, with at most ``max_probes`` buckets probed per query in each.

    The tables are tuned to reach the target ``recall`` on a sample of at most ``tuning_queries`` queries.
    """

    tables: int = 4
    max_probes: int = 256
    recall: float = 0.96
    tuning_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` vectors found for each query.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision inner product, ties go to the
    smaller id, and a query never matches its own id. Queries with fewer than ``k`` LSH candidates fall back to
    brute-force search, so each gets ``k`` results whenever that many exist.

    Rows are ignored if their id is null, or their vector is null, zero or has a null or non-finite element. For
    duplicate ids, only the vector that sorts first is used. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distribute_library(vectors.sparkSession)
    with workspace(vectors.sparkSession) as store:
        vectors, queries = store(
            _limit_duplicate_vectors(_get_valid_vectors(vectors), k)
        ), store(_get_valid_vectors(queries))
        num_vectors, max_norm = vectors.agg(F.count("*"), F.max("length")).first()
        if not num_vectors or queries.isEmpty():
            return _explode_ranked_hits(
                vectors.sparkSession.createDataFrame([], _HITS_SCHEMA)
            )
        dimensions = vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0]
        exact_index = _Index(HashTables(dimensions + 1, 1), max_norm, 1, k)
        tables = _tune_hash_tables(vectors, queries, exact_index, config)
        index = replace(
            exact_index,
            hashing=tables,
            cells=ceil(4 * num_vectors * dimensions / TILE_NUMBERS),
        )

        results = store(_search_index(vectors, queries, index, store)).filter(
            F.size("hits") == k
        )
        fallback_queries = store(
            queries.join(
                results.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti"
            )
        )
        if not fallback_queries.isEmpty():
            results = results.union(
                _search_index(vectors, fallback_queries, exact_index, store)
            )
        return spill(_explode_ranked_hits(results))


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    vectors_with_norm = vectors.select(
        F.col("vec_id").cast("long"), "embedding", norm.alias("length")
    )
    valid_vectors = vectors_with_norm.filter(
        F.col("vec_id").isNotNull()
        & (F.col("length") > 0)
        & (F.col("length") < float("inf"))
    )
    return limit_per_group(valid_vectors, 1, ["vec_id"], ["embedding"])


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per embedding. Identical vectors always tie, so no others can be in a result."""
    return limit_per_group(vectors, k + 1, ["embedding"], ["vec_id"])


def _explode_ranked_hits(results: DataFrame) -> DataFrame:
    hits = results.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.loss AS score"
    )


def _tune_hash_tables(
    vectors: DataFrame, queries: DataFrame, exact_index: "_Index", config: SearchConfig
) -> HashTables:
    sample = (
        queries.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(config.tuning_queries)
        .toArrow()
        .sort_by("vec_id")
    )
    hits = vectors.mapInArrow(partial(exact_index.scan, sample), _HITS_SCHEMA).select(
        "query_id", F.inline("hits")
    )
    ground_truth = limit_per_group(
        hits, exact_index.k, ["query_id"], ["loss", "vec_id"]
    )
    ground_truth = (
        vectors.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )
    if not len(ground_truth):
        return exact_index.hashing
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    untuned_tables = replace(
        exact_index.hashing,
        tables=config.tables,
        probes=config.max_probes,
        seed=config.seed,
    )
    return untuned_tables.tuned(
        exact_index.query_points(sample),
        query_indices,
        exact_index.vector_points(ground_truth),
        config.recall,
    )


def _search_index(
    vectors: DataFrame, queries: DataFrame, index: "_Index", store: Store
) -> DataFrame:
    """Return each query's top ``hits`` from the buckets it probes, best first."""
    vectors = vectors.drop("length")
    queries = queries.drop("length")
    indexed_vectors = vectors.mapInArrow(
        index.file,
        f"{vectors.schema.toDDL()}, homes array<struct<cell: long, bucket: long>>",
    )
    indexed_vectors = store(indexed_vectors).select(
        "vec_id", "embedding", F.inline("homes")
    )
    probes = store(
        queries.mapInArrow(
            index.probe, f"{queries.schema.toDDL()}, cell long, buckets array<long>"
        )
    )

    def count_splits(row_size: Column, output_col: str) -> Column:
        return F.ceil(F.sum(row_size) / TILE_NUMBERS).alias(output_col)

    dimensions = F.lit(index.hashing.dimensions)
    cell_splits = indexed_vectors.groupBy("cell").agg(count_splits(dimensions, "rows"))
    probe_splits = probes.groupBy("cell").agg(
        count_splits(dimensions + F.size("buckets"), "columns")
    )
    cell_splits = materialize(cell_splits.join(probe_splits, "cell"))

    def assign_tiles(df: DataFrame, split_col: str, replicate_col: str) -> DataFrame:
        df = lookup_join(df, cell_splits, ["cell"]).withColumn(
            split_col, F.pmod(F.xxhash64("vec_id"), F.col(split_col))
        )
        return df.withColumn(
            replicate_col, F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        )

    tile_keys = "cell", "rows", "columns"
    cogrouped = (
        assign_tiles(indexed_vectors, "rows", "columns")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(probes, "columns", "rows").groupBy(*tile_keys))
    )
    hit_lists = cogrouped.applyInArrow(
        lambda _, tile_vectors, tile_queries: index.rank_tile(
            tile_vectors, tile_queries
        ),
        _HITS_SCHEMA,
    )

    # A query gets one hit list per vector split of each cell it probes.
    max_lists_per_query = F.least(
        F.sum("rows"), F.max("rows") * index.hashing.tables * index.hashing.probes
    )
    num_groups = cell_splits.agg(max_lists_per_query).first()[0] or 1
    while (num_groups := ceil(num_groups / LISTS_PER_MERGE)) > 1:
        hit_lists = _merge(hit_lists, num_groups, index)
    return _merge(hit_lists, 1, index)


def _merge(lists: DataFrame, shares: int, index: "_Index") -> DataFrame:
    """Hash-partition each query's hit lists into ``shares`` groups and keep the top k distinct hits per group.

    Lists are partitioned by their first hit. A vector is found at most once per table, so few lists share that key.
    """
    merge_group = F.pmod(F.xxhash64(F.get("hits", 0)["vec_id"]), F.lit(shares))
    sorted_hits = F.slice(
        F.sort_array(F.flatten(F.collect_list("hits"))),
        1,
        index.k * index.hashing.tables,
    )
    merged = (
        lists.filter(F.size("hits") > 0)
        .groupBy("query_id", merge_group)
        .agg(sorted_hits.alias("hits"))
    )
    top_ids = F.slice(F.array_distinct("ids"), 1, index.k)
    hits = F.transform(
        top_ids,
        lambda vec_id: F.element_at(
            "hits", F.array_position("ids", vec_id).cast("int")
        ),
    )
    return merged.withColumn("ids", F.col("hits.vec_id")).select(
        "query_id", hits.alias("hits")
    )


@dataclass(frozen=True)
class _Index:
    """Executor-side index operations. ``radius`` bounds the vector norms, and each hash table has ``cells`` cells."""

    hashing: HashTables
    radius: float
    cells: int
    k: int

    def vector_points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Scale vectors into the unit ball, then set the last coordinate so they lie on the unit sphere."""
        points = self._matrix(rows) / self.radius
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points

    def query_points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Normalise queries to unit length, leaving the last coordinate at zero."""
        points = self._matrix(rows)
        return points / np.linalg.norm(points, axis=1, keepdims=True)

    def file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``homes`` column with each vector's cell and bucket in every hash table."""
        for batch in batches:
            buckets = self.hashing.buckets(self.vector_points(batch))[..., None]
            offsets = np.arange(len(batch) + 1) * self.hashing.tables
            assignments = build_struct_lists(
                offsets, cell=self._cells(buckets).ravel(), bucket=buckets.ravel()
            )
            yield batch.append_column("homes", assignments)

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and probed cell, listing the buckets to probe in that cell."""
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                buckets = self.hashing.probe_sequences(self.query_points(chunk))
                query_indices = np.repeat(np.arange(len(chunk)), buckets[0].size)
                cells = self._cells(buckets).ravel()
                order = np.lexsort((cells, query_indices))
                run_starts = np.flatnonzero(
                    flag_run_starts(query_indices) | flag_run_starts(cells[order])
                )
                bucket_lists = pa.ListArray.from_arrays(
                    np.append(run_starts, len(order)).astype(np.int32),
                    buckets.ravel()[order],
                )
                probes = chunk.take(query_indices[run_starts]).append_column(
                    "cell", cells[order][run_starts]
                )
                yield probes.append_column("buckets", bucket_lists)

    def scan(
        self, queries: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find the top hits for a small set of queries by brute-force scan of a partition."""
        top_hits = _TopKHits(
            queries["vec_id"].to_numpy(), self._matrix(queries), self.k
        )
        for batch in batches:
            top_hits.offer(
                np.arange(len(queries)), batch["vec_id"].to_numpy(), self._matrix(batch)
            )
        yield from top_hits.lists().to_batches()

    def rank_tile(self, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's top hits among the tile's vectors in the buckets it probes."""
        top_hits = _TopKHits(
            queries["vec_id"].to_numpy(), self._matrix(queries), self.k
        )
        vectors = vectors.sort_by("bucket")
        ids = vectors["vec_id"].to_numpy()
        matrix = self._matrix(vectors)
        buckets = vectors["bucket"].to_numpy()
        probed_buckets = pc.list_flatten(queries["buckets"]).to_numpy()
        order = np.argsort(probed_buckets)
        query_indices, _ = enumerate_groups(
            pc.list_value_length(queries["buckets"]).to_numpy()
        )
        query_indices = query_indices[order]
        probed_buckets = probed_buckets[order]
        for start, end in pairwise(
            [*np.flatnonzero(flag_run_starts(buckets)), len(buckets)]
        ):
            probe_slice = slice(
                np.searchsorted(probed_buckets, buckets[start]),
                np.searchsorted(probed_buckets, buckets[start], "right"),
            )
            top_hits.offer(
                query_indices[probe_slice], ids[start:end], matrix[start:end]
            )
        return top_hits.lists()

    def _cells(self, buckets: np.ndarray) -> np.ndarray:
        table_indices = np.arange(self.hashing.tables)[:, None]
        return table_indices * self.cells + (
            splitmix64(buckets) % np.uint64(self.cells)
        ).view(np.int64)

    def _matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = np.zeros((len(rows), self.hashing.dimensions))
        value_mask = (
            np.arange(matrix.shape[1])
            < pc.list_value_length(rows["embedding"]).to_numpy()[:, None]
        )
        matrix[value_mask] = pc.list_flatten(rows["embedding"]).to_numpy()
        return matrix


class _TopKHits:
    """Running top-k hits for a set of queries. A hit's loss is its negated score, so the best hit sorts first."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self._query_ids = ids
        self._queries = queries
        self._k = k
        self._losses = np.full((len(ids), k), np.inf)
        self._ids = np.zeros((len(ids), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` against the queries at ``query_indices`` and update their top-k hits."""
        batch_size = max(_SCORE_BATCH_SIZE // (len(ids) + self._k), 1)
        for start in range(0, len(query_indices), batch_size):
            rows = query_indices[start : start + batch_size]
            # Unlike matmul, einsum sums every dot product in the same order, so identical vectors tie exactly.
            losses = -np.einsum("qd,vd->qv", self._queries[rows], vectors)
            losses[self._query_ids[rows, None] == ids] = np.inf
            needs_update = losses.min(axis=1) <= self._losses[rows, -1]
            self._keep_best(rows[needs_update], losses[needs_update], ids)

    def _keep_best(self, rows: np.ndarray, losses: np.ndarray, ids: np.ndarray) -> None:
        ids = np.hstack([self._ids[rows], np.broadcast_to(ids, losses.shape)])
        losses = np.hstack([self._losses[rows], losses])
        candidates = np.nonzero(
            losses <= np.partition(losses, self._k - 1, axis=1)[:, self._k - 1, None]
        )
        order = np.lexsort((ids[candidates], losses[candidates], candidates[0]))
        top_indices = order[
            np.searchsorted(candidates[0], np.arange(len(rows)))[:, None]
            + np.arange(self._k)
        ]
        self._losses[rows], self._ids[rows] = (
            losses[candidates][top_indices],
            ids[candidates][top_indices],
        )

    def lists(self) -> pa.Table:
        """Return the current results as a table of ``query_id`` and ``hits``."""
        is_valid = self._losses < np.inf
        hits = build_struct_lists(
            np.append(0, np.cumsum(is_valid.sum(axis=1))),
            loss=self._losses[is_valid],
            vec_id=self._ids[is_valid],
        )
        return pa.table({"query_id": self._query_ids, "hits": hits})
