"""Locality-sensitive hashing with 2-stable projections and multi-probe bucket ordering.

The hash family follows Datar et al. (2004), and the probe order follows Lv et al., "Multi-Probe LSH" (2007).
"""

from bisect import bisect_left
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tallyhouse.llm.textblocks import splitmix64

_MAX_PROJECTIONS = 31
# Slot width, as a multiple of the 90th-percentile distance between queries and their true neighbours.
_BUCKET_WIDTH = 2.5


@dataclass(frozen=True)
class HashTables:
    """A set of ``tables`` hash functions, each quantising ``projections`` random projections into ``width``-wide slots."""

    dimensions: int
    tables: int
    projections: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    @cached_property
    def _lines(self) -> np.ndarray:
        shape = self.tables, _MAX_PROJECTIONS, self.dimensions
        return (
            np.random.default_rng([self.seed, 0]).standard_normal(shape)[
                :, : self.projections
            ]
            / self.width
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        return np.random.default_rng([self.seed, 1]).random(
            (self.tables, _MAX_PROJECTIONS)
        )[:, : self.projections]

    @cached_property
    def _steps(self) -> np.ndarray:
        """The bucket id increment between adjacent slots of each projection."""
        return splitmix64(np.arange(self.projections)).view(np.int64)

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots, slot_offsets = np.divmod(
            np.tensordot(points, self._lines, (1, 2)) + self._shifts, 1
        )
        return slots.astype(np.int64) @ self._steps, slot_offsets

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket id of each point (row) in each table (column)."""
        return self._locate(points)[0]

    def probe_sequences(self, points: np.ndarray) -> np.ndarray:
        """Return up to ``probes`` buckets per point and table, with the most likely to contain a neighbour first.

        Each probe moves to an adjacent slot in some of the projections. Its hit probability decreases with the sum of
        squared distances to the boundaries crossed, so the best probes can be built one projection at a time.
        """
        base_buckets, slot_offsets = self._locate(points)
        buckets = base_buckets[..., None]
        costs = np.zeros((*base_buckets.shape, 1))
        for projection, step in enumerate(self._steps):
            offset = slot_offsets[..., projection, None]
            buckets = np.concatenate([buckets, buckets - step, buckets + step], axis=-1)
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=-1
            )
            top_indices = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            buckets = np.take_along_axis(buckets, top_indices, -1)
            costs = np.take_along_axis(costs, top_indices, -1)
        return buckets

    def tuned(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> "HashTables":
        """Return tables that reach ``recall`` with the most projections, then the fewest probes (up to ``self.probes``).

        ``neighbours[i]`` is a true neighbour of ``queries[query_indices[i]]``. With zero projections all points share
        one bucket, so any recall target is achievable.
        """
        p90_distance = np.quantile(
            np.linalg.norm(neighbours - queries[query_indices], axis=1), 0.9
        )
        scaled_tables = replace(self, width=_BUCKET_WIDTH * max(p90_distance, 1e-6))

        def count_required_probes(projections: int) -> float:
            trial_tables = replace(scaled_tables, projections=projections)
            sequences = trial_tables.probe_sequences(queries)
            neighbour_buckets = trial_tables.buckets(neighbours)
            hit_mask = np.array(
                [
                    (sequences[query_index] == buckets[:, None]).any(axis=0)
                    for query_index, buckets in zip(query_indices, neighbour_buckets)
                ]
            )
            first_hit_indices = np.where(
                hit_mask.any(axis=1), hit_mask.argmax(axis=1), self.probes
            )
            return np.quantile(first_hit_indices, recall, method="higher") + 1

        first_infeasible = bisect_left(
            range(_MAX_PROJECTIONS + 1),
            True,
            key=lambda projections: count_required_probes(projections) > self.probes,
        )
        return replace(
            scaled_tables,
            projections=first_infeasible - 1,
            probes=int(count_required_probes(first_infeasible - 1)),
        )
