"""Compute word shingle sets and one-permutation MinHash signatures for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.tasks import Columns
from tallyhouse.llm.textblocks import (
    counts_to_offsets,
    enumerate_groups,
    splitmix64,
    rolling_hashes,
    flag_run_starts,
    iter_text_blocks,
    top_bits,
)

_HASH_BASE = 0xD1342543DE82EF95
_SIGNATURE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Each text is represented by its distinct shingles of ``shingle_words`` words, after ASCII lowercasing; a shorter
    text is a single shingle. Two texts are near duplicates if their Jaccard similarity is at least ``percent`` percent.
    With the default bands, the probability that a pair shares no bucket is about 2e-6 at exactly 75% similarity and
    5e-9 at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.band_rows) < 1
            or self.percent > 100
        ):
            raise ValueError(f"{self} needs positive numbers and a percentage")

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as 64-bit hashes in ascending order."""
        for _, block in iter_text_blocks(pc.ascii_lower(texts)):
            words = block.words()
            widths = np.clip(words.counts, 1, self.shingle_words)
            shingle_counts = words.counts - widths + 1
            doc_indices, starts = enumerate_groups(shingle_counts)
            hashes = splitmix64(
                rolling_hashes(
                    block.hashes(words),
                    words.bounds[doc_indices] + starts,
                    widths[doc_indices],
                    _HASH_BASE,
                )
            )
            for start, end in pairwise(counts_to_offsets(shingle_counts).tolist()):
                shingles = np.sort(hashes[start:end])
                yield shingles[flag_run_starts(shingles)]

    def sketch(self, texts: pa.Array) -> Iterator[Columns]:
        """Yield each shingle set's ``size`` and, for non-empty sets, a ``fingerprint`` and one LSH bucket per band."""
        num_bins = self.bands * self.band_rows
        for start in range(0, len(texts), _SIGNATURE_BATCH_SIZE):
            batch = texts[start : start + _SIGNATURE_BATCH_SIZE]
            signatures = np.zeros((len(batch), num_bins), np.uint64)
            filled = np.zeros((len(batch), num_bins), bool)
            sizes, fingerprints = [], []
            for row, shingles in enumerate(self.sets(batch)):
                # The hash range is split into equal-width bins, so the first sorted hash in each bin is its minimum.
                bin_ids = top_bits(shingles, 32) * num_bins >> 32
                is_bin_min = flag_run_starts(bin_ids)
                (
                    signatures[row, bin_ids[is_bin_min]],
                    filled[row, bin_ids[is_bin_min]],
                ) = (shingles[is_bin_min], True)
                sizes.append(len(shingles))
                fingerprints.append(
                    blake2b(shingles, digest_size=16).digest()
                    if len(shingles)
                    else None
                )
            densify(signatures, filled)
            buckets = (
                splitmix64(signatures + splitmix64(np.arange(num_bins)))
                .reshape(-1, self.band_rows)
                .sum(axis=1)
                .view(np.int64)
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * self.bands
            yield {
                "size": sizes,
                "fingerprint": fingerprints,
                "buckets": pa.ListArray.from_arrays(offsets, buckets),
            }

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> Iterator[Columns]:
        """Flag each pair of texts as ``linked`` if its exact Jaccard similarity meets the threshold."""
        linked = []
        for left, right in zip(self.sets(left_texts), self.sets(right_texts)):
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            linked.append(
                100 * intersection_size
                >= self.percent * (len(left) + len(right) - intersection_size)
            )
        yield {"linked": linked}


def densify(signatures: np.ndarray, filled: np.ndarray) -> None:
    """Fill each empty bin in place from the first filled bin in its own random probe order.

    This is the optimal densification of Shrivastava (2017). Signatures with no filled bins are left unchanged.
    """
    rows, bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probes in _build_probe_orders(signatures.shape[1]):
        if not len(rows):
            return
        found = filled[rows, probes[bins]]
        signatures[rows[found], bins[found]] = signatures[
            rows[found], probes[bins[found]]
        ]
        rows, bins = rows[~found], bins[~found]


@cache
def _build_probe_orders(bins: int) -> np.ndarray:
    """Return the bin to probe for each attempt (row) and bin (column)."""
    return np.argsort(splitmix64(np.arange(bins * bins)).reshape(bins, bins), axis=0)
