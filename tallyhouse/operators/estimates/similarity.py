"""Near-duplicate source detection at scale, without computing exact pairwise intersections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.consolidation.overlap import (
    build_content_sets,
    enrich_source_pairs,
    count_intersections,
)
from tallyhouse.plans.scratch import materialize

# Two sources become a candidate pair if all MinHash values match in any LSH band. That happens with
# probability 1 - (1 - s ** 3) ** 32 at similarity s: 3% at 0.1, 98.6% at 0.5 and 99.997% at 0.65.
_BANDS = 32
_HASHES_PER_BAND = 3
# A theta sketch of 2 ** 10 entries is exact for smaller sets, and otherwise has a standard error below 0.02.
_SKETCH_PRECISION = 10
# Accept estimates this far below the threshold to avoid false negatives from estimation error.
_MARGIN = 0.03


def approx_similar_sources(
    content: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Return source pairs whose live content sets have a Jaccard similarity of about ``min_similarity`` or more.

    MinHash LSH generates the candidate pairs, and theta sketches estimate their similarity.
    The bands are tuned for thresholds of 0.5 and above.
    """
    content_hashes = build_content_sets(content).select(
        "source_id", F.xxhash64("item").alias("hash")
    )
    seeds_by_band = [
        range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        for band in range(_BANDS)
    ]
    band_hashes = [
        F.xxhash64(*[F.expr(f"min(xxhash64({seed}, hash))") for seed in seeds])
        for seeds in seeds_by_band
    ]
    buckets = content_hashes.groupBy("source_id").agg(
        F.array(*band_hashes).alias("bands")
    )
    candidates = count_intersections(
        materialize(buckets.select("source_id", F.explode("bands").alias("item")))
    )

    sketches = content_hashes.groupBy("source_id").agg(
        F.count("*").alias("size"),
        F.theta_sketch_agg("hash", _SKETCH_PRECISION).alias("sketch"),
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _SKETCH_PRECISION + 2)
    )
    scored = enrich_source_pairs(candidates, materialize(sketches)).select(
        "source_a",
        "source_b",
        "size_a",
        "size_b",
        (intersection_size / union_size).alias("estimated_similarity"),
    )
    return scored.filter(F.col("estimated_similarity") >= min_similarity - _MARGIN)
