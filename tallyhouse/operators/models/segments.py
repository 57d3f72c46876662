"""Peer groups of sources, by k-means on the share of their expense postings in each expense group.

MLlib finds the segments on sparse vectors over all expense groups. They are then measured exactly with joins,
and refined until none is empty and nearly every source is nearest to its own centre.
"""

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.digests import multiset_digest
from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.postings import account_group, is_expense, is_live
from tallyhouse.plans.groups import add_global_row_number
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize, materialize_iteration

_SEEDS = (1, 2, 3)
# Refinement ends when no more than this share of the sources is nearer to another centre than its own.
_CONVERGENCE_TOLERANCE = 0.01


def source_segments(
    content: DataFrame, segments: int = 6, min_postings: int = 10
) -> DataFrame:
    """The ``segment`` of each source with enough expenses, and its ``distance`` from the segment's centre."""
    counts = (
        content.filter(is_live() & is_expense())
        .groupBy("source_id", account_group().alias("group"))
        .count()
    )
    sizes = (
        counts.groupBy("source_id")
        .agg(F.sum("count").alias("postings"))
        .filter(F.col("postings") >= min_postings)
    )
    shares = materialize(
        lookup_join(counts, sizes, ["source_id"]).withColumn(
            "share", F.expr("count / postings")
        )
    )

    # Sources with equal shares are one weighted point, which also keeps them in one segment.
    profile = multiset_digest(F.struct("group", "share")).alias("profile")
    sources = materialize(shares.groupBy("source_id", "postings").agg(profile))
    profiles = sources.groupBy("profile").agg(
        F.min("source_id").alias("source_id"), F.count("*").alias("weight")
    )
    points = materialize(
        shares.join(profiles, "source_id").select("profile", "weight", "group", "share")
    )

    wanted = min(segments, profiles.count())
    if wanted < 2:
        return sources.select(
            "source_id",
            "postings",
            F.lit(0).alias("segment"),
            F.lit(0.0).alias("distance"),
        )
    fitted = _run_lloyd_iterations(points, _fit_k_means(points, wanted), wanted)
    return lookup_join(sources, fitted, ["profile"]).select(
        "source_id", "postings", "segment", "distance"
    )


def _fit_k_means(points: DataFrame, segments: int) -> DataFrame:
    """``profile``, ``weight`` and ``segment``, from the best of a few starts."""
    axes = materialize(
        add_global_row_number(
            points.select("group").distinct(), ["group"], "axis", after=-1
        )
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "share")))
    # SQL has no function that makes a sparse vector, but one can be read from its stored form.
    stored = {
        "type": F.lit(0),
        "size": F.lit(axes.count()),
        "indices": entries["axis"],
        "values": entries["share"],
    }
    spelt = F.to_json(
        F.struct(
            F.struct(*[part.alias(name) for name, part in stored.items()]).alias(
                "features"
            )
        )
    )
    features = F.from_json(spelt, StructType().add("features", VectorUDT()))[
        "features"
    ].alias("features")
    vectors = (
        lookup_join(points, axes, ["group"]).groupBy("profile", "weight").agg(features)
    )
    # A fixed order lets the seeds draw the same starting points in every run.
    vectors = materialize(vectors.sortWithinPartitions("profile"))
    k_means = KMeans(
        k=segments, maxIter=100, weightCol="weight", predictionCol="segment"
    )
    best = min(
        (k_means.setSeed(seed).fit(vectors) for seed in _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best.transform(vectors).drop("features")


def _run_lloyd_iterations(
    points: DataFrame, assigned: DataFrame, segments: int
) -> DataFrame:
    """Lloyd's iteration. An empty segment takes the profile that lies farthest from its centre."""
    steps = count(1)
    while True:
        measured = materialize_iteration(
            _compute_centroid_distances(points, assigned, segments), next(steps)
        )
        unsettled = F.sum(
            F.when(F.col("nearest") != F.col("segment"), F.col("weight")).otherwise(0)
        )
        share, used = measured.agg(
            unsettled / F.sum("weight"), F.collect_set("segment")
        ).first()
        if empty := set(range(segments)).difference(used):
            farthest = measured.orderBy(F.desc("distance"), "profile").limit(1)
            moved = measured.join(
                farthest.select("profile", F.lit(min(empty)).alias("next")),
                "profile",
                "left",
            )
            assigned = moved.select(
                "profile", "weight", F.coalesce("next", "segment").alias("segment")
            )
        elif share > _CONVERGENCE_TOLERANCE:
            assigned = measured.select(
                "profile", "weight", F.col("nearest").alias("segment")
            )
        else:
            return measured


def _compute_centroid_distances(
    points: DataFrame, assigned: DataFrame, segments: int
) -> DataFrame:
    """Each profile's ``distance`` from the centre of its segment, and the ``nearest`` segment."""
    sizes = dict(assigned.groupBy("segment").sum("weight").collect())
    placed = points.join(assigned.drop("weight"), "profile")
    mass = F.col("share") * F.col("weight")
    coordinates = [
        zero_if_null(F.sum(F.when(F.col("segment") == n, mass))) / sizes.get(n, 1)
        for n in range(segments)
    ]
    centres = materialize(
        placed.groupBy("group").agg(F.array(*coordinates).alias("centre"))
    )
    lengths = centres.agg(
        *[F.sum(F.col("centre")[n] ** 2) for n in range(segments)]
    ).first()

    # |p - c|^2 = |c|^2 + the sum of p * (p - 2c), which needs only the groups that the profile has.
    squares = [
        lengths[n] + F.sum(F.col("share") * (F.col("share") - 2 * F.col("centre")[n]))
        for n in range(segments)
    ]
    profiles = (
        lookup_join(placed, centres, ["group"])
        .groupBy(*assigned.columns)
        .agg(F.array(*squares).alias("squares"))
    )
    own = F.get("squares", "segment")
    least = F.array_min("squares")
    nearest = F.when(own - least < 1e-12, F.col("segment")).otherwise(
        F.array_position("squares", least) - 1
    )
    distance = F.sqrt(F.greatest(own, F.lit(0.0)))
    return profiles.select(
        *assigned.columns,
        nearest.cast("int").alias("nearest"),
        distance.alias("distance"),
    )
