"""Fuzzy matching of payee spellings to a canonical name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import value_at_max_weight
from tallyhouse.functions.digests import text_digest
from tallyhouse.functions.postings import is_live
from tallyhouse.functions.text import plain_form, without_character
from tallyhouse.plans.graphs import connected_components
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.session import shuffle_partitions

# In shorter names, a one-character difference is more likely a different payee than a typo.
MIN_FUZZY_MATCH_LENGTH = 12


def _find_single_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges that connect all ``node`` IDs whose normalized names (``form``) are at edit distance 1.

    Each name is indexed in full and by each of its single-character deletions. Names that match after deleting
    the same position differ by a substitution; linking each to the lowest node connects them all. A deletion
    variant that equals a full name indicates an insertion. No pairwise comparison is needed.
    """
    repartitioned = names.repartition(shuffle_partitions(names.sparkSession))
    positions = repartitioned.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.length("form")))
    )
    variant_digest = text_digest(without_character("form", F.col("position"))).alias(
        "remnant"
    )
    variants = materialize(positions.select("node", "position", variant_digest))

    variant_groups = variants.groupBy("position", "remnant").agg(
        F.min("node").alias("first"), F.count("*").alias("forms")
    )
    substitutions = variants.join(
        variant_groups.filter(F.col("forms") > 1), ["position", "remnant"]
    )
    insertions = variants.join(
        names.select(F.col("node").alias("remnant")), "remnant", "left_semi"
    )
    return substitutions.select("node", "first").union(
        insertions.select("node", "remnant")
    )


def payee_clusters(
    content: DataFrame, min_length: int = MIN_FUZZY_MATCH_LENGTH
) -> DataFrame:
    """Cluster payee spellings that differ by case, whitespace or typos, and map each to the most frequent one."""
    payee_counts = (
        content.filter(is_live())
        .groupBy("ledger_payee")
        .agg(F.count("*").alias("postings"))
    )
    normalized = payee_counts.withColumn("form", plain_form("ledger_payee")).filter(
        F.col("form") != ""
    )
    payees = materialize(normalized.withColumn("node", text_digest(F.col("form"))))

    long_names = (
        payees.filter(F.length("form") >= min_length).select("node", "form").distinct()
    )
    members = payees.join(
        connected_components(_find_single_edit_edges(long_names)), "node", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "node"))
    clusters = members.groupBy("component").agg(
        F.count("*").alias("spellings"),
        value_at_max_weight("ledger_payee", "postings").alias("canonical_payee"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        "ledger_payee", "postings", "spellings", "canonical_payee"
    )
