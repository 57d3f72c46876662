"""Entry points for cross-source reports on the warehouse or table directory at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.consolidation import (
    assignment,
    hierarchy,
    overlap,
    payees,
    totals,
    transfers,
)
from tallyhouse.sources.tables import open_tables


def consolidated_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly totals per organization and across all organizations."""
    tables = open_tables(spark, location)
    return totals.consolidated_summary(tables.sources, tables.content)


def deduplicated_consolidation(spark: SparkSession, location: str) -> DataFrame:
    """Return consolidated monthly totals before and after deduplicating postings across sources."""
    return totals.deduplicated_consolidation(open_tables(spark, location).content)


def transfer_matches(spark: SparkSession, location: str) -> DataFrame:
    """Return transfer debits and credits that are mutual best matches."""
    tables = open_tables(spark, location)
    return transfers.transfer_matches(tables.sources, tables.content)


def transfer_assignment(spark: SparkSession, location: str) -> DataFrame:
    """Assign a match to each transfer posting where possible, and list the unmatched postings."""
    tables = open_tables(spark, location)
    return assignment.transfer_assignment(tables.sources, tables.content)


def transfer_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile transfer totals between each pair of organizations."""
    tables = open_tables(spark, location)
    return transfers.transfer_reconciliation(tables.sources, tables.content)


def cross_source_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return postings duplicated across sources, which a consolidation would double-count."""
    tables = open_tables(spark, location)
    return overlap.cross_source_duplicates(tables.sources, tables.content)


def source_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Measure the content overlap between pairs of sources."""
    return overlap.source_overlap(open_tables(spark, location).content)


def overlap_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster sources that copy or extend each other, and identify the most complete source in each cluster."""
    return overlap.overlap_clusters(open_tables(spark, location).content)


def org_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Return the transitive closure of the manually maintained organization hierarchy, exposing any cycles."""
    return hierarchy.org_hierarchy(open_tables(spark, location)["org_units"])


def group_consolidation(spark: SparkSession, location: str) -> DataFrame:
    """Return consolidated group accounts for each organization, eliminating intra-group transfers."""
    tables = open_tables(spark, location)
    return hierarchy.group_consolidation(
        tables["org_units"], tables.sources, tables.content
    )


def payee_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Map each payee spelling to a canonical name."""
    return payees.payee_clusters(open_tables(spark, location).content)
