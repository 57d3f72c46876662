"""Organization hierarchy and group-level consolidation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.postings import (
    account_root,
    all_not_null,
    is_live,
    is_real,
    transfer_counterparty,
)
from tallyhouse.operators.reports.current import with_labels
from tallyhouse.plans.graphs import find_ancestors
from tallyhouse.plans.joins import add_membership_flag, lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import BALANCE


def _get_parent_edges(org_units: DataFrame) -> DataFrame:
    """Return (``node``, ``parent``) edges. ``parent`` is null if it does not exist in ``org_units``."""
    units = add_membership_flag(
        org_units, "parent_label", org_units.select("ledger_label"), "listed"
    )
    return units.select(
        "ledger_label", F.when(F.col("listed"), F.col("parent_label"))
    ).toDF("node", "parent")


def org_hierarchy(org_units: DataFrame) -> DataFrame:
    """Pair each organization with itself and all its ancestors. Those in or below a cycle have no ``is_top`` row."""
    edges = _get_parent_edges(org_units)
    paths = find_ancestors(edges).toDF("ledger_label", "ancestor_label", "distance")
    return add_membership_flag(
        paths,
        "ancestor_label",
        edges.filter(~all_not_null("parent")).select("node"),
        "is_top",
    )


def group_consolidation(
    org_units: DataFrame, sources: DataFrame, content: DataFrame
) -> DataFrame:
    """Consolidate the balances of each organization and its descendants, eliminating intra-group transfers.

    Postings are pre-aggregated per source before being rolled up to the groups.
    """
    members = (
        find_ancestors(_get_parent_edges(org_units))
        .select("node", "ancestor")
        .toDF("ledger_label", "group_label")
    )
    source_totals = (
        content.filter(
            is_live() & is_real() & all_not_null("ledger_account", "ledger_amount")
        )
        .withColumns(
            {"account_root": account_root(), "counterparty": transfer_counterparty()}
        )
        .groupBy("source_id", "account_root", "ledger_commodity", "counterparty")
        .agg(F.sum("ledger_amount").alias("amount"))
    )
    member_totals = materialize(
        lookup_join(with_labels(source_totals, sources), members, ["ledger_label"])
    )
    group_counterparties = members.toDF("counterparty", "group_label")
    transfers = member_totals.filter(all_not_null("counterparty")).withColumnRenamed(
        "amount", "internal"
    )
    internal_transfers = lookup_join(
        transfers, group_counterparties, group_counterparties.columns
    )

    combined = member_totals.unionByName(internal_transfers, allowMissingColumns=True)
    totals = combined.groupBy("group_label", "account_root", "ledger_commodity").agg(
        F.count_distinct("source_id").alias("members"),
        F.sum("amount").cast(BALANCE).alias("gross"),
        zero_if_null(F.sum("internal")).cast(BALANCE).alias("eliminated"),
    )
    return totals.withColumn(
        "consolidated", (F.col("gross") - F.col("eliminated")).cast(BALANCE)
    )
