"""A monthly summary maintained incrementally from version changes, without re-aggregating all postings.

A companion table tracks the versions already merged. A posting needs merging only if its live status
differs from the status implied by those versions, which makes the merge idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null, sum_or_zero
from tallyhouse.functions.postings import is_live, ledger_month, explode_version_events
from tallyhouse.operators.reports.current import SUMMARY_DETAIL_COLUMNS
from tallyhouse.plans.joins import add_membership_flag
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import TOTAL
from tallyhouse.sources.buckets import BucketedTable
from tallyhouse.sources.store import WriteTransaction
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.records import highest
from tallyhouse.warehouse.storage import Warehouse

SUMMARY_TABLE = "posting_summary"
_SUMMARY_BUCKETED = BucketedTable(SUMMARY_TABLE, "source_id")
_MERGED_VERSIONS_TABLE = "posting_summary_versions"
_GROUP_KEY = ["source_id", "ledger_month", *SUMMARY_DETAIL_COLUMNS]
_INPUT_COLUMNS = [
    "source_id",
    "version_from",
    "version_to",
    "ledger_date",
    "ledger_amount",
    *SUMMARY_DETAIL_COLUMNS,
]
# The highest version at the last merge. Only postings opened or closed by a later version need to be scanned.
_MERGE_WATERMARK = "summary_merged_up_to"


def _mark_counted(content: DataFrame, merged_versions: DataFrame) -> DataFrame:
    """Add a ``counted`` flag that is true if a merged version opened the posting and none closed it."""
    flagged = add_membership_flag(content, "version_from", merged_versions, "opened")
    flagged = add_membership_flag(flagged, "version_to", merged_versions, "closed")
    return flagged.withColumn("counted", F.col("opened") & ~F.col("closed"))


def _summarize(postings: DataFrame, sign: Column) -> DataFrame:
    return postings.groupBy("source_id", ledger_month(), *SUMMARY_DETAIL_COLUMNS).agg(
        F.sum(sign).alias("postings"),
        sum_or_zero(sign * F.col("ledger_amount")).alias("ledger_amount"),
    )


def rebuild_summary(warehouse: Warehouse, versions: DataFrame) -> None:
    """Rebuild the summary from scratch as if only ``versions`` had been loaded."""
    merged_versions = versions.select("ledger_version")
    with warehouse.transaction() as txn:
        reset_summary(txn)
        counted = _mark_counted(Tables(txn).history, merged_versions).filter("counted")
        _SUMMARY_BUCKETED.replace(txn, _summarize(counted, F.lit(1)))
        txn.replace(**{_MERGED_VERSIONS_TABLE: merged_versions})


def merge_changes(warehouse: Warehouse) -> DataFrame:
    """Update the stored summary to match the live postings, and return each group with the ``action`` taken.

    Only buckets that contain changed sources are rewritten.
    """
    with warehouse.transaction() as txn:
        tables = Tables(txn)
        merged_versions = tables[_MERGED_VERSIONS_TABLE]
        stored = tables[SUMMARY_TABLE]
        postings = (
            tables.touched_after(txn.marks[_MERGE_WATERMARK])
            if _MERGE_WATERMARK in txn.marks
            else tables.history
        )
        txn.marks[_MERGE_WATERMARK] = highest(tables.versions, "ledger_version")

        is_unmerged = ~F.col("opened") | ~(is_live() | F.col("closed"))
        changes = materialize(
            _mark_counted(postings.select(*_INPUT_COLUMNS), merged_versions).filter(
                is_unmerged
            )
        )
        if changes.isEmpty():
            return stored.withColumn("action", F.lit("kept"))

        deltas = _summarize(
            changes.filter(is_live() != F.col("counted")),
            F.when(is_live(), 1).otherwise(-1),
        )
        buckets = _SUMMARY_BUCKETED.touched_by(txn, changes)
        unchanged = _SUMMARY_BUCKETED.read(
            txn, _SUMMARY_BUCKETED.all_but(txn, buckets)
        ).withColumn("action", F.lit("kept"))
        merged = materialize(_merge(_SUMMARY_BUCKETED.read(txn, buckets), deltas))
        all_versions = merged_versions.union(
            changes.select(explode_version_events()).select("ledger_version")
        ).distinct()
        _SUMMARY_BUCKETED.replace(
            txn, merged.filter(F.col("action") != "deleted"), buckets
        )
        txn.replace(**{_MERGED_VERSIONS_TABLE: all_versions})
        return merged.unionByName(unchanged)


def _merge(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    changes = deltas.withColumnsRenamed(
        {"postings": "more_postings", "ledger_amount": "more_amount"}
    )
    measures = ["postings", "ledger_amount", "more_postings", "more_amount"]
    combined = stored.unionByName(changes, allowMissingColumns=True)
    groups = combined.groupBy(*_GROUP_KEY).agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in measures]
    )
    posting_count = F.col("postings") + F.col("more_postings")
    action = (
        F.when(F.col("postings") == 0, "inserted")
        .when(posting_count == 0, "deleted")
        .when((F.col("more_postings") != 0) | (F.col("more_amount") != 0), "updated")
        .otherwise("kept")
    )
    amount = (F.col("ledger_amount") + F.col("more_amount")).cast(TOTAL)
    return groups.select(
        *_GROUP_KEY,
        posting_count.alias("postings"),
        amount.alias("ledger_amount"),
        action.alias("action")
    )


def reset_summary(txn: WriteTransaction) -> None:
    """Clear the summary so that the next merge rebuilds it. An incremental merge cannot detect deleted postings."""
    txn.marks.pop(_MERGE_WATERMARK, None)
    for name in {SUMMARY_TABLE, _MERGED_VERSIONS_TABLE} & txn.tables.keys():
        txn.clear(name)
