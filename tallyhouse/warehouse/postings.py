"""Storage layout for warehouse postings.

After the first load or compaction, live postings are stored in a separate table bucketed by ``source_id``, and only
the closed rows in the ``ledger_content`` files are used. A load rewrites the live rows in the affected buckets and
appends the rows it closes. Reads need no join, and queries on the current ledger never scan closed rows.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.postings import is_live
from tallyhouse.plans.joins import split_by_bloom_filter
from tallyhouse.plans.scratch import materialize_for_union
from tallyhouse.schemas import LIVE_TABLE, LIVE_POSTING, POSTING_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.buckets import BucketedTable
from tallyhouse.sources.store import WriteTransaction, Edition

# Marker that is set only while the stored reports are up to date with the postings.
REPORTS_WRITTEN = "reports_written"

_LIVE_BUCKETED = BucketedTable(LIVE_TABLE, POSTING_KEY[0], POSTING_KEY[1:])


def read_live_buckets(edition: Edition, sources: DataFrame) -> DataFrame:
    """Read the live postings in the buckets for the given ``source_id`` values, without ``version_to``."""
    return _read_live(edition, _LIVE_BUCKETED.touched_by(edition, sources))


def upsert_postings(
    txn: WriteTransaction, sources: DataFrame, opened: DataFrame, closed: DataFrame
) -> None:
    """Insert the ``opened`` postings for ``sources`` and replace matching live rows with the ``closed`` postings."""
    buckets = _LIVE_BUCKETED.touched_by(txn, sources)
    closed = materialize_for_union(closed)
    candidates, unmatched = split_by_bloom_filter(
        _read_live(txn, buckets), closed, POSTING_KEY[:3]
    )
    retained = unmatched.unionByName(candidates.join(closed, POSTING_KEY, "left_anti"))
    txn.declare(LIVE_TABLE, LIVE_POSTING)
    live = retained.unionByName(
        opened.filter(is_live()).drop("version_to").hint("rebalance", "source_id")
    )
    history = closed.unionByName(opened.filter(~is_live())).hint(
        "rebalance", "source_id"
    )
    run_concurrently(
        txn.spark,
        lambda: _LIVE_BUCKETED.replace(txn, live, buckets, gather=False),
        lambda: txn.append(ledger_content=history.sortWithinPartitions(*POSTING_KEY)),
    )
    txn.marks.pop(REPORTS_WRITTEN, None)


def replace_tables(
    txn: WriteTransaction, table_dfs: dict[str, DataFrame], *, separate: bool = False
) -> None:
    """Overwrite tables, including ``ledger_content``. Set ``separate`` to force live rows into their own table."""
    if separate or LIVE_TABLE in txn.tables:
        txn.declare(LIVE_TABLE, LIVE_POSTING)
        _LIVE_BUCKETED.replace(txn, table_dfs["ledger_content"].filter(is_live()))
        table_dfs = table_dfs | {
            "ledger_content": table_dfs["ledger_content"].filter(~is_live())
        }
    txn.replace(**table_dfs)
    txn.marks.pop(REPORTS_WRITTEN, None)


def _read_live(edition: Edition, buckets: set[int] | None) -> DataFrame:
    if LIVE_TABLE in edition.tables:
        return _LIVE_BUCKETED.read(edition, buckets)
    return edition.read("ledger_content").filter(is_live()).drop("version_to")
