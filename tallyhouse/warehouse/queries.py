"""Warehouse jobs that run on a working copy, leaving the tables at ``location`` unchanged.

Each query shows what a job would do to the real warehouse, and reads its result back from the copy's storage.
"""

from contextlib import suppress
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import escape_glob
from tallyhouse.functions.money import debit_amount, sum_or_zero
from tallyhouse.functions.postings import all_not_null, explode_version_events
from tallyhouse.functions.times import utc_midnight
from tallyhouse.operators.reports.current import with_labels
from tallyhouse.plans.scratch import materialize, scratch_folder
from tallyhouse.schemas import (
    ARCHIVE_TABLE,
    BALANCE,
    BASE_TABLES,
    POSTING_COLUMNS,
    REPORT_TABLES,
)
from tallyhouse.sources.staged import (
    filter_by_loads,
    filter_requests_by_kind,
    typed_postings,
)
from tallyhouse.sources.tables import Tables, open_tables
from tallyhouse.sources.text_files import read_inbox, write_text_files
from tallyhouse.warehouse import loader, maintenance, preview, summary
from tallyhouse.warehouse.storage import Warehouse

YEAR_START = utc_midnight(2024, 1, 1)
ROLLBACK_POINT = utc_midnight(2024, 7, 1)
UNTRUSTED_HOST = "shell.umbrella.example"

# The date and amount columns used for each stored report's control totals.
_CONTROL_COLUMNS = {
    "latest_ledger": ("ledger_date", "ledger_amount"),
    "monthly_ledger_summary": ("ledger_month", "ledger_amount"),
    "monthly_ledger_balances": ("ledger_month", "ledger_balance"),
}


def warehouse_init(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Initialize a warehouse at ``target`` from the existing history and return the sizes of its nine tables.

    Creation runs a second time, as it would from a deployment script, and must be idempotent.
    """
    target = target or scratch_folder(spark, "warehouse")
    Warehouse.create(spark, target).take_over(open_tables(spark, location))
    tables = Warehouse.create(spark, target).tables()
    sizes = [
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.lit(len(tables[name].columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for name in BASE_TABLES | REPORT_TABLES
    ]
    return reduce(DataFrame.union, sizes)


def _control_totals(name: str, report: DataFrame, *extra_columns: Column) -> DataFrame:
    date_col, amount_col = _CONTROL_COLUMNS[name]
    return report.agg(
        F.lit(name).alias("report_name"),
        *extra_columns,
        F.count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        (F.sum(F.abs(amount_col)) if amount_col else F.lit(None))
        .cast(BALANCE)
        .alias("absolute_total"),
    )


def register_sources(spark: SparkSession, location: str) -> DataFrame:
    """Register every requested label as a source and return all sources. The second registration is a no-op."""
    warehouse = Warehouse.working_copy(spark, location)
    requests = warehouse.tables().requests
    loader.register_sources(warehouse, requests)
    loader.register_sources(warehouse, requests)
    return warehouse.tables().sources


def _read_staged_loads(tables: Tables) -> tuple[DataFrame, DataFrame]:
    requests = filter_requests_by_kind(tables.requests, "staged")
    return requests, typed_postings(filter_by_loads(tables["register_rows"], requests))


def diff_existence(spark: SparkSession, location: str) -> DataFrame:
    """Classify posting contents as unmodified, moved, new or removed for each staged load."""
    tables = open_tables(spark, location)
    return preview.diff_existence(
        *_read_staged_loads(tables), tables.sources, tables.content
    )


def diff_paired(spark: SparkSession, location: str) -> DataFrame:
    """Return a one-to-one diff of the postings for each staged load, including duplicate postings."""
    tables = open_tables(spark, location)
    return preview.diff_paired(
        *_read_staged_loads(tables), tables.sources, tables.content
    )


def duplicate_loads(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged loads, flagging duplicates of an earlier load under any label."""
    return preview.duplicate_loads(*_read_staged_loads(open_tables(spark, location)))


class _SimulatedCrash(Exception):
    """Raised to simulate a crash during a load."""


def _crash_after_postings(stage: str) -> None:
    if stage == loader.POSTINGS_WRITTEN:
        raise _SimulatedCrash


def _visible_counts(tables: Tables) -> tuple[int, ...]:
    return (
        *tables.content.agg(F.count("*"), F.count("version_to")).first(),
        tables.versions.count(),
    )


def _compare_row_counts(before: Tables, after: Tables) -> DataFrame:
    tagged_dfs = [
        tables[name].select(
            F.lit(name).alias("table_name"),
            "source_id",
            F.lit(tables is after).alias("survived"),
        )
        for tables in (before, after)
        for name in BASE_TABLES
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table_name", "source_id")
        .agg(
            F.count_if(~F.col("survived")).alias("rows_before"),
            F.count_if("survived").alias("rows_after"),
        )
    )


def purge_source(
    spark: SparkSession, location: str, idle_since: datetime = YEAR_START
) -> DataFrame:
    """Delete sources inactive since ``idle_since`` and count each table's rows before and after."""
    warehouse = Warehouse.working_copy(spark, location)
    before = warehouse.tables()
    maintenance.purge_sources(
        warehouse, maintenance.find_inactive_sources(before, idle_since)
    )
    return _compare_row_counts(before, warehouse.tables())


def purge_version(
    spark: SparkSession, location: str, hostname: str = UNTRUSTED_HOST
) -> DataFrame:
    """Delete versions loaded from ``hostname`` and count each table's rows before and after."""
    warehouse = Warehouse.working_copy(spark, location)
    before = warehouse.tables()
    maintenance.purge_versions(
        warehouse, maintenance.versions_from_host(before, hostname)
    )
    return _compare_row_counts(before, warehouse.tables())


def rollback_versions(
    spark: SparkSession, location: str, since: datetime = ROLLBACK_POINT
) -> DataFrame:
    """Roll back all loads at or after ``since`` and return the resulting posting history."""
    warehouse = Warehouse.working_copy(spark, location)
    maintenance.roll_back(warehouse, since)
    return warehouse.tables().content


def archive_closed_history(
    spark: SparkSession, location: str, before: datetime = YEAR_START
) -> DataFrame:
    """Archive postings closed before the cutoff and return totals by source and archive year (null if unarchived)."""
    warehouse = Warehouse.working_copy(spark, location)
    maintenance.archive_closed_history(warehouse, before)
    if maintenance.archive_closed_history(warehouse, before):
        raise RuntimeError(
            "A second run found postings that the first should have archived"
        )
    tables = warehouse.tables()
    postings = tables.content.withColumn("archive_year", F.lit(None).cast("int"))
    if ARCHIVE_TABLE in tables.edition.tables:
        postings = postings.unionByName(tables[ARCHIVE_TABLE])
    return postings.groupBy("source_id", "archive_year").agg(
        F.count("*").alias("row_count"), sum_or_zero(debit_amount()).alias("debits")
    )


def incremental_summary_refresh(
    spark: SparkSession, location: str, stale_since: datetime = YEAR_START
) -> DataFrame:
    """Incrementally refresh a summary last computed at ``stale_since`` and return the action taken for each group.

    The merge is then repeated to simulate a retry after a lost acknowledgement. The retry is a no-op.
    """
    warehouse = Warehouse.working_copy(spark, location)
    summary.rebuild_summary(
        warehouse, warehouse.tables().versions.filter(F.col("created_on") < stale_since)
    )
    actions = summary.merge_changes(warehouse)
    summary.merge_changes(warehouse)
    return actions
