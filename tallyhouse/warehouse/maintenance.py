"""Warehouse cleanup and compaction jobs. Each job updates all of its tables in a single transaction.

Deleted rows are removed from the tables immediately. Their files remain in storage until the owner deletes the
folders listed by `Warehouse.unused_folders`. Stored reports reflect the changes after their next refresh.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_date
from tallyhouse.plans.joins import add_membership_flag, lookup_join, anti_join
from tallyhouse.plans.scratch import spill
from tallyhouse.schemas import (
    ARCHIVE_TABLE,
    BASE_TABLES,
    LOADER_TABLES,
    POSTING_KEY,
    REFUSAL_TABLES,
)
from tallyhouse.sources.store import WriteTransaction
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.postings import replace_tables
from tallyhouse.warehouse.storage import Warehouse
from tallyhouse.warehouse.summary import reset_summary

# The columns in each table that reference a ledger version.
_VERSION_COLUMNS = {
    "ledger_versions": ["ledger_version"],
    "ledger_metadata": ["ledger_version"],
    "ledger_stats": ["ledger_version"],
    "ledger_content": ["version_from", "version_to"],
    ARCHIVE_TABLE: ["version_from", "version_to"],
}


def _exclude_versions(
    txn: WriteTransaction, versions: DataFrame
) -> dict[str, DataFrame]:
    """Return each versioned table without the rows that reference any of ``versions``."""
    retained = {
        name: Tables(txn)[name] for name in _VERSION_COLUMNS if name in txn.tables
    }
    for name in retained:
        for column in _VERSION_COLUMNS[name]:
            retained[name] = anti_join(retained[name], column, versions)
    return retained


def _nullify_log_versions(
    txn: WriteTransaction, versions: DataFrame
) -> dict[str, DataFrame]:
    """Return the load log with deleted versions set to null, since a later load may reuse their numbers."""
    log = add_membership_flag(
        txn.read("load_log"), "ledger_version", versions, "deleted"
    )
    return {
        "load_log": log.withColumn(
            "ledger_version", F.when(~F.col("deleted"), F.col("ledger_version"))
        )
    }


def find_inactive_sources(tables: Tables, since: datetime) -> DataFrame:
    """Return the ID and label of each source with no version created at or after ``since``."""
    active = (
        tables.versions.filter(F.col("created_on") >= since)
        .select("source_id")
        .distinct()
    )
    return anti_join(
        tables.sources.select("source_id", "ledger_label"), "source_id", active
    )


def versions_from_host(tables: Tables, hostname: str) -> DataFrame:
    """Return the ``ledger_version`` of each load that came from ``hostname``."""
    from_host = (F.col("metadata_label") == "hostname") & (
        F.col("metadata_value") == hostname
    )
    return tables.metadata.filter(from_host).select("ledger_version")


def purge_sources(warehouse: Warehouse, source_keys: DataFrame) -> None:
    """Delete sources and all rows that reference their IDs or any of their versions.

    ``source_keys`` selects the sources by ``ledger_label``, ``source_id``, or both.
    """
    with warehouse.transaction() as txn:
        tables = Tables(txn)
        purge_ids = spill(
            tables.sources.join(source_keys, source_keys.columns, "left_semi").select(
                "source_id"
            )
        )
        versions = lookup_join(
            tables.versions, purge_ids, ["source_id"], "left_semi"
        ).select("ledger_version")
        retained = _exclude_versions(txn, versions) | {"ledger_sources": tables.sources}
        retained = {
            name: anti_join(df, "source_id", purge_ids) for name, df in retained.items()
        }
        replace_tables(txn, retained | _nullify_log_versions(txn, versions))
        reset_summary(txn)


def purge_versions(warehouse: Warehouse, versions: DataFrame) -> None:
    """Delete the given versions that exist in ``ledger_versions``, and every row that references them.

    This is not a rollback: postings closed by these versions are deleted too. Use `roll_back` to undo loads.
    """
    with warehouse.transaction() as txn:
        existing = spill(
            Tables(txn)
            .versions.join(versions, "ledger_version", "left_semi")
            .select("ledger_version")
        )
        replace_tables(
            txn, _exclude_versions(txn, existing) | _nullify_log_versions(txn, existing)
        )
        reset_summary(txn)


def roll_back(warehouse: Warehouse, since: datetime) -> None:
    """Undo loads at or after ``since``: drop their new postings and log entries, and reopen postings they closed."""
    with warehouse.transaction() as txn:
        tables = Tables(txn)
        reverted = tables.versions.filter(F.col("created_on") >= since).select(
            "ledger_version"
        )

        def restore_postings(name: str) -> DataFrame:
            retained = add_membership_flag(
                anti_join(tables[name], "version_from", reverted),
                "version_to",
                reverted,
                "reopened",
            )
            return retained.withColumn(
                "version_to", F.when(~F.col("reopened"), F.col("version_to"))
            )

        table_dfs = _exclude_versions(txn, reverted)
        table_dfs["ledger_content"] = restore_postings("ledger_content")
        if ARCHIVE_TABLE in table_dfs:
            table_dfs["ledger_content"] = table_dfs["ledger_content"].unionByName(
                restore_postings(ARCHIVE_TABLE).filter("reopened").drop("archive_year")
            )
        table_dfs["load_log"] = tables["load_log"].filter(F.col("requested_at") < since)
        reverted_loads = (
            tables["load_log"].filter(F.col("requested_at") >= since).select("load_id")
        )
        table_dfs |= {
            name: anti_join(tables[name], "load_id", reverted_loads)
            for name in REFUSAL_TABLES
            if txn.paths(name)
        }
        replace_tables(txn, table_dfs)
        reset_summary(txn)


def archive_closed_history(warehouse: Warehouse, before: datetime) -> bool:
    """Move postings closed before the cutoff to the archive, partitioned by year. Return whether any were moved."""
    with warehouse.transaction() as txn:
        tables = Tables(txn)
        years = tables.versions.filter(F.col("created_on") < before).select(
            F.col("ledger_version").alias("version_to"),
            F.year(utc_date("created_on")).alias("archive_year"),
        )
        to_archive = lookup_join(tables.content, years, ["version_to"]).select(
            *tables.content.columns, "archive_year"
        )
        if to_archive.isEmpty():
            return False
        txn.declare(ARCHIVE_TABLE, to_archive.schema, partition_by=["archive_year"])
        # Rebalance to avoid small files while still splitting a large year across many tasks.
        txn.append(**{ARCHIVE_TABLE: to_archive.hint("rebalance", "archive_year")})
        replace_tables(
            txn,
            {
                "ledger_content": anti_join(
                    tables.content, "version_to", years.select("version_to")
                )
            },
        )
        return True


def compact(warehouse: Warehouse) -> None:
    """Compact the small files from many loads into fewer, sorted files without changing any rows.

    Live postings are rebucketed to suit their current size. Closed postings are sorted by closing version,
    so that incremental jobs can use Parquet statistics to skip the old ones.
    """
    with warehouse.transaction() as txn:
        tables = Tables(txn)
        table_dfs = {
            name: tables[name].hint("rebalance") for name in BASE_TABLES | LOADER_TABLES
        }
        table_dfs["ledger_content"] = tables.content.orderBy("version_to", *POSTING_KEY)
        replace_tables(txn, table_dfs, separate=True)
