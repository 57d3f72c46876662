"""Queries that backfill the streaming jobs from the tables at ``location``, restarting after each input chunk."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import open_tables
from tallyhouse.streaming.loads import LoadStream, RegisterValidation
from tallyhouse.streaming.postings import (
    AccountBalances,
    MonthlySummary,
    TransferCandidates,
)
from tallyhouse.streaming.requests import LoadActivity, LoadSessions
from tallyhouse.warehouse.storage import Warehouse


def _new_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_folder(spark, "stream"))


def stream_register_validation(spark: SparkSession, location: str) -> DataFrame:
    """Validate each staged load incrementally as its rows arrive."""
    return RegisterValidation(_new_store(spark)).replay(
        open_tables(spark, location)["register_rows"]
    )


def stream_monthly_summary(spark: SparkSession, location: str) -> DataFrame:
    """Compute the monthly summary incrementally as postings arrive."""
    tables = open_tables(spark, location)
    return MonthlySummary(_new_store(spark), tables.sources, tables.versions).replay(
        tables.content
    )


def stream_account_balances(spark: SparkSession, location: str) -> DataFrame:
    """Compute each account's balance at every version that changed it, flagging where it turned negative."""
    return AccountBalances(_new_store(spark)).replay(
        open_tables(spark, location).history
    )


def stream_transfer_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Find debit and credit pairs that may form a transfer as postings arrive."""
    return TransferCandidates(_new_store(spark)).replay(
        open_tables(spark, location).content
    )


def stream_load_activity(spark: SparkSession, location: str) -> DataFrame:
    """Count load requests over a sliding seven-day window."""
    return LoadActivity(_new_store(spark)).replay(open_tables(spark, location).requests)


def stream_load_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Group each user's load requests into sessions."""
    return LoadSessions(_new_store(spark)).replay(open_tables(spark, location).requests)
