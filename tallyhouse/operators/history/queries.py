"""Entry points for the history reports, run against the warehouse or table directory at ``location``."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import utc_midnight
from tallyhouse.operators.history import changes, provenance, timeline
from tallyhouse.sources.tables import open_tables

AS_OF = utc_midnight(2023, 7, 1)
BALANCE_YEARS = range(2019, 2024)
STATUS_DATE = date(2024, 10, 1)


def postings_as_of(
    spark: SparkSession, location: str, instant: datetime = AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of all postings as of ``instant``."""
    tables = open_tables(spark, location)
    return timeline.postings_as_of(tables.versions, tables.history, instant)


def version_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the opened, closed and valid posting counts for each version of each source."""
    tables = open_tables(spark, location)
    return timeline.version_history(tables.versions, tables.history)


def restated_months(spark: SparkSession, location: str) -> DataFrame:
    """Return the changes each load made to previously reported monthly totals."""
    tables = open_tables(spark, location)
    return timeline.restated_months(tables.versions, tables.history)


def year_end_then_and_now(
    spark: SparkSession, location: str, years: Sequence[int] = BALANCE_YEARS
) -> DataFrame:
    """Return the year-end balances that have changed since their publication on April 1 of the next year."""
    tables = open_tables(spark, location)
    return timeline.year_end_then_and_now(tables.versions, tables.history, years)


def version_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Return a change feed of new, moved and removed postings per version for downstream systems."""
    return changes.version_change_feed(open_tables(spark, location).history)


def posting_edits(spark: SparkSession, location: str) -> DataFrame:
    """Return a field-level audit trail of posting corrections."""
    return changes.posting_edits(open_tables(spark, location).history)


def content_lifetimes(spark: SparkSession, location: str) -> DataFrame:
    """Return how long each posting was in the ledger, regardless of position, and whether it reappeared."""
    return changes.content_lifetimes(open_tables(spark, location).history)


def posting_lineage(spark: SparkSession, location: str) -> DataFrame:
    """Trace each current posting to its earliest ancestor."""
    return changes.posting_lineage(open_tables(spark, location).history)


def posting_provenance(spark: SparkSession, location: str) -> DataFrame:
    """Return the load time, user, host and file for each current posting."""
    tables = open_tables(spark, location)
    return provenance.posting_provenance(
        tables.versions, tables.metadata, tables.content
    )


def booking_lag(spark: SparkSession, location: str) -> DataFrame:
    """Return how long each source's postings take to reach the warehouse."""
    tables = open_tables(spark, location)
    return provenance.booking_lag(tables.versions, tables.history)


def source_freshness(
    spark: SparkSession, location: str, today: date = STATUS_DATE
) -> DataFrame:
    """Report which sources are stale and which have pending loads."""
    tables = open_tables(spark, location)
    return provenance.source_freshness(
        tables.sources, tables.versions, tables.requests, today
    )
