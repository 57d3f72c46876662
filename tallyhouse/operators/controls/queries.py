"""Entry points for running controls on the warehouse or table directory at ``location``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.controls import bookkeeping, duplicates, integrity
from tallyhouse.sources.tables import open_tables

AGING_DATE = date(2024, 10, 1)


def integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows that violate each key, referential integrity and version order rule."""
    return integrity.integrity_audit(open_tables(spark, location))


def stats_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return version statistics that are missing or do not match the stored postings."""
    tables = open_tables(spark, location)
    return integrity.stats_reconciliation(tables.versions, tables.stats, tables.history)


def unbalanced_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Return live transactions that fail the double-entry balance check."""
    return bookkeeping.unbalanced_transactions(open_tables(spark, location).content)


def uncleared_aging(
    spark: SparkSession, location: str, today: date = AGING_DATE
) -> DataFrame:
    """Return an aging report of uncleared postings for each bank account."""
    return bookkeeping.uncleared_aging(open_tables(spark, location).content, today)


def amount_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return expenses that are unusually large for their account and may be data entry errors."""
    return bookkeeping.amount_outliers(open_tables(spark, location).content)


def audit_sample(spark: SparkSession, location: str) -> DataFrame:
    """Return a deterministic sample of expenses for auditors to check against receipts."""
    return bookkeeping.audit_sample(open_tables(spark, location).content)


def repeated_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Return transactions whose postings exactly duplicate those of an earlier transaction."""
    return duplicates.repeated_transactions(open_tables(spark, location).content)


def near_duplicate_payments(spark: SparkSession, location: str) -> DataFrame:
    """Return pairs of payments that are likely duplicates."""
    return duplicates.near_duplicate_payments(open_tables(spark, location).content)
