"""The current ledger and the monthly summary and balance reports derived from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import latest_version_columns
from tallyhouse.functions.postings import is_live, ledger_month
from tallyhouse.plans.joins import lookup_join
from tallyhouse.schemas import BALANCE, REPORT_TABLES, TOTAL

SUMMARY_DETAIL_COLUMNS = [
    "ledger_account",
    "ledger_commodity",
    "ledger_cleared",
    "ledger_virtual",
]


def with_labels(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``ledger_label`` by joining on ``source_id``, dropping rows with no match in ``sources``."""
    return lookup_join(df, sources.select("source_id", "ledger_label"), ["source_id"])


def get_latest_versions(sources: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the label, latest version and version timestamp of each source in ``sources`` that has a version."""
    latest_versions = versions.groupBy("source_id").agg(*latest_version_columns())
    return latest_versions.join(
        sources.select("source_id", "ledger_label"), "source_id"
    )


def latest_ledger(
    sources: DataFrame, versions: DataFrame, content: DataFrame
) -> DataFrame:
    """Return one row per live posting, with its source's label and latest version."""
    live_postings = lookup_join(
        content.filter(is_live()), get_latest_versions(sources, versions), ["source_id"]
    )
    return live_postings.select(*REPORT_TABLES["latest_ledger"].names)


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Sum `latest_ledger` amounts by label, month, account, commodity and the cleared and virtual flags."""
    by_month = ledger.groupBy("ledger_label", ledger_month(), *SUMMARY_DETAIL_COLUMNS)
    summary = by_month.agg(F.sum("ledger_amount").cast(TOTAL).alias("ledger_amount"))
    return summary.select(*REPORT_TABLES["monthly_ledger_summary"].names)


def monthly_summary_from_postings(
    sources: DataFrame, versions: DataFrame, content: DataFrame
) -> DataFrame:
    """Compute `monthly_summary` directly from stored postings, pre-aggregating them before joining the labels."""
    by_month = content.filter(is_live()).groupBy(
        "source_id", ledger_month().alias("ledger_date"), *SUMMARY_DETAIL_COLUMNS
    )
    totals = by_month.agg(F.sum("ledger_amount").alias("ledger_amount"))
    labelled_totals = lookup_join(
        totals,
        get_latest_versions(sources, versions).select("source_id", "ledger_label"),
        ["source_id"],
    )
    # Aggregate sources that share a label. `monthly_balances` reuses this partitioning, avoiding another shuffle.
    return monthly_summary(
        labelled_totals.repartition("ledger_label", "ledger_account")
    )


def monthly_balances(summary: DataFrame) -> DataFrame:
    """Add the account's month-end balance to each row of `monthly_summary`.

    The balance is summed across commodities and flags, so an account's rows for one month share it. Undated
    postings sort last. The window processes only monthly totals, regardless of the account's posting count.
    """
    account_window = Window.partitionBy("ledger_label", "ledger_account").orderBy(
        F.asc_nulls_last("ledger_month")
    )
    balances = summary.withColumn(
        "ledger_balance", F.sum("ledger_amount").over(account_window).cast(BALANCE)
    )
    return balances.select(*REPORT_TABLES["monthly_ledger_balances"].names)
