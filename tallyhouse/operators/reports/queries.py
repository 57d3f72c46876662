"""Entry points for the accounting reports, run on the warehouse or table directory at ``location``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reports import assets, balances, current, spending, statements
from tallyhouse.sources.tables import open_tables

CLOSING_DATE = date(2024, 6, 30)
VALUATION_YEARS = range(2019, 2025)


def latest_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Return each live posting with its source's label and latest version."""
    tables = open_tables(spark, location)
    return current.latest_ledger(tables.sources, tables.versions, tables.content)


def monthly_summary(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate postings by month, label, account, commodity and flags."""
    tables = open_tables(spark, location)
    return current.monthly_summary_from_postings(
        tables.sources, tables.versions, tables.content
    )


def monthly_balances(spark: SparkSession, location: str) -> DataFrame:
    """Return each account's closing balance for the months in which it had activity."""
    return current.monthly_balances(monthly_summary(spark, location))


def account_register(spark: SparkSession, location: str) -> DataFrame:
    """Return each account's postings with a running balance."""
    return balances.account_register(open_tables(spark, location).content)


def month_end_balances(spark: SparkSession, location: str) -> DataFrame:
    """Return month-end balances per commodity as gap-filled time series."""
    return balances.month_end_balances(open_tables(spark, location).content)


def fiscal_year_balances(spark: SparkSession, location: str) -> DataFrame:
    """Return opening and closing balances for each organization's fiscal years."""
    tables = open_tables(spark, location)
    return balances.fiscal_year_balances(
        tables.sources, tables["org_units"], tables.content
    )


def trial_balance(
    spark: SparkSession, location: str, closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Return each source's trial balance as of ``closing_date``, including cleared balances."""
    return statements.trial_balance(open_tables(spark, location).content, closing_date)


def account_tree_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return balances at every level of the account tree, including sub-accounts."""
    return statements.account_tree_totals(open_tables(spark, location).content)


def income_statement(spark: SparkSession, location: str) -> DataFrame:
    """Return each source's quarterly surplus with a year-over-year comparison."""
    return statements.income_statement(open_tables(spark, location).content)


def top_payees(spark: SparkSession, location: str, top: int = 5) -> DataFrame:
    """Return each source's top payees by annual spend."""
    return spending.top_payees(open_tables(spark, location).content, top)


def recurring_payments(
    spark: SparkSession, location: str, min_months: int = 3
) -> DataFrame:
    """Detect subscriptions and standing orders from charges that repeat in consecutive months."""
    return spending.recurring_payments(open_tables(spark, location).content, min_months)


def account_flows(spark: SparkSession, location: str) -> DataFrame:
    """Return the total value transferred from each credited account to each debited account."""
    return spending.account_flows(open_tables(spark, location).content)


def implied_prices(spark: SparkSession, location: str) -> DataFrame:
    """Derive daily prices for currencies and securities from posting costs."""
    return assets.implied_prices(open_tables(spark, location).content)


def holdings_valuation(
    spark: SparkSession, location: str, years: Sequence[int] = VALUATION_YEARS
) -> DataFrame:
    """Return the year-end value of each source's currency and security holdings."""
    return assets.holdings_valuation(open_tables(spark, location).content, years)


def receivable_settlement(spark: SparkSession, location: str) -> DataFrame:
    """Return each invoice with its paid amount, outstanding amount and settlement date."""
    return assets.receivable_settlement(open_tables(spark, location).content)
