"""Financial statements for each source."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_number
from tallyhouse.functions.money import (
    amount_if,
    credit_amount,
    debit_amount,
    sum_or_zero,
)
from tallyhouse.functions.postings import account_root, all_not_null, is_live, is_real
from tallyhouse.schemas import BALANCE, SERIES_KEY, TOTAL


def trial_balance(content: DataFrame, closing_date: date) -> DataFrame:
    """Return each account's debits, credits, balance and cleared balance through ``closing_date``, inclusive."""
    is_booked = (
        is_live()
        & is_real()
        & all_not_null("ledger_amount")
        & (F.col("ledger_date") <= closing_date)
    )
    by_account = content.filter(is_booked).groupBy(*SERIES_KEY)
    return by_account.agg(
        sum_or_zero(debit_amount()).alias("debits"),
        sum_or_zero(credit_amount()).alias("credits"),
        sum_or_zero("ledger_amount").alias("balance"),
        sum_or_zero(amount_if(F.col("ledger_cleared"))).alias("cleared_balance"),
    )


def account_tree_totals(content: DataFrame) -> DataFrame:
    """Roll balances up the account tree. Postings are pre-aggregated, so only account totals are exploded."""
    postings = content.filter(
        is_live() & all_not_null("ledger_account", "ledger_amount")
    )
    account_totals = postings.groupBy(*SERIES_KEY).agg(
        F.sum("ledger_amount").alias("amount"), F.count("*").alias("rows")
    )
    paths = account_totals.withColumn("names", F.split("ledger_account", ":"))
    nodes = paths.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("names"))))
    node = F.array_join(F.slice("names", 1, F.col("depth")), ":").alias("account_node")
    return nodes.groupBy("source_id", node, "ledger_commodity", "depth").agg(
        sum_or_zero(F.when(F.col("depth") == F.size("names"), F.col("amount"))).alias(
            "own_amount"
        ),
        sum_or_zero("amount").alias("total_amount"),
        F.sum("rows").alias("postings"),
    )


def income_statement(content: DataFrame) -> DataFrame:
    """Return quarterly income, expenses and surplus, plus the year-to-date and prior-year quarter's surplus."""
    is_booked = is_live() & is_real() & all_not_null("ledger_date", "ledger_amount")
    postings = content.filter(is_booked & account_root().isin("Income", "Expenses"))
    quarter = F.trunc("ledger_date", "quarter").alias("quarter_start")
    quarterly_totals = postings.groupBy("source_id", "ledger_commodity", quarter).agg(
        sum_or_zero(-amount_if(account_root() == "Income")).alias("income"),
        sum_or_zero(amount_if(account_root() == "Expenses")).alias("expenses"),
    )
    quarterly_totals = quarterly_totals.withColumn(
        "surplus", (F.col("income") - F.col("expenses")).cast(TOTAL)
    )

    month_window = Window.partitionBy("source_id", "ledger_commodity").orderBy(
        month_number("quarter_start")
    )
    ytd_window = Window.partitionBy(
        "source_id", "ledger_commodity", F.year("quarter_start")
    ).orderBy("quarter_start")
    # Apply the window with coarser partitioning first, so the finer one reuses its shuffle.
    with_prior_year = quarterly_totals.withColumn(
        "surplus_year_before",
        F.max("surplus").over(month_window.rangeBetween(-12, -12)),
    )
    year_to_date = F.sum("surplus").over(ytd_window).cast(BALANCE).alias("year_to_date")
    return with_prior_year.select(
        *quarterly_totals.columns, year_to_date, "surplus_year_before"
    )
