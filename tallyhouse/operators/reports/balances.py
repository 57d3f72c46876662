"""Running balances by posting, month and fiscal year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import fiscal_year, month_number, month_start
from tallyhouse.functions.money import zero_if_null, sum_or_zero
from tallyhouse.functions.postings import all_not_null, is_live
from tallyhouse.plans.groups import row_count, running, total
from tallyhouse.plans.joins import lookup_join
from tallyhouse.schemas import BALANCE, JOURNAL_ORDER, POSTING_KEY, SERIES_KEY, TOTAL

_DECEMBER = 12


def account_register(content: DataFrame) -> DataFrame:
    """Return every live posting with its row number on the account statement and its running balance."""
    postings = content.filter(is_live()).select(
        *POSTING_KEY,
        "ledger_date",
        "ledger_account",
        "ledger_commodity",
        "ledger_amount"
    )
    statement = running(
        postings,
        SERIES_KEY,
        [F.asc_nulls_last("ledger_date"), *JOURNAL_ORDER],
        statement_no=row_count(),
        running_balance=total(zero_if_null("ledger_amount")),
    )
    return statement.withColumn("running_balance", F.col("running_balance").cast(TOTAL))


def _compute_period_balances(
    postings: DataFrame, ledger_keys: Sequence[str]
) -> DataFrame:
    """Compute ``movement`` and ``balance`` per account, commodity and integer ``period``.

    Each series is gap-filled from its first period to the last period of its ledger. The window processes one
    row per active period; inactive periods are filled in afterwards, without another shuffle.
    """
    series_keys = [*ledger_keys, "ledger_account", "ledger_commodity"]
    period_totals = postings.groupBy(*series_keys, F.col("period").alias("active")).agg(
        sum_or_zero("ledger_amount").alias("moved")
    )
    series_window = Window.partitionBy(*series_keys).orderBy("active")
    intervals = period_totals.withColumns(
        {
            "balance": F.sum("moved").over(series_window).cast(BALANCE),
            "until": F.lead("active").over(series_window) - 1,
        }
    )
    intervals = lookup_join(
        intervals,
        postings.groupBy(*ledger_keys).agg(F.max("period").alias("last")),
        ledger_keys,
    )
    gap_filled = intervals.withColumn(
        "period", F.explode(F.sequence("active", F.coalesce("until", "last")))
    )
    movement = F.when(F.col("period") == F.col("active"), F.col("moved")).otherwise(0)
    return gap_filled.select(
        *series_keys, "period", movement.cast(TOTAL).alias("movement"), "balance"
    )


def month_end_balances(content: DataFrame) -> DataFrame:
    """Compute month-end balances per account and commodity, including months with no activity."""
    postings = content.filter(is_live() & all_not_null("ledger_date")).withColumn(
        "period", month_number("ledger_date")
    )
    month_end = F.last_day(month_start("period")).alias("month_end")
    return _compute_period_balances(postings, ["source_id"]).select(
        *SERIES_KEY, month_end, "movement", "balance"
    )


def fiscal_year_balances(
    sources: DataFrame, org_units: DataFrame, content: DataFrame
) -> DataFrame:
    """Compute opening balance, movement and closing balance per fiscal year, including years with no activity.

    A source's fiscal year ends in its ``year_end_month`` from ``org_units``, or December if that is missing or invalid.
    """
    year_end_month = F.col("year_end_month")
    fiscal_calendars = sources.join(org_units, "ledger_label", "left").select(
        "source_id",
        "ledger_label",
        F.when(year_end_month.between(1, 12), year_end_month)
        .otherwise(_DECEMBER)
        .alias("ends_in"),
    )
    postings = lookup_join(
        content.filter(is_live() & all_not_null("ledger_date")),
        fiscal_calendars,
        ["source_id"],
    )
    postings = postings.withColumn(
        "period", fiscal_year("ledger_date", F.col("ends_in"))
    )
    return _compute_period_balances(postings, ["ledger_label", "ends_in"]).select(
        "ledger_label",
        "ledger_account",
        "ledger_commodity",
        F.col("period").alias("fiscal_year"),
        F.last_day(F.make_date("period", "ends_in", F.lit(1))).alias("year_end"),
        (F.col("balance") - F.col("movement")).cast(BALANCE).alias("opening_balance"),
        "movement",
        F.col("balance").alias("closing_balance"),
    )
