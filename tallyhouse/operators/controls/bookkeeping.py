"""Audit checks on live postings."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import credit_amount, debit_amount, sum_or_zero
from tallyhouse.functions.postings import (
    all_not_null,
    in_home_currency,
    is_live,
    is_payment,
    is_real,
)
from tallyhouse.plans.groups import (
    WindowStrategy,
    minimum,
    apply_per_group,
    row_count,
    running,
    total,
)
from tallyhouse.schemas import JOURNAL_ORDER, MONEY, POSTING_KEY, SERIES_KEY, TOTAL

# Aging buckets for uncleared postings, as (inclusive upper bound in days, label).
AGING_BUCKETS = ((-1, "future"), (30, "0-30"), (90, "31-90"), (365, "91-365"))


def unbalanced_transactions(content: DataFrame) -> DataFrame:
    """Return live transactions whose real postings have a nonzero total cost or any null cost."""
    transactions = content.filter(is_live() & is_real()).groupBy(
        "source_id", "ledger_line"
    )
    totals = transactions.agg(
        F.min("ledger_date").alias("first_date"),
        F.count("*").alias("postings"),
        F.count_if(~all_not_null("ledger_cost")).alias("missing_costs"),
        sum_or_zero("ledger_cost").alias("imbalance"),
    )
    return totals.filter("imbalance <> 0 OR missing_costs > 0")


def uncleared_aging(content: DataFrame, today: date) -> DataFrame:
    """Aggregate uncleared bank postings by account and aging bucket."""
    is_uncleared = ~F.col("ledger_cleared").eqNullSafe(True)
    uncleared = content.filter(
        is_live()
        & is_real()
        & is_uncleared
        & F.col("ledger_account").startswith("Assets:Bank:")
    )
    age_days = F.datediff(F.lit(today), "ledger_date")
    bucket = F.when(age_days.isNull(), "undated")
    for max_age_days, label in AGING_BUCKETS:
        bucket = bucket.when(age_days <= max_age_days, label)
    return uncleared.groupBy(
        *SERIES_KEY, bucket.otherwise("over 365").alias("age_band")
    ).agg(
        F.count("*").alias("postings"),
        sum_or_zero(debit_amount()).alias("inflow"),
        sum_or_zero(credit_amount()).alias("outflow"),
        F.min("ledger_date").alias("oldest_date"),
    )


def _with_median(
    df: DataFrame, windows: WindowStrategy, input_column: str, output_column: str
) -> DataFrame:
    """Add the exact lower median of a column within each series. Requires a ``group_size`` column."""
    ranked = windows.running(
        df, SERIES_KEY, [input_column, *JOURNAL_ORDER], rank=row_count()
    )
    upper_half = F.when(F.col("rank") * 2 >= F.col("group_size"), F.col(input_column))
    return windows.overall(
        ranked, SERIES_KEY, **{output_column: minimum(upper_half)}
    ).drop("rank")


def amount_outliers(
    content: DataFrame, mad_threshold: int = 10, min_postings: int = 5
) -> DataFrame:
    """Return payments more than ``mad_threshold`` median absolute deviations (MAD) above their account's median."""
    diff_from_median = F.col("ledger_amount") - F.col("median_amount")

    def add_median_and_mad(df: DataFrame, windows: WindowStrategy) -> DataFrame:
        df = windows.overall(df, SERIES_KEY, group_size=row_count()).filter(
            F.col("group_size") >= min_postings
        )
        df = _with_median(df, windows, "ledger_amount", "median_amount")
        df = df.withColumn("deviation", F.abs(diff_from_median).cast(MONEY))
        return _with_median(df, windows, "deviation", "median_deviation")

    payments = content.filter(is_payment()).select(
        *SERIES_KEY, *JOURNAL_ORDER, "ledger_amount"
    )
    mad = F.col("median_deviation")
    outliers = apply_per_group(payments, SERIES_KEY, add_median_and_mad).filter(
        (mad > 0) & (diff_from_median > mad * mad_threshold)
    )
    return outliers.select(
        *POSTING_KEY,
        "ledger_account",
        "ledger_amount",
        "median_amount",
        "median_deviation",
        "group_size"
    )


def audit_sample(
    content: DataFrame, interval: Decimal = Decimal("5000.00")
) -> DataFrame:
    """Return a monetary-unit sample: payments at the midpoint of each ``interval`` of a source's cumulative spend."""

    def count_sampling_points(amount: Column) -> Column:
        return F.call_function("div", amount + interval / 2, F.lit(interval))

    payments = content.filter(is_payment() & in_home_currency()).select(
        *POSTING_KEY, "ledger_account", "ledger_amount"
    )
    cumulative = running(
        payments, ["source_id"], JOURNAL_ORDER, running_total=total("ledger_amount")
    )
    running_total = F.col("running_total").cast(TOTAL)
    hits = count_sampling_points(running_total) - count_sampling_points(
        running_total - F.col("ledger_amount")
    )
    return cumulative.withColumns(
        {"running_total": running_total, "hits": hits}
    ).filter(F.col("hits") > 0)
