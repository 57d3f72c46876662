"""Asset reports: holdings valuation and receivable settlement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.postings import (
    all_not_null,
    in_home_currency,
    is_debit,
    is_live,
    is_real,
)
from tallyhouse.plans.groups import (
    WindowStrategy,
    maximum,
    minimum,
    apply_per_group,
    total,
)
from tallyhouse.plans.joins import lookup_join
from tallyhouse.schemas import JOURNAL_ORDER, MONEY, POSTING_KEY, TOTAL

RECEIVABLE_ACCOUNT = "Assets:Receivable"


def _get_foreign_postings(content: DataFrame) -> DataFrame:
    return content.filter(
        is_live()
        & is_real()
        & all_not_null("ledger_date", "ledger_amount")
        & ~in_home_currency()
    )


def implied_prices(content: DataFrame) -> DataFrame:
    """Compute each foreign commodity's daily ``price`` as cost divided by quantity over all sources' priced postings."""
    amount = F.col("ledger_amount")
    cost = F.col("ledger_cost")
    priced_postings = _get_foreign_postings(content).filter(
        (F.signum(amount) * F.signum(cost) > 0) & (amount != cost)
    )
    return priced_postings.groupBy(
        "ledger_commodity", F.col("ledger_date").alias("price_date")
    ).agg(
        (F.sum(F.abs(cost)).cast("double") / F.sum(F.abs(amount)).cast("double")).alias(
            "price"
        ),
        F.count("*").alias("postings"),
    )


def _expand_to_year_ends(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Explode each row into one row per year end (``valued_on``) in ``years``, from its own ``year`` onward."""
    exploded = df.withColumn("valued_in", F.explode(F.lit(list(years))))
    filtered = exploded.filter(F.col("year") <= F.col("valued_in"))
    return filtered.withColumn(
        "valued_on", F.make_date("valued_in", F.lit(12), F.lit(31))
    )


def holdings_valuation(content: DataFrame, years: Sequence[int]) -> DataFrame:
    """Value each source's foreign assets at each year end using the latest implied price."""
    daily_prices = implied_prices(content).withColumn("year", F.year("price_date"))
    year_end_prices = (
        _expand_to_year_ends(daily_prices, years)
        .groupBy("ledger_commodity", "valued_on")
        .agg(
            F.max("price_date").alias("price_date"),
            F.max_by("price", "price_date").alias("price"),
        )
    )
    net_purchases = (
        _get_foreign_postings(content)
        .filter(F.col("ledger_account").startswith("Assets:"))
        .groupBy("source_id", "ledger_commodity", F.year("ledger_date").alias("year"))
        .agg(F.sum("ledger_amount").alias("bought"))
    )
    holdings = (
        _expand_to_year_ends(net_purchases, years)
        .groupBy("source_id", "ledger_commodity", "valued_on")
        .agg(F.sum("bought").cast(TOTAL).alias("quantity"))
        .filter(F.col("quantity") != 0)
    )
    market_value = (F.col("quantity").cast("double") * F.col("price")).alias(
        "market_value"
    )
    priced_holdings = lookup_join(
        holdings, year_end_prices, ["ledger_commodity", "valued_on"], "left"
    )
    return priced_holdings.select(
        *holdings.columns, "price_date", "price", market_value
    )


def receivable_settlement(
    content: DataFrame, account: str = RECEIVABLE_ACCOUNT
) -> DataFrame:
    """Allocate each payee's payments to that payee's invoices in FIFO order.

    Invoices and payments each get a running total (``reach``). An invoice is settled by the first payment whose
    running total is at least its own. One descending window pass finds it without joining invoices to payments.
    """
    debtor_keys = ["source_id", "ledger_payee", "ledger_commodity"]
    amount = F.col("ledger_amount")
    is_invoice = F.col("is_invoice")
    running_total = F.col("reach")
    is_receivable = is_live() & is_real() & (F.col("ledger_account") == account)
    postings = content.filter(
        is_receivable & all_not_null("ledger_date") & (amount != 0)
    ).select(
        *debtor_keys,
        *JOURNAL_ORDER,
        "ledger_date",
        "ledger_amount",
        is_debit().alias("is_invoice"),
    )

    def allocate_payments(df: DataFrame, windows: WindowStrategy) -> DataFrame:
        fifo_order = ["ledger_date", *JOURNAL_ORDER]
        df = windows.running(
            df, [*debtor_keys, "is_invoice"], fifo_order, reach=total(F.abs(amount))
        )
        payment_date = F.when(~is_invoice, F.col("ledger_date"))
        df = windows.running(
            df,
            debtor_keys,
            [running_total.desc(), is_invoice],
            settled_on=minimum(payment_date),
        )
        return windows.overall(
            df, debtor_keys, received=maximum(F.when(~is_invoice, running_total))
        )

    outstanding = F.least(
        amount, F.greatest(running_total - zero_if_null("received"), F.lit(0))
    )
    invoices = apply_per_group(postings, debtor_keys, allocate_payments).filter(
        is_invoice
    )
    return invoices.select(
        *POSTING_KEY,
        "ledger_payee",
        "ledger_date",
        "ledger_amount",
        (amount - outstanding).cast(MONEY).alias("paid"),
        outstanding.cast(MONEY).alias("outstanding"),
        "settled_on",
    )
