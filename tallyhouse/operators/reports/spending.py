"""Spending reports: top payees, recurring payments and flows between accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_number
from tallyhouse.functions.postings import (
    all_not_null,
    in_home_currency,
    is_expense,
    is_live,
    is_payment,
    is_real,
    ledger_month,
)
from tallyhouse.plans.groups import WindowStrategy, apply_per_group, total
from tallyhouse.plans.pairs import MAX_CHUNK_ROWS, explode_pairs, chunk_with_windows


def top_payees(content: DataFrame, top: int = 5) -> DataFrame:
    """Return the top payees by home-currency spend per source and year, with their share of the total."""
    is_spending = is_live() & is_real() & is_expense() & in_home_currency()
    postings = content.filter(
        is_spending
        & all_not_null("ledger_date", "ledger_amount")
        & (F.col("ledger_payee") != "")
    )
    payee_totals = postings.groupBy(
        "source_id", F.year("ledger_date").alias("year"), "ledger_payee"
    ).agg(F.sum("ledger_amount").alias("spent"), F.count("*").alias("postings"))
    payee_totals = payee_totals.filter(F.col("spent") > 0)

    # Spark also applies the rank limit on the map side, so only each task's top N rows per group are shuffled.
    rank_window = Window.partitionBy("source_id", "year").orderBy(
        F.desc("spent"), "ledger_payee"
    )
    top_ranked = payee_totals.withColumn(
        "payee_rank", F.row_number().over(rank_window)
    ).filter(F.col("payee_rank") <= top)
    annual_totals = payee_totals.groupBy("source_id", "year").agg(
        F.sum("spent").alias("all_spent")
    )
    share = (F.col("spent").cast("double") / F.col("all_spent").cast("double")).alias(
        "share"
    )
    return top_ranked.join(annual_totals, ["source_id", "year"]).select(
        "source_id", "year", "payee_rank", "ledger_payee", "spent", "postings", share
    )


def recurring_payments(content: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which a source paid the same amount to one payee on one account."""
    charge_keys = [
        "source_id",
        "ledger_payee",
        "ledger_account",
        "ledger_commodity",
        "ledger_amount",
    ]
    payments = content.filter(
        is_payment() & all_not_null("ledger_date", "ledger_payee", "ledger_commodity")
    )
    monthly_counts = payments.groupBy(*charge_keys, ledger_month()).count()
    # Gaps and islands: month and rank both increase by one within a run, so their difference identifies it.
    rank = F.row_number().over(Window.partitionBy(*charge_keys).orderBy("ledger_month"))
    with_run_id = monthly_counts.withColumn("run", month_number("ledger_month") - rank)
    runs = with_run_id.groupBy(*charge_keys, "run").agg(
        F.min("ledger_month").alias("first_month"),
        F.max("ledger_month").alias("last_month"),
        F.count("*").cast("int").alias("months"),
        F.sum("count").alias("postings"),
    )
    return runs.filter(F.col("months") >= min_months).drop("run")


def account_flows(content: DataFrame) -> DataFrame:
    """Sum the value transferred from each credited account to each debited account in the same transaction.

    Each credit is allocated to its transaction's debits pro rata by cost. Postings are pre-aggregated
    by account and side, so a transaction generates only one pair for each output row it contributes to.
    """
    transaction_keys = ["source_id", "ledger_line"]
    side_keys = [*transaction_keys, "is_debit"]
    postings = content.filter(is_live() & is_real() & (F.col("ledger_cost") != 0))
    legs = postings.groupBy(
        *transaction_keys,
        (F.col("ledger_cost") > 0).alias("is_debit"),
        "ledger_account",
    ).agg(F.abs(F.sum("ledger_cost")).alias("cost"))

    def build_weighted_chunks(df: DataFrame, windows: WindowStrategy) -> DataFrame:
        cost = F.col("cost").cast("double")
        weight = F.when(
            F.col("is_debit"), cost / F.col("side_cost").cast("double")
        ).otherwise(cost)
        weighted = windows.overall(df, side_keys, side_cost=total("cost")).withColumn(
            "weight", weight
        )
        with_credit_count = windows.overall(
            weighted,
            transaction_keys,
            credit_legs=total((~F.col("is_debit")).cast("int")),
        )
        return chunk_with_windows(
            with_credit_count,
            windows,
            [*side_keys, "credit_legs"],
            ["ledger_account", "weight"],
        )

    chunks = apply_per_group(legs, transaction_keys, build_weighted_chunks)
    credits = chunks.filter(~F.col("is_debit")).select(
        *transaction_keys, "bundle_no", F.col("members").alias("credit")
    )
    # Replicate debits for each credit chunk, so a large transaction can be joined in one task per credit chunk.
    credit_chunk_id = F.explode(
        F.expr(f"sequence(0, (credit_legs - 1) div {MAX_CHUNK_ROWS})")
    ).alias("bundle_no")
    debits = chunks.filter(F.col("is_debit")).select(
        *transaction_keys, credit_chunk_id, F.col("members").alias("debit")
    )
    flows = explode_pairs(
        credits.join(debits, [*transaction_keys, "bundle_no"]), "credit", "debit"
    ).select(
        "source_id",
        F.col("credit.ledger_account").alias("from_account"),
        F.col("debit.ledger_account").alias("to_account"),
        (F.col("credit.weight") * F.col("debit.weight")).alias("flow"),
    )
    return flows.groupBy("source_id", "from_account", "to_account").agg(
        F.sum("flow").alias("flow"), F.count("*").alias("transactions")
    )
