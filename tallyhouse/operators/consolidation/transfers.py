"""Transfers between organizations, which appear as a debit in one source and a credit in another."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import amount_if, sum_or_zero
from tallyhouse.functions.postings import (
    all_not_null,
    is_debit,
    is_live,
    posting_location_columns,
    transfer_counterparty,
)
from tallyhouse.operators.reports.current import with_labels
from tallyhouse.plans.pairs import Blocks, explode_pairs, has_multiple_values
from tallyhouse.schemas import JOURNAL_ORDER, POSTING_KEY

# Maximum number of days between the two legs of a transfer.
MAX_DAYS = 3
# Join keys shared by both legs of a transfer.
AMOUNT_KEYS = ["ledger_commodity", "amount"]


def get_transfer_postings(content: DataFrame) -> DataFrame:
    """Return the live postings on transfer accounts."""
    postings = content.filter(
        is_live() & F.col("ledger_account").contains(":Transfer:")
    )
    return postings.select(
        *POSTING_KEY, "ledger_date", "ledger_commodity", "ledger_amount"
    )


def get_ranked_transfer_postings(sources: DataFrame, content: DataFrame) -> DataFrame:
    """Return transfer postings from registered sources, with a ``posting`` struct as identifier and tie-breaker."""
    labelled = with_labels(get_transfer_postings(content), sources)
    return labelled.withColumn(
        "posting", F.struct("ledger_label", *JOURNAL_ORDER, "source_id")
    )


def transfer_legs(postings: DataFrame) -> DataFrame:
    """Return transfer postings eligible for matching, with their absolute ``amount``, ``day`` and ``is_debit``."""
    eligible = postings.filter(
        all_not_null("ledger_date", "ledger_commodity") & (F.col("ledger_amount") != 0)
    )
    legs = eligible.withColumns(
        {
            "amount": F.abs("ledger_amount"),
            "day": F.unix_date("ledger_date"),
            "is_debit": is_debit(),
        }
    )
    return legs.drop("ledger_date", "ledger_amount")


def _join_nearby_days(
    debits: DataFrame, credits: DataFrame, max_days: int
) -> DataFrame:
    """Equi-join debits to credits within ``max_days``. Joining on the credit's day reduces skew from common amounts."""
    exploded_debits = debits.withColumn(
        "days_apart", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
    )
    return exploded_debits.withColumn("day", F.col("day") + F.col("days_apart")).join(
        credits, [*AMOUNT_KEYS, "day"]
    )


def transfer_matches(
    sources: DataFrame, content: DataFrame, max_days: int = MAX_DAYS
) -> DataFrame:
    """Return debits and credits from different sources that are each other's nearest match.

    Among postings with the same side, amount and day, the best match is always the first, or the first from another
    source if that one shares the opposite leg's source. All others are pruned before the join, so its size does
    not depend on how often a transfer is repeated.
    """
    group_keys = [*AMOUNT_KEYS, "day", "is_debit"]
    legs = transfer_legs(get_ranked_transfer_postings(sources, content))
    first_per_source = legs.groupBy(*group_keys, "source_id").agg(
        F.min("posting").alias("posting")
    )
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy("posting"))
    top_legs = first_per_source.withColumn("place", rank).filter(F.col("place") <= 2)

    debits = top_legs.filter("is_debit").select(
        *AMOUNT_KEYS, "day", F.col("posting").alias("debit")
    )
    credits = top_legs.filter("NOT is_debit").select(
        *AMOUNT_KEYS, "day", F.col("posting").alias("credit")
    )
    candidates = _join_nearby_days(debits, credits, max_days).filter(
        "debit.source_id <> credit.source_id"
    )

    def is_best_match(side: str, other_side: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(side).orderBy(F.abs("days_apart"), other_side)
            )
            == 1
        )

    flagged = candidates.withColumn(
        "mutual", is_best_match("debit", "credit") & is_best_match("credit", "debit")
    )
    return flagged.filter("mutual").select(
        *posting_location_columns("debit", "ledger_label"),
        *posting_location_columns("credit", "ledger_label"),
        *AMOUNT_KEYS,
        "days_apart"
    )


def find_transfer_candidates(legs: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Return candidate debit-credit pairs from `transfer_legs` output where at least one leg ``is_new``."""
    blocks = Blocks(legs, [*AMOUNT_KEYS, "day", "is_debit", "is_new"], POSTING_KEY)
    debits = (
        blocks.named("debit").filter("is_debit").select(*AMOUNT_KEYS, "day", "debit")
    )
    credits = (
        blocks.named("credit")
        .filter("NOT is_debit")
        .select(*AMOUNT_KEYS, "day", "credit")
    )
    block_pairs = _join_nearby_days(debits, credits, max_days)
    matches = block_pairs.filter(
        F.expr("debit.is_new OR credit.is_new") & has_multiple_values("debit", "credit")
    )

    tiles = blocks.fill(blocks.fill(matches, "debit"), "credit")
    pairs = explode_pairs(tiles, "debit", "credit").filter(
        "debit.source_id <> credit.source_id"
    )
    return pairs.select(
        *posting_location_columns("debit", "source_id"),
        *posting_location_columns("credit", "source_id"),
        *AMOUNT_KEYS,
        "days_apart"
    )


def transfer_reconciliation(sources: DataFrame, content: DataFrame) -> DataFrame:
    """Sum the transfers each pair of organizations booked against each other, and check whether they net to zero."""
    postings = content.filter(is_live() & all_not_null("ledger_amount")).withColumn(
        "other", transfer_counterparty()
    )
    transfers = with_labels(postings, sources).filter(
        F.col("other") != F.col("ledger_label")
    )
    is_booked_by_a = F.col("ledger_label") < F.col("other")
    pair_totals = transfers.groupBy(
        F.least("ledger_label", "other").alias("label_a"),
        F.greatest("ledger_label", "other").alias("label_b"),
        "ledger_commodity",
    ).agg(
        F.count_if(is_booked_by_a).alias("postings_a"),
        F.count_if(~is_booked_by_a).alias("postings_b"),
        sum_or_zero(amount_if(is_booked_by_a)).alias("booked_a"),
        sum_or_zero(amount_if(~is_booked_by_a)).alias("booked_b"),
        sum_or_zero("ledger_amount").alias("difference"),
    )
    return pair_totals.withColumn("agreed", F.col("difference") == 0)
