"""Monthly totals across all sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.postings import is_live, ledger_month
from tallyhouse.operators.reports.current import with_labels
from tallyhouse.schemas import BALANCE, CONTENT_COLUMNS, SERIES_KEY


def consolidated_summary(sources: DataFrame, content: DataFrame) -> DataFrame:
    """Return monthly totals per label and across all labels (``all_sources`` is true), without eliminations."""
    monthly = (
        content.filter(is_live())
        .groupBy(*SERIES_KEY, ledger_month())
        .agg(F.sum("ledger_amount").alias("amount"))
    )
    group_keys = ["ledger_month", "ledger_account", "ledger_commodity"]
    grouped = with_labels(monthly, sources).groupingSets(
        [["ledger_label", *group_keys], group_keys], "ledger_label", *group_keys
    )
    totals = grouped.agg(
        (F.grouping("ledger_label") == 1).alias("all_sources"),
        F.sum("amount").cast(BALANCE).alias("ledger_amount"),
        F.count("*").alias("sources"),
    )
    return totals.select(
        "all_sources", "ledger_label", *group_keys, "ledger_amount", "sources"
    )


def deduplicated_consolidation(content: DataFrame) -> DataFrame:
    """Return monthly totals before and after deduplicating postings across sources.

    Identical postings are counted up to their maximum count in any one source, which preserves legitimate repeats.
    """
    source_counts = (
        content.filter(is_live()).groupBy("source_id", *CONTENT_COLUMNS).count()
    )
    content_counts = source_counts.groupBy(*CONTENT_COLUMNS).agg(
        F.sum("count").alias("gross"), F.max("count").alias("kept")
    )
    amount = zero_if_null("ledger_amount")
    return content_counts.groupBy(
        ledger_month(), "ledger_account", "ledger_commodity"
    ).agg(
        F.sum("gross").alias("gross_postings"),
        F.sum(F.col("gross") * amount).cast(BALANCE).alias("gross_amount"),
        F.sum("kept").alias("kept_postings"),
        F.sum(F.col("kept") * amount).cast(BALANCE).alias("kept_amount"),
    )
