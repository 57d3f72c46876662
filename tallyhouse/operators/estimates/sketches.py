"""Single-pass estimates of distinct counts, quantiles and frequent items across all sources."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.postings import (
    account_root,
    all_not_null,
    is_live,
    ledger_month,
)

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
# A payee's count error is at most 3.5 times the total posting count divided by this value, about 0.02%.
_MAX_TRACKED_PAYEES = 16_384
# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))


def approx_distinct_counts(content: DataFrame) -> DataFrame:
    """Estimate distinct counts of accounts, payees and sources per month, per year and overall.

    Only monthly sketches are built from postings. Yearly and overall counts come from unions of those sketches.
    """
    metric_columns = {
        "accounts": "ledger_account",
        "payees": "ledger_payee",
        "sources": "source_id",
    }
    # Hash values first, because the sketch would ignore empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), _HLL_PRECISION
        ).alias(name)
        for name, column in metric_columns.items()
    ]
    dated_postings = content.filter(is_live() & all_not_null("ledger_date"))
    monthly = dated_postings.groupBy(ledger_month()).agg(
        F.count("*").alias("postings"), *sketches
    )
    period_starts = {
        "month": F.col("ledger_month"),
        "year": F.trunc("ledger_month", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = monthly.withColumns(period_starts).unpivot(
        ["postings", *metric_columns], list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("postings").alias("postings"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in metric_columns
        ],
    )


def approx_amount_quantiles(content: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of absolute amounts, per account root and commodity."""
    abs_amount = F.abs("ledger_amount")
    postings = content.filter(
        is_live() & all_not_null("ledger_account", "ledger_amount")
    )
    group_stats = postings.groupBy(
        account_root().alias("account_root"), "ledger_commodity"
    ).agg(
        F.count("*").alias("postings"),
        F.percentile_approx(abs_amount, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max(abs_amount).alias("largest"),
    )
    quantiles = [
        F.col("quantiles")[i].alias(name)
        for i, name in enumerate(["p50", "p90", "p99"])
    ]
    return group_stats.select(
        "account_root", "ledger_commodity", "postings", *quantiles, "largest"
    )


def approx_frequent_payees(content: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return all payees on at least ``min_share`` of postings with a payee. May include some just below that share."""
    threshold = min_share - 3.5 / _MAX_TRACKED_PAYEES
    if threshold <= 0:
        raise ValueError(f"The sketch cannot tell a share of {min_share} from none")
    postings = content.filter(is_live() & (F.col("ledger_payee") != "")).withColumn(
        "merge_group", _merge_group()
    )
    partial_sketches = postings.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(ledger_payee, {_MAX_TRACKED_PAYEES})").alias(
            "sketch"
        ),
        F.count("*").alias("postings"),
    )
    top_k = min(ceil(2 / threshold), _MAX_TRACKED_PAYEES)
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketch to merge.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_PAYEES}), {top_k})"
        ).alias("top"),
        F.sum("postings").alias("total_postings"),
    )
    payees = merged.select(
        F.inline("top").alias("ledger_payee", "estimated_postings"), "total_postings"
    )
    return payees.filter(
        F.col("estimated_postings") >= F.col("total_postings") * threshold
    )
