"""Point-in-time queries over ledger versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import amount_if, zero_if_null, sum_or_zero
from tallyhouse.functions.postings import (
    all_not_null,
    is_live,
    is_valid_at,
    ledger_month,
    explode_version_events,
    was_ever_valid,
)
from tallyhouse.functions.times import utc_date, utc_midnight
from tallyhouse.plans.groups import maximum, row_count, running, total
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import POSTING_COLUMNS, SERIES_KEY

# Year-end balances are treated as published on the first day of this month in the following year.
_PUBLICATION_MONTH = 4


def postings_as_of(
    versions: DataFrame, content: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each source's postings at its latest version created at or before ``as_of``."""
    eligible_versions = versions.filter(F.col("created_on") <= as_of)
    latest_versions = eligible_versions.groupBy("source_id").agg(
        F.max("ledger_version").alias("as_of_version")
    )
    snapshot = lookup_join(content, latest_versions, ["source_id"]).filter(
        is_valid_at(F.col("as_of_version"))
    )
    return snapshot.select(
        "source_id", "as_of_version", "version_from", *POSTING_COLUMNS
    )


def with_version_numbers(versions: DataFrame) -> DataFrame:
    """Add a per-source ``version_no`` and a ``previous`` struct with the prior version and its creation time."""
    return running(
        versions.filter(all_not_null("source_id")),
        ["source_id"],
        ["ledger_version"],
        version_no=row_count(),
        previous=maximum(F.struct("ledger_version", "created_on")).before(),
    )


def compute_version_totals(
    versions: DataFrame, deltas: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    """Sum each metric's ``deltas`` for every version in ``versions`` and add a running ``<metric>_to_date``.

    ``deltas`` has ``source_id`` and ``ledger_version``, and may include versions missing from ``versions``.
    Summing deltas processes each posting twice, whereas a range join would duplicate it for every version it spans.
    """
    listed_versions = versions.filter(all_not_null("source_id")).select(
        "source_id", "ledger_version", F.lit(True).alias("listed")
    )
    version_deltas = (
        deltas.unionByName(listed_versions, allowMissingColumns=True)
        .groupBy("source_id", "ledger_version")
        .agg(
            F.max("listed").alias("listed"),
            *[zero_if_null(F.sum(name)).alias(name) for name in metric_cols],
        )
    )
    running_totals = {f"{name}_to_date": total(name) for name in metric_cols}
    return (
        running(
            materialize(version_deltas),
            ["source_id"],
            ["ledger_version"],
            **running_totals,
        )
        .filter("listed")
        .drop("listed")
    )


def version_history(versions: DataFrame, content: DataFrame) -> DataFrame:
    """Count the postings each version opened and closed, and the postings valid after it."""
    sign = F.col("sign")
    deltas = content.select(
        "source_id", was_ever_valid().alias("counts"), explode_version_events()
    ).withColumns(
        {
            "rows_opened": (sign > 0).cast("int"),
            "rows_closed": (sign < 0).cast("int"),
            "valid": F.when(F.col("counts"), sign),
        }
    )
    counts = compute_version_totals(
        versions, deltas, ["rows_opened", "rows_closed", "valid"]
    )
    history = with_version_numbers(versions).join(
        counts.drop("source_id"), "ledger_version"
    )
    return history.select(
        "ledger_version",
        "source_id",
        "created_on",
        F.col("version_no").cast("int"),
        F.col("previous.ledger_version").alias("previous_version"),
        "rows_opened",
        "rows_closed",
        F.col("valid_to_date").alias("rows_valid"),
    )


def restated_months(versions: DataFrame, content: DataFrame) -> DataFrame:
    """Compute each version's net change to months that ended before its source's previous version was created."""
    open_from = F.trunc(utc_date("previous.created_on"), "month").alias("open_from")
    version_cutoffs = with_version_numbers(versions).select(
        "source_id", "ledger_version", open_from
    )
    events = content.select(
        *SERIES_KEY, ledger_month(), "ledger_amount", explode_version_events()
    )
    late_events = lookup_join(
        events, version_cutoffs, ["source_id", "ledger_version"]
    ).filter("ledger_month < open_from")
    by_month = late_events.groupBy(
        "ledger_version",
        "ledger_month",
        "ledger_account",
        "ledger_commodity",
        "source_id",
    )
    restatements = by_month.agg(
        sum_or_zero(F.col("sign") * F.col("ledger_amount")).alias("restated_by")
    )
    return restatements.filter(F.col("restated_by") != 0)


def year_end_then_and_now(
    versions: DataFrame, content: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the year-end balances whose current value differs from the value three months after year end."""

    def get_published_version(year: int) -> Column:
        is_before_cutoff = F.col("created_on") < utc_midnight(
            year + 1, _PUBLICATION_MONTH, 1
        )
        known_version = F.max(F.when(is_before_cutoff, F.col("ledger_version")))
        return F.struct(
            F.lit(year).alias("balance_year"), known_version.alias("known_version")
        )

    published_versions = versions.groupBy("source_id").agg(
        F.array(*map(get_published_version, years)).alias("year_ends")
    )
    postings_by_year = lookup_join(content, published_versions, ["source_id"]).select(
        *content.columns, F.inline("year_ends")
    )
    eligible_postings = postings_by_year.filter(
        all_not_null("known_version") & (F.year("ledger_date") <= F.col("balance_year"))
    )
    by_account = eligible_postings.groupBy(
        "source_id",
        "balance_year",
        "ledger_account",
        "ledger_commodity",
        "known_version",
    )
    balances = by_account.agg(
        sum_or_zero(amount_if(is_valid_at(F.col("known_version")))).alias(
            "balance_then"
        ),
        sum_or_zero(amount_if(is_live())).alias("balance_now"),
    )
    return balances.filter(F.col("balance_then") != F.col("balance_now"))
