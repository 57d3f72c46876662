"""Consistency checks across warehouse tables, needed because Parquet does not enforce key constraints."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import credit_amount, debit_amount, zero_if_null
from tallyhouse.functions.postings import (
    all_not_null,
    explode_version_events,
    was_ever_valid,
)
from tallyhouse.operators.history.timeline import compute_version_totals
from tallyhouse.plans.groups import running, total
from tallyhouse.plans.joins import add_membership_flag, lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import POSTING_KEY, TOTAL
from tallyhouse.sources.tables import Tables

# Older loads recorded their totals rounded to whole units.
ROUNDING_TOLERANCE = Decimal("0.50")


def _count_violations(
    table_name: str, weighted_rows: DataFrame, **rules: Column
) -> DataFrame:
    """Return one row per rule, summing ``count`` over the rows that violate it."""
    counts = weighted_rows.agg(
        *[
            zero_if_null(F.sum(F.when(is_violated, F.col("count")))).alias(name)
            for name, is_violated in rules.items()
        ]
    )
    labelled = counts.withColumn("table_name", F.lit(table_name))
    return labelled.unpivot("table_name", list(rules), "rule_name", "violations")


def _count_duplicate_keys(
    table_name: str, df: DataFrame, keys: list[str], rule_name: str = "primary_key"
) -> DataFrame:
    duplicate_counts = df.groupBy(*keys).agg((F.count("*") - 1).alias("count"))
    return _count_violations(
        table_name, duplicate_counts, **{rule_name: F.col("count") > 0}
    )


def _summarize_foreign_keys(
    df: DataFrame,
    required_columns: list[str],
    version_columns: list[str],
    source_ids: DataFrame,
    version_owners: DataFrame,
) -> DataFrame:
    """Aggregate a table to its distinct foreign key combinations, each with its ``count`` and parent lookup results."""
    references = df.groupBy(
        "source_id",
        *version_columns,
        (~all_not_null(*required_columns)).alias("incomplete"),
    ).count()
    references = add_membership_flag(
        references, "source_id", source_ids, "source_listed"
    )
    for column in version_columns:
        references = lookup_join(
            references, version_owners.toDF(column, f"{column}_row"), [column], "left"
        )
    return references


def _build_foreign_key_rules(version_columns: list[str]) -> dict[str, Column]:
    rules = {
        "not_null": F.col("incomplete"),
        "source_exists": all_not_null("source_id") & ~F.col("source_listed"),
    }
    if version_columns:
        missing_versions = [
            all_not_null(column) & ~all_not_null(f"{column}_row")
            for column in version_columns
        ]
        source_mismatches = [
            F.col(f"{column}_row.source_id") != F.col("source_id")
            for column in version_columns
        ]
        rules |= {
            "version_exists": reduce(or_, missing_versions),
            "version_owner": reduce(or_, source_mismatches),
        }
    return rules


def integrity_audit(tables: Tables) -> DataFrame:
    """Count the rows that violate each key and referential integrity rule, per base table."""
    sources = tables.sources.withColumn("count", F.lit(1))
    results = [
        _count_duplicate_keys("ledger_sources", sources, ["source_id"]),
        _count_duplicate_keys(
            "ledger_sources", sources, ["ledger_label"], "unique_label"
        ),
        _count_violations(
            "ledger_sources",
            sources,
            not_null=~all_not_null("source_id", "ledger_label", "first_loaded"),
        ),
    ]
    source_ids = sources.select("source_id").distinct()
    version_owners = materialize(
        tables.versions.groupBy("ledger_version").agg(
            F.struct(F.min("source_id").alias("source_id"))
        )
    )
    source_required_rule = {"source_given": ~all_not_null("source_id")}
    version_order_rule = {"version_order": F.col("version_to") <= F.col("version_from")}
    for table_name, primary_key, required_columns, version_columns, table_rules in (
        (
            "ledger_versions",
            ["ledger_version"],
            ["created_on"],
            [],
            source_required_rule,
        ),
        (
            "ledger_metadata",
            ["ledger_version", "metadata_label"],
            [],
            ["ledger_version"],
            source_required_rule,
        ),
        (
            "ledger_stats",
            ["ledger_version", "stats_label"],
            [],
            ["ledger_version"],
            source_required_rule,
        ),
        (
            "ledger_content",
            POSTING_KEY,
            [],
            ["version_from", "version_to"],
            version_order_rule,
        ),
    ):
        df = tables.history if table_name == "ledger_content" else tables[table_name]
        references = _summarize_foreign_keys(
            df,
            [*primary_key, *required_columns],
            version_columns,
            source_ids,
            version_owners,
        )
        results.append(_count_duplicate_keys(table_name, df, primary_key))
        results.append(
            _count_violations(
                table_name,
                references,
                **_build_foreign_key_rules(version_columns),
                **table_rules,
            )
        )
    return reduce(DataFrame.union, results)


def recompute_statistics(versions: DataFrame, content: DataFrame) -> DataFrame:
    """Recompute the four per-version statistics that can be derived from the stored history alone."""
    sign = F.col("sign")
    events = content.filter(was_ever_valid()).select(
        "source_id", "ledger_account", "ledger_amount", explode_version_events()
    )
    deltas = events.groupBy("source_id", "ledger_account", "ledger_version").agg(
        F.sum(sign).alias("lines"),
        F.sum(sign * debit_amount()).cast(TOTAL).alias("debits"),
        F.sum(sign * credit_amount()).cast(TOTAL).alias("credits"),
    )
    # Tracking when each account becomes active or inactive makes the distinct count additive like the other metrics.
    deltas = running(
        materialize(deltas),
        ["source_id", "ledger_account"],
        ["ledger_version"],
        held=total("lines"),
    )
    is_active = F.col("held") > 0
    was_active = F.col("held") > F.col("lines")
    deltas = deltas.withColumn(
        "accounts",
        F.when(
            all_not_null("ledger_account"),
            is_active.cast("int") - was_active.cast("int"),
        ),
    )

    labels = {
        "lines": "batch lines",
        "accounts": "batch unique accounts",
        "debits": "batch sum of debits",
        "credits": "batch sum of credits",
    }
    totals = compute_version_totals(versions, deltas, list(labels))
    stat_columns = [
        F.col(f"{name}_to_date").cast(TOTAL).alias(label)
        for name, label in labels.items()
    ]
    return totals.unpivot(
        ["ledger_version", "source_id"], stat_columns, "stats_label", "recomputed"
    )


def stats_reconciliation(
    versions: DataFrame, stats: DataFrame, content: DataFrame
) -> DataFrame:
    """Return statistics whose recorded value is missing or differs from the recomputed one, e.g. after data loss."""
    join_keys = ["ledger_version", "stats_label"]
    recorded = stats.select(*join_keys, F.col("stats_value").alias("recorded"))
    joined = recompute_statistics(versions, content).join(recorded, join_keys, "left")
    is_mismatch = ~all_not_null("recorded") | (
        F.abs(F.col("recorded") - F.col("recomputed")) > ROUNDING_TOLERANCE
    )
    return joined.filter(is_mismatch).select(
        *join_keys, "source_id", "recorded", "recomputed"
    )
