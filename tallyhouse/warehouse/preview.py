"""Dry runs of pending loads, each compared independently with the stored ledger.

The functions take deduplicated ``requests`` and the typed ``postings`` of those requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.digests import content_digest, multiset_digest
from tallyhouse.functions.postings import all_not_null, is_live
from tallyhouse.plans.groups import (
    WindowStrategy,
    maximum,
    minimum,
    apply_per_group,
    row_count,
)
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize

_MATCH_KEY = ["digest", "load_id"]
_DISPLAY_COLUMNS = ["ledger_account", "ledger_amount"]


def _union_incoming_and_live(
    requests: DataFrame, postings: DataFrame, sources: DataFrame, content: DataFrame
) -> DataFrame:
    """Union each load's postings, flagged as ``incoming``, with the live postings for its label."""
    columns = [
        content_digest().alias("digest"),
        "ledger_line",
        "ledger_entry",
        *_DISPLAY_COLUMNS,
    ]
    incoming = materialize(
        postings.select("load_id", *columns, F.lit(True).alias("incoming"))
    )

    loads = requests.join(incoming.select("load_id").distinct(), "load_id")
    targets = loads.join(sources, "ledger_label").select("source_id", "load_id")
    live = lookup_join(content.filter(is_live()), targets, ["source_id"])
    stored = materialize(
        live.select("load_id", *columns, F.lit(False).alias("incoming"), "version_from")
    )
    return incoming.unionByName(stored, allowMissingColumns=True)


def _incoming_value(column: str) -> Column:
    return F.when(F.col("incoming"), F.col(column))


def _stored_value(column: str) -> Column:
    return F.when(~F.col("incoming"), F.col(column))


def diff_existence(
    requests: DataFrame, postings: DataFrame, sources: DataFrame, content: DataFrame
) -> DataFrame:
    """Classify postings by whether their content exists on the other side of the diff, ignoring duplicate counts."""

    def add_match_columns(df: DataFrame, windows: WindowStrategy) -> DataFrame:
        stored_line = minimum(_stored_value("ledger_line"))
        df = windows.overall(df, [*_MATCH_KEY, "ledger_line"], same_line=stored_line)
        return windows.overall(
            df, _MATCH_KEY, first_line=stored_line, still_there=maximum("incoming")
        )

    status = (
        F.when(~F.col("incoming"), "removed")
        .when(all_not_null("same_line"), "unmodified")
        .when(all_not_null("first_line"), "moved")
        .otherwise("new")
    )
    compared = apply_per_group(
        _union_incoming_and_live(requests, postings, sources, content),
        _MATCH_KEY,
        add_match_columns,
    )
    return compared.filter("incoming OR NOT still_there").select(
        "load_id",
        status.alias("status"),
        _incoming_value("ledger_line").alias("new_line"),
        _incoming_value("ledger_entry").alias("new_entry"),
        F.coalesce("same_line", "first_line").alias("old_line"),
        *_DISPLAY_COLUMNS,
    )


def diff_paired(
    requests: DataFrame, postings: DataFrame, sources: DataFrame, content: DataFrame
) -> DataFrame:
    """Match identical postings one-to-one, first on the same line and then across lines, as a load does."""

    def pair_postings(df: DataFrame, windows: WindowStrategy) -> DataFrame:
        line_key = [*_MATCH_KEY, "ledger_line"]
        numbered = windows.running(
            df,
            [*line_key, "incoming"],
            ["ledger_entry", "version_from"],
            seat=row_count(),
        )
        line_pairs = numbered.groupBy(*line_key, "seat", *_DISPLAY_COLUMNS).agg(
            F.max(_incoming_value("ledger_entry")).alias("new_entry"),
            F.max(_stored_value("ledger_entry")).alias("old_entry"),
            F.max("version_from").alias("old_version_from"),
        )
        line_pairs = line_pairs.withColumns(
            {"has_new": all_not_null("new_entry"), "has_old": all_not_null("old_entry")}
        )
        ranked = windows.running(
            line_pairs,
            [*_MATCH_KEY, "has_new", "has_old"],
            ["ledger_line", "seat"],
            turn=row_count(),
        )
        return ranked.groupBy(
            *_MATCH_KEY,
            *_DISPLAY_COLUMNS,
            F.expr("has_new AND has_old").alias("in_place"),
            "turn",
        ).agg(
            F.max(F.when(F.col("has_new"), F.col("ledger_line"))).alias("new_line"),
            F.max(F.when(F.col("has_old"), F.col("ledger_line"))).alias("old_line"),
            *[
                F.max(name).alias(name)
                for name in ("new_entry", "old_entry", "old_version_from")
            ],
        )

    status = (
        F.when(F.col("in_place"), "unmodified")
        .when(~all_not_null("old_line"), "new")
        .when(~all_not_null("new_line"), "removed")
        .otherwise("moved")
    )
    position_columns = [
        "new_line",
        "new_entry",
        "old_version_from",
        "old_line",
        "old_entry",
    ]
    pairs = apply_per_group(
        _union_incoming_and_live(requests, postings, sources, content),
        _MATCH_KEY,
        pair_postings,
    )
    return pairs.select(
        "load_id", status.alias("status"), *position_columns, *_DISPLAY_COLUMNS
    )


def duplicate_loads(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Match each load to the first load, under any label, with the same multiset of posting contents."""
    posting_digests = postings.select("load_id", content_digest().alias("digest"))
    load_digests = posting_digests.groupBy("load_id").agg(
        F.count("*").alias("row_count"), multiset_digest("digest").alias("body")
    )
    loads = materialize(
        load_digests.join(requests.select("load_id", "ledger_label"), "load_id")
    )
    first_loads = loads.groupBy("row_count", "body").agg(
        F.min("load_id").alias("first_load_id"),
        F.min_by("ledger_label", "load_id").alias("first_label"),
    )
    is_duplicate = (F.col("first_load_id") != F.col("load_id")).alias("is_duplicate")
    return lookup_join(loads, first_loads, ["row_count", "body"]).select(
        "load_id",
        "ledger_label",
        "row_count",
        "first_load_id",
        "first_label",
        is_duplicate,
    )
