"""Posting-level change history, derived from the rows that each version opened and closed."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.digests import content_digest
from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.postings import (
    is_live,
    explode_version_events,
    was_ever_valid,
)
from tallyhouse.plans.graphs import find_chain_roots
from tallyhouse.plans.groups import (
    WindowStrategy,
    maximum,
    apply_per_group,
    row_count,
    total,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import CONTENT_COLUMNS, JOURNAL_ORDER, POSTING_KEY

# A replacement that differs in more columns than this is treated as a new posting rather than an edit.
MAX_EDITED_FIELDS = 2
_OPEN_END_VERSION = 2**63 - 1


def version_change_feed(content: DataFrame) -> DataFrame:
    """Return the postings each version added, moved or removed, pairing identical closed and opened rows in order."""
    detail_columns = [
        "ledger_date",
        "ledger_account",
        "ledger_commodity",
        "ledger_amount",
    ]
    match_keys = ["digest", "source_id", "ledger_version"]
    hashed = content.withColumn("digest", content_digest())
    events = materialize(
        hashed.select(*POSTING_KEY, *detail_columns, "digest", explode_version_events())
    )

    def get_event_value(sign: int, column: str) -> Column:
        return F.max(F.when(F.col("sign") == sign, F.col(column)))

    def pair_events(df: DataFrame, windows: WindowStrategy) -> DataFrame:
        numbered = windows.running(
            df, [*match_keys, "sign"], JOURNAL_ORDER, copy=row_count()
        )
        return numbered.groupBy(*match_keys, *detail_columns, "copy").agg(
            get_event_value(-1, "version_from").alias("old_version_from"),
            get_event_value(-1, "ledger_line").alias("old_line"),
            get_event_value(-1, "ledger_entry").alias("old_entry"),
            get_event_value(1, "ledger_line").alias("new_line"),
            get_event_value(1, "ledger_entry").alias("new_entry"),
        )

    change_type = F.when(F.col("old_line").isNull(), "new").when(
        F.col("new_line").isNull(), "removed"
    )
    location_columns = [
        "old_version_from",
        "old_line",
        "old_entry",
        "new_line",
        "new_entry",
    ]
    pairs = apply_per_group(events, match_keys, pair_events)
    return pairs.select(
        "source_id",
        "ledger_version",
        change_type.otherwise("moved").alias("change_type"),
        *location_columns,
        *detail_columns,
    )


def _differs(column: str) -> Column:
    return ~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))


def _find_edited_pairs(content: DataFrame) -> DataFrame:
    """Pair ``old`` and ``new`` content at one line and entry where a version changed 1 to `MAX_EDITED_FIELDS` fields."""
    location_keys = ["source_id", "ledger_line", "ledger_entry"]
    content_struct = F.struct(*CONTENT_COLUMNS)
    closed = content.select(
        *location_keys,
        F.col("version_to").alias("ledger_version"),
        F.col("version_from").alias("old_version_from"),
        content_struct.alias("old"),
    )
    opened = content.select(
        *location_keys,
        F.col("version_from").alias("ledger_version"),
        content_struct.alias("new"),
    )
    edited_field_count = reduce(
        add, [_differs(column).cast("int") for column in CONTENT_COLUMNS]
    )
    return closed.join(opened, [*location_keys, "ledger_version"]).filter(
        edited_field_count.between(1, MAX_EDITED_FIELDS)
    )


def posting_edits(content: DataFrame) -> DataFrame:
    """Return one row per edited field, with its old and new values as strings."""
    field_diffs = [
        F.struct(
            F.lit(column).alias("field_name"),
            F.col(f"old.{column}").cast("string").alias("old_value"),
            F.col(f"new.{column}").cast("string").alias("new_value"),
            _differs(column).alias("differs"),
        )
        for column in CONTENT_COLUMNS
    ]
    edit_keys = [
        "source_id",
        "ledger_version",
        "old_version_from",
        "ledger_line",
        "ledger_entry",
    ]
    return (
        _find_edited_pairs(content)
        .select(*edit_keys, F.inline(F.array(*field_diffs)))
        .filter("differs")
        .drop("differs")
    )


def content_lifetimes(content: DataFrame) -> DataFrame:
    """Merge the version ranges of identical postings within a source into contiguous intervals (gaps and islands)."""
    group_keys = ["source_id", *CONTENT_COLUMNS]
    sort_keys = ["version_from", "ledger_line", "ledger_entry"]
    ranges = content.filter(was_ever_valid()).withColumn(
        "end", F.coalesce("version_to", F.lit(_OPEN_END_VERSION))
    )

    def merge_ranges(df: DataFrame, windows: WindowStrategy) -> DataFrame:
        df = windows.running(
            df, group_keys, sort_keys, covered_to=maximum("end").before()
        )
        is_interval_start = F.when(
            F.col("version_from") <= F.col("covered_to"), 0
        ).otherwise(1)
        df = windows.running(df, group_keys, sort_keys, spell=total(is_interval_start))
        return df.groupBy(
            *group_keys, F.col("spell").cast("int").alias("spell_no")
        ).agg(
            F.min("version_from").alias("spell_from"),
            F.when(~F.bool_or(is_live()), F.max("end")).alias("spell_to"),
            F.count("*").alias("stored_rows"),
        )

    return apply_per_group(ranges, group_keys, merge_ranges)


def _posting(*key_columns: str) -> Column:
    return F.struct(
        *[F.col(column).alias(name) for column, name in zip(key_columns, POSTING_KEY)]
    )


def _find_predecessors(content: DataFrame) -> DataFrame:
    """Link each posting to the row it was moved or edited from, with moves taking precedence."""
    moved = version_change_feed(content).filter(F.col("change_type") == "moved")
    move_edges = materialize(
        moved.select(
            _posting("source_id", "ledger_version", "new_line", "new_entry").alias(
                "node"
            ),
            _posting("source_id", "old_version_from", "old_line", "old_entry").alias(
                "parent"
            ),
        )
    )
    edit_candidates = _find_edited_pairs(content).select(
        _posting("source_id", "ledger_version", "ledger_line", "ledger_entry").alias(
            "node"
        ),
        _posting("source_id", "old_version_from", "ledger_line", "ledger_entry").alias(
            "parent"
        ),
    )
    remaining_edits = edit_candidates.join(move_edges, "node", "left_anti").join(
        move_edges, "parent", "left_anti"
    )
    edit_edges = remaining_edits.groupBy("node").agg(F.max("parent").alias("parent"))
    return move_edges.withColumns({"moves": F.lit(1), "edits": F.lit(0)}).unionByName(
        edit_edges.withColumns({"moves": F.lit(0), "edits": F.lit(1)})
    )


def posting_lineage(content: DataFrame) -> DataFrame:
    """Trace each live posting back to its original row, counting its moves and edits."""
    valid_postings = content.filter(was_ever_valid())
    roots = find_chain_roots(_find_predecessors(valid_postings), ["moves", "edits"])
    live_nodes = valid_postings.filter(is_live()).select(
        _posting(*POSTING_KEY).alias("node")
    )
    lineage = live_nodes.join(roots, "node", "left").withColumn(
        "origin", F.coalesce("parent", "node")
    )
    origins = valid_postings.select(
        _posting(*POSTING_KEY).alias("origin"), "ledger_account", "ledger_amount"
    )
    return lineage.join(origins, "origin").select(
        "node.*",
        F.col("origin.version_from").alias("origin_version"),
        F.col("origin.ledger_line").alias("origin_line"),
        F.col("origin.ledger_entry").alias("origin_entry"),
        F.col("ledger_account").alias("origin_account"),
        F.col("ledger_amount").alias("origin_amount"),
        zero_if_null("moves").alias("moves"),
        zero_if_null("edits").alias("edits"),
    )
