"""Greedy one-to-one matching of transfers.

The result is equivalent to sorting all candidate pairs by day distance, debit and credit, and accepting
each pair whose postings are both unmatched, but the candidates are never enumerated. Postings that can
compete for a partner form a match group (``arena``). Within a group they are ranked (``place``), and runs
of interchangeable postings are aggregated into lots. Only the lots are allocated sequentially; the
allocations are then expanded into pairs by joining on rank.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.postings import posting_location_columns
from tallyhouse.operators.consolidation.dealing import ALLOCATIONS_SCHEMA, deal_lots
from tallyhouse.operators.consolidation.transfers import (
    MAX_DAYS,
    AMOUNT_KEYS,
    get_ranked_transfer_postings,
    transfer_legs,
)
from tallyhouse.plans.groups import WindowStrategy, apply_per_group, row_count, running
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize, materialize_iteration, spill
from tallyhouse.session import shuffle_partitions

# A task receives at most twice this many lots per queue (a match group's debits, or its credits for one day).
FRONT_LOTS = 100_000

_QUEUE_KEYS = ["arena", "is_debit", "credit_day"]


def transfer_assignment(
    sources: DataFrame, content: DataFrame, max_days: int = MAX_DAYS
) -> DataFrame:
    """Return every transfer posting with its matched partner, or with nulls if it is unmatched."""
    postings = materialize(get_ranked_transfer_postings(sources, content))
    legs = transfer_legs(postings).select(
        *AMOUNT_KEYS, "day", "is_debit", "source_id", "posting"
    )
    distances = range(max_days + 1)

    skewed_keys = materialize(
        legs.groupBy(*AMOUNT_KEYS).count().filter(F.col("count") > FRONT_LOTS)
    )
    unskewed_legs = lookup_join(legs, skewed_keys, AMOUNT_KEYS, "left_anti")
    ranked = _rank_legs(
        unskewed_legs.withColumn("arena", F.to_json(F.struct(*AMOUNT_KEYS)))
    )
    partners = _expand_allocations_to_pairs(
        _allocate_lots(_build_lots(ranked), distances), ranked
    )

    if not skewed_keys.isEmpty():
        # A skewed amount has too many legs for one match group, but for a fixed distance they can be split by day.
        unmatched = lookup_join(legs, skewed_keys, AMOUNT_KEYS, "left_semi")
        for distance in distances:
            unmatched = spill(unmatched)
            matched = _assign_in_passes(
                _with_match_groups(unmatched, distance), distance
            )
            partners = partners.union(matched)
            unmatched = unmatched.join(matched, "posting", "left_anti")

    posting_cols = [
        "ledger_label",
        "version_from",
        "ledger_line",
        "ledger_entry",
        "ledger_date",
        "ledger_amount",
    ]
    return postings.join(partners, "posting", "left").select(
        *posting_cols, *posting_location_columns("partner", "ledger_label")
    )


def _with_match_groups(legs: DataFrame, distance: int) -> DataFrame:
    """Add the minimal match groups for one distance: chains of days that far apart, alternating debit and credit."""
    bucket_keys = [*AMOUNT_KEYS, "day", "is_debit"]
    if distance == 0:
        return legs.withColumn("arena", F.to_json(F.struct(*AMOUNT_KEYS, "day")))
    day_residue = F.pmod(
        F.col("day") + F.col("is_debit").cast("int") * distance, F.lit(2 * distance)
    )
    buckets = legs.select(*bucket_keys).distinct().withColumn("lane", day_residue)
    chain_id = F.col("day") - distance * F.row_number().over(
        Window.partitionBy(*AMOUNT_KEYS, "lane").orderBy("day")
    )
    match_groups = buckets.select(
        *bucket_keys,
        F.to_json(F.struct(*AMOUNT_KEYS, "lane", chain_id.alias("chain"))).alias(
            "arena"
        ),
    )
    return lookup_join(legs, match_groups, bucket_keys)


def _assign_in_passes(legs: DataFrame, distance: int) -> DataFrame:
    """Match legs in groups of any size, using multiple passes when a group exceeds the per-task lot limit.

    The lots are ranked and materialized once. The state carried between passes is at most two unmatched ranges per
    queue, and each pass reads only the pages at the start of those ranges.
    """
    ranked = _rank_legs(legs)
    lots = materialize(
        _build_lots(ranked).withColumn(
            "credit_day", F.when(F.col("is_debit"), 0).otherwise(F.col("day"))
        )
    )
    lots = running(lots, _QUEUE_KEYS, ["place"], turn=row_count()).withColumn(
        "page", F.expr(f"turn div {FRONT_LOTS}")
    )
    lots = spill(lots.orderBy("page"))
    null_long = F.lit(None).cast("long")
    ranges = lots.filter("turn = 1").select(
        *_QUEUE_KEYS, _queue_range(F.struct("turn", "place"), null_long, null_long)
    )
    pass_results, pass_counter = [], count(1)
    while not pass_results or not ranges.isEmpty():
        leading_lots = materialize(_take_leading_lots(lots, ranges))
        allocations = materialize(
            _allocate_lots(leading_lots.drop("credit_day", "turn"), [distance])
        )
        pass_results.append(allocations.filter("size > 0"))
        ranges = materialize_iteration(
            _get_remaining_ranges(leading_lots, allocations), next(pass_counter)
        )
    return materialize(
        _expand_allocations_to_pairs(reduce(DataFrame.union, pass_results), ranked)
    )


def _rank_legs(legs: DataFrame) -> DataFrame:
    """Add ``place``, each leg's rank within its match group and side, and a ``run`` number identifying its lot."""
    side_keys = ["arena", "is_debit"]

    def add_ranks(df: DataFrame, windows: WindowStrategy) -> DataFrame:
        df = windows.running(df, side_keys, ["posting"], place=row_count())
        df = windows.running(
            df,
            [*side_keys, "source_id", "day"],
            ["posting"],
            place_among_alike=row_count(),
        )
        return df.withColumn("run", F.col("place") - F.col("place_among_alike"))

    return materialize(apply_per_group(legs, ["arena"], add_ranks))


def _build_lots(ranked: DataFrame) -> DataFrame:
    runs = ranked.groupBy("arena", "is_debit", "source_id", "day", "run")
    return runs.agg(F.min("place").alias("place"), F.count("*").alias("size")).drop(
        "run"
    )


def _queue_range(start: Column, end_turn: Column, only_source: Column) -> Column:
    """Build the struct for an unmatched queue range that begins at the ``turn`` and ``place`` in ``start``.

    When not null, ``end_turn`` is the exclusive upper bound and ``only_source`` restricts the range to one source.
    """
    fields = {
        "turn": start["turn"],
        "place": start["place"],
        "end_turn": end_turn,
        "only_source": only_source,
    }
    return F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "stretch"
    )


def _take_leading_lots(lots: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the leading lots of each range, plus a sentinel (``is_fence``) if more remain."""
    first_page = F.expr(f"stretch.turn div {FRONT_LOTS}")
    paged_ranges = materialize(
        ranges.withColumn("page", F.explode(F.array(first_page, first_page + 1)))
    )
    pages = [row.page for row in paged_ranges.select("page").distinct().collect()]
    candidates = lookup_join(
        lots.filter(F.col("page").isin(pages)), paged_ranges, [*_QUEUE_KEYS, "page"]
    )

    start = F.col("stretch.turn")
    source_id = F.col("stretch.only_source")
    is_sentinel = F.col("turn") == start + FRONT_LOTS
    start_rank = F.greatest("place", "stretch.place")
    in_range = F.col("turn").between(
        start, F.least(start + FRONT_LOTS, F.col("stretch.end_turn") - 1)
    )
    leading_lots = candidates.filter(
        in_range
        & (is_sentinel | source_id.isNull() | (source_id == F.col("source_id")))
    )
    # The sentinel for a mixed-source range gets a null source so that no debit skips it.
    lot_source = F.when(is_sentinel, source_id).otherwise(F.col("source_id"))
    trimmed_cols = {
        "is_fence": is_sentinel,
        "source_id": lot_source,
        "place": start_rank,
        "size": F.col("place") + F.col("size") - start_rank,
    }
    return leading_lots.withColumns(trimmed_cols).drop("page", "stretch")


def _get_remaining_ranges(leading_lots: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the unmatched queue ranges of the match groups where allocation stopped at a sentinel.

    A debit only skips lots from its own source. The leading unmatched lots of a queue therefore share one source,
    and nothing is allocated beyond the first unmatched lot from a different source.
    """
    resume_points = allocations.filter("size = 0").select("arena", "debit_place")
    next_unmatched = F.max(F.col("credit_place") + F.col("size")).alias("next_free")
    consumed = allocations.groupBy("arena", F.col("credit_end").alias("end")).agg(
        next_unmatched
    )
    unfinished = lookup_join(leading_lots, resume_points, ["arena"]).withColumn(
        "end", F.col("place") + F.col("size")
    )
    lots = unfinished.join(consumed, ["arena", "end"], "left")
    start_rank = F.greatest(
        "place",
        F.when(F.col("is_debit"), F.col("debit_place")).otherwise(F.col("next_free")),
    )
    unmatched = lots.withColumn("place", start_rank).filter("place < end")

    lot = F.struct("turn", "place", "source_id")
    null_long = F.lit(None).cast("long")
    with_head = unmatched.withColumn(
        "head", F.min(lot).over(Window.partitionBy(*_QUEUE_KEYS))
    )
    is_head_source = (F.col("source_id") == F.col("head.source_id")).eqNullSafe(True)
    queues = with_head.groupBy(*_QUEUE_KEYS, "head").agg(
        F.min(F.when(~is_head_source, lot)).alias("rest")
    )
    head, rest = F.col("head"), F.col("rest")
    ranges = F.array(
        _queue_range(head, rest["turn"], head["source_id"]),
        _queue_range(rest, null_long, null_long),
    )
    return queues.select(*_QUEUE_KEYS, F.explode(ranges).alias("stretch")).filter(
        "stretch.turn IS NOT NULL"
    )


def _allocate_lots(lots: DataFrame, distances: Sequence[int]) -> DataFrame:
    sorted_lots = lots.repartition("arena").sortWithinPartitions("arena", "place")
    return sorted_lots.mapInArrow(
        partial(deal_lots, distances=distances), ALLOCATIONS_SCHEMA
    )


def _expand_allocations_to_pairs(
    allocations: DataFrame, ranked: DataFrame
) -> DataFrame:
    """Expand allocations into (``posting``, ``partner``) rows, one for each side of every matched pair."""
    repartitioned = allocations.repartition(
        shuffle_partitions(allocations.sparkSession)
    )
    pairs = repartitioned.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    for name, is_debit in (("debit", True), ("credit", False)):
        ranks = ranked.filter(F.col("is_debit") == is_debit).select(
            "arena", "place", F.col("posting").alias(name)
        )
        pairs = pairs.withColumn("place", F.col(f"{name}_place") + F.col("step")).join(
            ranks, ["arena", "place"]
        )
    directed_pairs = [
        F.struct(
            F.col(posting_col).alias("posting"), F.col(partner_col).alias("partner")
        )
        for posting_col, partner_col in (("debit", "credit"), ("credit", "debit"))
    ]
    return pairs.select(F.inline(F.array(*directed_pairs)))
