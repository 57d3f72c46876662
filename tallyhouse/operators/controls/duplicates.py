"""Exact and near-duplicate detection within a single source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.digests import content_digest, multiset_digest
from tallyhouse.functions.postings import (
    all_not_null,
    is_live,
    is_payment,
    posting_location_columns,
)
from tallyhouse.functions.text import plain_form
from tallyhouse.plans.joins import lookup_join, salted_join
from tallyhouse.plans.pairs import Blocks, explode_pairs, many_to_many_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.schemas import JOURNAL_ORDER
from tallyhouse.session import shuffle_partitions

# Longer payee names use longer q-grams, which are more selective.
_SHORTEST_GRAM, _LONGEST_GRAM = 2, 8
_CHARGE_KEYS = ["source_id", "ledger_commodity", "ledger_amount"]
# A block holds payments with the same charge keys whose date tolerance overlaps the same period.
_BLOCKING_KEYS = [*_CHARGE_KEYS, "period"]


def repeated_transactions(content: DataFrame) -> DataFrame:
    """Return live transactions whose postings exactly duplicate those on an earlier line of the same source."""
    hashed = content.filter(is_live()).select(
        "source_id", "ledger_line", content_digest().alias("digest")
    )
    by_line = hashed.groupBy("source_id", "ledger_line")
    transactions = materialize(
        by_line.agg(
            multiset_digest("digest").alias("body"), F.count("*").alias("postings")
        )
    )
    match_keys = ["source_id", "body", "postings"]
    groups = transactions.groupBy(*match_keys).agg(
        F.min("ledger_line").alias("first_line"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        transactions, groups.filter(F.col("copies") > 1), match_keys
    ).filter("ledger_line > first_line")
    return duplicates.select(
        "source_id", "ledger_line", "first_line", "copies", "postings"
    )


def _range_bucket(value: Column, tolerance: int) -> Column:
    """Bucket numbers so that the values within ``tolerance`` of any number span at most two buckets."""
    return F.floor(value / (2 * tolerance + 1))


def _explode_range_buckets(value: Column, tolerance: int) -> Column:
    return F.explode(
        F.sequence(
            _range_bucket(value - tolerance, tolerance),
            _range_bucket(value + tolerance, tolerance),
        )
    )


def _select_rarest_qgrams(spellings: DataFrame, max_edits: int) -> DataFrame:
    """Return q-gram ``keys`` per ``form_id``, such that spellings within ``max_edits`` always share a key.

    Uses prefix filtering: an edit affects at most q q-grams, so the rarest ``max_edits * q + 1`` of two such strings
    must overlap. Strings of similar length also share a sentinel q-gram, which only matters for the shortest ones.
    """
    bucketed = spellings.repartition(shuffle_partitions(spellings.sparkSession)).select(
        "form_id",
        F.split("form", "").alias("letters"),
        _explode_range_buckets(F.length("form"), max_edits).alias("band"),
    )
    bucketed = bucketed.filter("band >= 0").withColumn(
        "q", F.least(F.col("band") + _SHORTEST_GRAM, F.lit(_LONGEST_GRAM))
    )
    # Q-grams are truncated at both ends of the string, down to the empty q-gram, which is the sentinel.
    end_offsets = bucketed.withColumn(
        "end", F.explode(F.sequence(F.lit(0), F.size("letters") + F.col("q") - 1))
    )
    qgram = F.expr("slice(letters, int(greatest(end - q, 0)) + 1, int(least(end, q)))")
    qgrams = materialize(
        end_offsets.select(
            "form_id", "band", "q", F.xxhash64("band", qgram).alias("key")
        ).distinct()
    )
    frequency_window = Window.partitionBy("form_id", "band").orderBy("count", "key")
    ranked = lookup_join(qgrams, qgrams.groupBy("key").count(), ["key"]).withColumn(
        "place", F.row_number().over(frequency_window)
    )
    rarest = ranked.filter(F.col("place") <= max_edits * F.col("q") + 1)
    return rarest.groupBy("form_id").agg(F.collect_list("key").alias("keys"))


def _find_similar_payees(payees: DataFrame, max_edits: int) -> DataFrame:
    """Return ``form`` and ``other_form`` pairs in the same block within edit distance ``max_edits``, in both orders.

    Candidate pairs are generated by ID, and the strings are joined back only for those. There are no false negatives.
    """
    multi_payee_blocks = lookup_join(
        payees,
        payees.groupBy(*_BLOCKING_KEYS).count().filter("count > 1"),
        _BLOCKING_KEYS,
        "left_semi",
    )
    spellings = materialize(
        multi_payee_blocks.select("form")
        .distinct()
        .withColumn("form_id", F.monotonically_increasing_id())
    )
    keyed = lookup_join(
        multi_payee_blocks,
        spellings.join(_select_rarest_qgrams(spellings, max_edits), "form_id"),
        ["form"],
    )
    inverted_index = materialize(
        keyed.select(*_BLOCKING_KEYS, F.explode("keys").alias("key"), "form_id")
    )
    qgram_matches = many_to_many_join(
        inverted_index,
        inverted_index.withColumnRenamed("form_id", "other_id"),
        [*_BLOCKING_KEYS, "key"],
    )
    candidates = materialize(
        qgram_matches.filter("form_id <> other_id").drop("key").distinct()
    )

    # Force a sort-merge join: repetitive strings compress so well that the table could look small enough to broadcast.
    spelling_lookup = spellings.hint("merge")
    with_left_spelling = materialize(
        salted_join(candidates, spelling_lookup, ["form_id"])
    )
    with_both_spellings = salted_join(
        with_left_spelling, spelling_lookup.toDF("other_form", "other_id"), ["other_id"]
    )
    edit_distance = F.levenshtein("form", "other_form", max_edits).alias("edits")
    scored = with_both_spellings.select(
        *_BLOCKING_KEYS, "form", "other_form", edit_distance
    )
    return scored.filter("edits >= 0").union(
        payees.select(*_BLOCKING_KEYS, "form", "form", F.lit(0))
    )


def near_duplicate_payments(
    content: DataFrame, max_days: int = 5, max_edits: int = 2
) -> DataFrame:
    """Return pairs of payments on different lines with equal amounts, nearby dates and similar payee names."""
    payments = content.filter(
        is_payment() & all_not_null("ledger_date", "ledger_commodity")
    ).select(
        *_CHARGE_KEYS,
        *JOURNAL_ORDER,
        F.unix_date("ledger_date").alias("day"),
        plain_form("ledger_payee").alias("form")
    )
    payments = payments.filter(F.col("form") != "")
    # Most charges occur on only one line and cannot form a pair, so filter them out early.
    charges = payments.groupBy(*_CHARGE_KEYS).agg(
        (F.min("ledger_line") < F.max("ledger_line")).alias("repeated")
    )
    candidates = materialize(
        lookup_join(payments, charges.filter("repeated"), _CHARGE_KEYS, "left_semi")
    )
    blocks = Blocks(candidates, [*_CHARGE_KEYS, "form", "day"], JOURNAL_ORDER)

    day = F.col("day")
    exploded_blocks = blocks.named("a").withColumn(
        "period", _explode_range_buckets(day, max_days)
    )
    similar_payees = _find_similar_payees(
        materialize(exploded_blocks.select(*_BLOCKING_KEYS, "form").distinct()),
        max_edits,
    )
    left = lookup_join(exploded_blocks, similar_payees, [*_BLOCKING_KEYS, "form"])
    right = (
        blocks.named("b")
        .withColumn("period", _range_bucket(day, max_days))
        .withColumnRenamed("form", "other_form")
    )
    block_pairs = left.join(right, [*_BLOCKING_KEYS, "other_form"]).withColumn(
        "days_apart", F.expr("abs(a.day - b.day)")
    )
    matches = block_pairs.filter(
        (F.col("days_apart") <= max_days) & (F.col("a.low") < F.col("b.high"))
    )

    tiles = blocks.fill(blocks.fill(matches, "a"), "b")
    pairs = explode_pairs(tiles, "a", "b").filter("a.ledger_line < b.ledger_line")
    return pairs.select(
        "source_id",
        *posting_location_columns("a"),
        *posting_location_columns("b"),
        "ledger_amount",
        "days_apart",
        "edits"
    )
