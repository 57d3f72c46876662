"""Suggest a posting's expense group based on how similar postings were booked.

The model is a table of features, such as a payee or a word in a note. Each feature votes for its most frequent
group, weighted by its purity and frequency. If the exact payee was seen in training, only groups suggested by
its payee-specific features are eligible: the payee alone, or combined with source, amount or note.
The table grows with the vocabulary and is applied with a join, so payees and groups need not fit in one machine's memory.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import value_at_max_weight
from tallyhouse.functions.postings import (
    account_group,
    all_not_null,
    is_expense,
    is_live,
)
from tallyhouse.functions.text import words
from tallyhouse.plans.joins import lookup_join
from tallyhouse.schemas import POSTING_KEY

UNSORTED = "Unsorted"

# A vote's weight is the feature's reliability raised to this power, so one strong feature outweighs several weak ones.
_VOTE_POWER = 3


def _explode_features() -> Column:
    """Explode a posting's non-account features into a hashed ``clue`` and a payee-specific flag, ``names_payee``."""
    payee = F.col("ledger_payee")
    note_words = words("ledger_note")
    payee_features = F.concat(
        F.array(F.xxhash64(F.lit("payee"), payee)),
        F.transform(note_words, lambda word: F.xxhash64(F.lit("purpose"), payee, word)),
        F.array(
            F.xxhash64(F.lit("supplier"), "source_id", payee),
            F.xxhash64(
                F.lit("charge"), "source_id", payee, "ledger_commodity", "ledger_amount"
            ),
        ),
    )
    general_features = F.concat(
        # Every posting has the first feature, which makes the most frequent group the fallback.
        F.array(F.xxhash64(F.lit("any")), F.xxhash64(F.lit("source"), "source_id")),
        F.transform(words(payee), lambda word: F.xxhash64(F.lit("payee word"), word)),
        F.transform(note_words, lambda word: F.xxhash64(F.lit("note word"), word)),
    )

    def tag_features(features: Column, is_payee_specific: bool) -> Column:
        return F.transform(
            features,
            lambda feature: F.struct(
                feature.alias("clue"), F.lit(is_payee_specific).alias("names_payee")
            ),
        )

    payee_features_or_empty = F.when(
        all_not_null("ledger_payee"), payee_features
    ).otherwise(F.array())
    return F.inline(
        F.concat(
            tag_features(general_features, False),
            tag_features(payee_features_or_empty, True),
        )
    )


def fit_feature_votes(training_data: DataFrame) -> DataFrame:
    """Learn each feature's ``suggested_group`` and ``reliability`` from postings labelled with ``booked_group``."""
    feature_counts = (
        training_data.select("booked_group", _explode_features())
        .groupBy("clue", "booked_group")
        .count()
    )
    return feature_counts.groupBy("clue").agg(
        value_at_max_weight("booked_group", "count").alias("suggested_group"),
        # Smooth by adding one to the denominator, so a feature seen only once is not fully reliable.
        (F.max("count") / (F.sum("count") + 1)).alias("reliability"),
    )


def suggest_groups(
    postings: DataFrame, feature_votes: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Predict ``suggested_group`` and ``confidence`` per posting. ``key_cols`` must uniquely identify a posting.

    The confidence is the winning group's vote share times the reliability of its strongest feature.
    """
    posting_votes = lookup_join(
        postings.select(*key_cols, _explode_features()), feature_votes, ["clue"]
    )
    group_scores = posting_votes.groupBy(*key_cols, "suggested_group").agg(
        # Sum as decimals so that ties resolve deterministically.
        F.sum(F.pow("reliability", _VOTE_POWER).cast("decimal(30,28)")).alias("votes"),
        F.max("reliability").alias("best_clue"),
        F.bool_or("names_payee").alias("known_of_payee"),
    )
    best_group = F.min(
        F.struct(
            ~F.col("known_of_payee"),
            -F.col("votes"),
            "suggested_group",
            "best_clue",
            "votes",
        )
    )
    vote_share = best_group["votes"].cast("double") / F.sum("votes").cast("double")
    return group_scores.groupBy(*key_cols).agg(
        best_group["suggested_group"].alias("suggested_group"),
        (best_group["best_clue"] * vote_share).alias("confidence"),
    )


def account_suggestion(content: DataFrame, train_before: date) -> DataFrame:
    """Train on categorized expenses before ``train_before`` and suggest a group for all other dated expenses."""
    expenses = content.filter(
        is_live() & is_expense() & all_not_null("ledger_date")
    ).withColumn("booked_group", account_group())
    is_training = (F.col("ledger_date") < train_before) & (
        F.col("booked_group") != UNSORTED
    )
    feature_votes = fit_feature_votes(expenses.filter(is_training))
    return suggest_groups(
        expenses.filter(~is_training), feature_votes, [*POSTING_KEY, "booked_group"]
    )
