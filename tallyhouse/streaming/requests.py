"""Streaming jobs that monitor load requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.postings import all_not_null
from tallyhouse.plans.joins import lookup_join
from tallyhouse.streaming.job import UpsertJob

SESSION_GAP = timedelta(minutes=30)


class LoadActivity(UpsertJob):
    """Counts requests in seven-day sliding windows that start daily at midnight UTC.

    State is keyed by label, which gives exact distinct counts without an unbounded set in a single row.
    """

    name = "load_activity"
    keys = ["window", "input_kind", "ledger_label"]

    def transform(self, stream: DataFrame) -> DataFrame:
        sliding_window = F.window("requested_at", "7 days", "1 day")
        return (
            stream.dropDuplicates(["load_id"])
            .groupBy(sliding_window, "input_kind", "ledger_label")
            .count()
        )

    def result(self) -> DataFrame:
        """Return request and distinct label counts per window and input kind."""
        by_window = self.groups().groupBy(
            F.col("window.start").alias("window_start"),
            "input_kind",
            F.col("window.end").alias("window_end"),
        )
        return by_window.agg(
            F.sum("count").alias("requests"), F.count("*").alias("labels")
        )


class LoadSessions(UpsertJob):
    """Groups each user's requests into sessions, which end after inactivity longer than `SESSION_GAP`.

    The stream aggregates into tumbling windows (slots) as long as the gap, so a slot's requests share a session.
    Slots are merged into sessions at read time. A late request can therefore merge two sessions without
    retracting stored rows, and the slot count per user is bounded by elapsed time, not request volume.
    """

    name = "request_slots"
    keys = ["username", "window", "ledger_label"]

    def transform(self, stream: DataFrame) -> DataFrame:
        requests = stream.filter(all_not_null("username")).dropDuplicates(["load_id"])
        slot = F.window("requested_at", f"{SESSION_GAP.seconds} seconds")
        return requests.groupBy("username", slot, "ledger_label").agg(
            F.min("requested_at").alias("first"),
            F.max("requested_at").alias("last"),
            F.count("*").alias("count"),
        )

    def result(self) -> DataFrame:
        """Return one row per session."""
        groups = self.groups()
        slots = groups.groupBy("username", "window").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        user_window = Window.partitionBy("username").orderBy("window")
        is_same_session = F.col("first") <= F.lag("last").over(user_window) + F.lit(
            SESSION_GAP
        )
        flagged = slots.withColumn("begins", F.when(is_same_session, 0).otherwise(1))
        sessions = flagged.select(
            "username", "window", F.sum("begins").over(user_window).alias("session")
        )
        totals = (
            lookup_join(groups, sessions, ["username", "window"])
            .groupBy("username", "session")
            .agg(
                F.min("first").alias("first_request"),
                F.max("last").alias("last_request"),
                F.sum("count").alias("requests"),
                F.count_distinct("ledger_label").alias("labels"),
            )
        )
        return totals.drop("session")
