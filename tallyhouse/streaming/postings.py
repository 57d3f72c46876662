"""Streaming jobs over stored postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.postings import is_live, ledger_month, explode_version_events
from tallyhouse.operators.consolidation.transfers import (
    MAX_DAYS,
    AMOUNT_KEYS,
    find_transfer_candidates,
    transfer_legs,
    get_transfer_postings,
)
from tallyhouse.operators.reports.current import (
    SUMMARY_DETAIL_COLUMNS,
    get_latest_versions,
)
from tallyhouse.plans.groups import running, total
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize, spill
from tallyhouse.schemas import BALANCE, SERIES_KEY, TOTAL
from tallyhouse.sources.store import WriteTransaction, TableStore
from tallyhouse.streaming.job import TableJob, UpsertJob, compact_new_folders


class MonthlySummary(UpsertJob):
    """Maintains monthly counts and sums of the live postings.

    Groups are stored by source id and joined to their labels at read time. A streaming join would run without
    adaptive query execution and skew all postings of a large source into one task.
    """

    name = "monthly_summary"
    keys = ["source_id", "ledger_month", *SUMMARY_DETAIL_COLUMNS]

    def __init__(
        self, store: TableStore, sources: DataFrame, versions: DataFrame
    ) -> None:
        super().__init__(store)
        self.labels = get_latest_versions(sources, versions).select(
            "source_id", "ledger_label"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        groups = stream.filter(is_live()).groupBy(
            "source_id", ledger_month(), *SUMMARY_DETAIL_COLUMNS
        )
        return groups.agg(
            F.count("*").alias("postings"),
            F.sum("ledger_amount").alias("ledger_amount"),
        )

    def result(self) -> DataFrame:
        """Return the summary by label for registered sources that have a version."""
        labelled = lookup_join(self.groups(), self.labels, ["source_id"])
        return labelled.groupBy(
            "ledger_label", "ledger_month", *SUMMARY_DETAIL_COLUMNS
        ).agg(
            F.sum("postings").alias("postings"),
            F.sum("ledger_amount").cast(TOTAL).alias("ledger_amount"),
        )


class AccountBalances(UpsertJob):
    """Maintains the net change per account and version.

    Balances are computed at read time as running totals of these changes. A late posting therefore updates
    at most two stored rows, even though it affects every later balance.
    """

    name = "account_changes"
    keys = [*SERIES_KEY, "ledger_version"]

    def transform(self, stream: DataFrame) -> DataFrame:
        events = stream.select(*SERIES_KEY, "ledger_amount", explode_version_events())
        return events.groupBy(*self.keys).agg(
            sum_or_zero(F.col("sign") * F.col("ledger_amount")).alias("net_change")
        )

    def result(self) -> DataFrame:
        """Return the balance after each change, and whether that change turned it negative."""
        changes = materialize(self.groups().filter(F.col("net_change") != 0))
        balance = F.col("balance").cast(BALANCE)
        return running(
            changes, SERIES_KEY, ["ledger_version"], balance=total("net_change")
        ).withColumns(
            {
                "balance": balance,
                "turned_negative": (balance < 0) & (balance >= F.col("net_change")),
            }
        )


class TransferCandidates(TableJob):
    """Appends each candidate transfer to a table in the batch where its second leg arrives.

    Previously seen legs are stored in a table rather than in stream-stream join state, whose fixed
    partitioning cannot split a skewed key (an amount shared by many transfers). Legs are sorted by day so that
    a batch can skip files outside its date range.
    """

    name = "transfer_candidates"

    def transform(self, stream: DataFrame) -> DataFrame:
        return transfer_legs(get_transfer_postings(stream))

    def write(self, txn: WriteTransaction, batch: DataFrame) -> None:
        new_legs = spill(batch, self.store.spark)
        txn.declare("transfer_legs", new_legs.schema)
        day_range = new_legs.agg(
            F.min("day") - MAX_DAYS, F.max("day") + MAX_DAYS
        ).first()
        legs_in_range = txn.read("transfer_legs").filter(
            F.col("day").between(*day_range)
        )
        prior_legs = lookup_join(
            legs_in_range,
            new_legs.select(*AMOUNT_KEYS).distinct(),
            AMOUNT_KEYS,
            "left_semi",
        )
        legs = new_legs.withColumn("is_new", F.lit(True)).unionByName(
            prior_legs.withColumn("is_new", F.lit(False))
        )
        txn.append(
            transfer_legs=new_legs.sortWithinPartitions("day"),
            **{self.name: find_transfer_candidates(legs)}
        )
        compact_new_folders(txn, "transfer_legs", "day")
        compact_new_folders(txn, self.name)

    def result(self) -> DataFrame:
        """Return all candidate pairs found so far."""
        return self.store.current().read(self.name)
