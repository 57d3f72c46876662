"""Streaming jobs for warehouse ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import credit_amount, debit_amount
from tallyhouse.functions.postings import all_not_null, is_live
from tallyhouse.operators.reports.current import with_labels
from tallyhouse.plans.joins import split_by_bloom_filter, anti_join
from tallyhouse.plans.scratch import materialize, materialize_if_shuffled, spill
from tallyhouse.schemas import (
    CONTENT_COLUMNS,
    INPUT_TABLES,
    REGISTER_FIELDS,
    SNAPSHOT_SEAL,
    TOTAL,
)
from tallyhouse.sources.staged import cast_rows
from tallyhouse.sources.store import WriteTransaction, TableStore
from tallyhouse.streaming.job import (
    StreamingJob,
    TableJob,
    file_stream,
    compact_if_needed,
    compact_new_folders,
)
from tallyhouse.warehouse.loader import apply_loads
from tallyhouse.warehouse.snapshots import SnapshotReader, Snapshots, from_staged_rows
from tallyhouse.warehouse.storage import Warehouse

SEEN_ROWS = "seen_rows"
_ROW_KEY = ["load_id", "row_pos"]


class LoadStream(StreamingJob):
    """Applies snapshots from a fully staged table as their requests arrive.

    The job streams requests rather than rows because a snapshot must be applied as a whole. The load log makes
    repeated requests and batches idempotent, and prevents a late request from overwriting a newer one.
    """

    name = "loads"

    def __init__(
        self, warehouse: Warehouse, reader: SnapshotReader, refresh: bool = True
    ) -> None:
        super().__init__(warehouse)
        self.warehouse = warehouse
        self.read = reader
        self.refresh = refresh

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("input_kind") == "staged")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        requests = self.due(spill(batch, self.warehouse.spark))
        if not requests.isEmpty():
            apply_loads(self.warehouse, requests, self.read, refresh=self.refresh)

    def due(self, batch: DataFrame) -> DataFrame:
        """Return the requests to attempt for this batch."""
        return batch

    def result(self) -> DataFrame:
        """Return live postings grouped by label, line and content, with the row count as ``copies``."""
        tables = self.warehouse.tables()
        keys = ["ledger_label", "ledger_line", *CONTENT_COLUMNS]
        live = materialize_if_shuffled(
            with_labels(tables.content.filter(is_live()), tables.sources).select(*keys)
        )
        # A posting with a unique hash has no duplicates, so it can be counted without being shuffled.
        hashed = live.withColumn("hash", F.xxhash64(*keys))
        candidates, unique = split_by_bloom_filter(
            hashed, hashed.groupBy("hash").count().filter("count > 1"), ["hash"]
        )
        counts = candidates.groupBy(*keys).agg(F.count("*").alias("copies"))
        return counts.union(unique.select(*keys, F.lit(1)))


class SealedLoadStream(LoadStream):
    """A `LoadStream` for snapshots that are still being staged, as Parquet files in two folders.

    A request is deferred, and logged as missing, until its `SNAPSHOT_SEAL` and all rows the seal counts are present.
    The request, seal and rows may arrive in any order and any number of chunks; the last arrival triggers the load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rows_folder: str,
        seals_folder: str,
        refresh: bool = True,
    ) -> None:
        super().__init__(warehouse, self._read_sealed, refresh)
        self._folders = {
            rows_folder: INPUT_TABLES["register_rows"],
            seals_folder: SNAPSHOT_SEAL,
        }

    def transform(self, stream: DataFrame) -> DataFrame:
        events = super().transform(stream)
        for folder, schema in self._folders.items():
            staged_ids = file_stream(stream.sparkSession, folder, schema).select(
                "load_id"
            )
            events = events.unionByName(staged_ids, allowMissingColumns=True)
        return events

    def due(self, batch: DataFrame) -> DataFrame:
        deferred = self.warehouse.tables()["load_refusals"].filter(
            "outcome = 'missing' AND input_kind = 'staged'"
        )
        retries = deferred.join(batch.select("load_id").distinct(), "load_id").select(
            *batch.columns
        )
        return batch.filter(all_not_null("input_kind")).union(retries)

    def _read_sealed(self, loads: DataFrame) -> Snapshots:
        staged = [
            self.warehouse.spark.read.schema(schema).parquet(folder)
            for folder, schema in self._folders.items()
        ]
        return from_staged_rows(*staged)(loads)


class RegisterValidation(TableJob):
    """Validates and aggregates staged rows as they arrive, and quarantines invalid ones.

    Every row key is stored, so duplicates are dropped no matter how late they arrive. If the target ``warehouse``
    is given, the job ignores further rows of loads that have a final outcome there and evicts their keys.
    State then grows only with pending loads, which a watermark could not achieve without dropping late rows.
    """

    name = "register_validation"

    def __init__(self, store: TableStore, warehouse: Warehouse | None = None) -> None:
        super().__init__(store)
        self.warehouse = warehouse

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def write(self, txn: WriteTransaction, batch: DataFrame) -> None:
        is_bad = F.col("is_bad")
        validated = materialize(
            cast_rows(self._unseen(txn, batch)).select(
                *_ROW_KEY,
                F.lit(1).alias("row_count"),
                is_bad.cast("int").alias("bad_rows"),
                F.when(is_bad, F.col("row_pos")).alias("first_bad_pos"),
                F.when(~is_bad, debit_amount()).alias("debits"),
                F.when(~is_bad, credit_amount()).alias("credits"),
                F.when(is_bad, F.struct("row_pos", *REGISTER_FIELDS)).alias("raw"),
            )
        )
        bad_rows = validated.filter("bad_rows > 0").select("load_id", "raw.*")
        txn.append(
            quarantine=bad_rows,
            **{
                self.name: self._per_load(validated),
                SEEN_ROWS: validated.select(*_ROW_KEY),
            },
        )
        compact_if_needed(txn, self.name, self._per_load)
        if self.warehouse is None:
            compact_new_folders(txn, SEEN_ROWS, *_ROW_KEY)
        else:
            compact_if_needed(txn, SEEN_ROWS, self._undecided)

    def result(self) -> DataFrame:
        """Return counts and sums for each load, and whether it is ``loadable`` so far."""
        totals = self._per_load(self.store.current().read(self.name))
        return totals.withColumn("loadable", F.col("bad_rows") == 0)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid rows with their raw values."""
        return self.store.current().read("quarantine")

    def _unseen(self, txn: WriteTransaction, batch: DataFrame) -> DataFrame:
        incoming = spill(batch, txn.spark)
        txn.declare(SEEN_ROWS, incoming.select(*_ROW_KEY).schema)
        # Load ids increase over time, so a range filter lets the scan skip files with old keys.
        min_id, max_id = incoming.agg(F.min("load_id"), F.max("load_id")).first()
        seen = txn.read(SEEN_ROWS).filter(F.col("load_id").between(min_id, max_id))
        # Force a sort-merge join: the keys compress so well that Spark could underestimate and broadcast them.
        return (
            self._undecided(incoming)
            .dropDuplicates(_ROW_KEY)
            .join(seen.hint("merge"), _ROW_KEY, "left_anti")
        )

    def _undecided(self, df: DataFrame) -> DataFrame:
        if self.warehouse is None:
            return df
        finalized = self.warehouse.tables()["load_log"].filter("outcome <> 'missing'")
        return anti_join(df, "load_id", finalized.select("load_id"))

    @staticmethod
    def _per_load(totals: DataFrame) -> DataFrame:
        return totals.groupBy("load_id").agg(
            F.sum("row_count").alias("row_count"),
            F.sum("bad_rows").alias("bad_rows"),
            F.min("first_bad_pos").alias("first_bad_pos"),
            F.sum("debits").cast(TOTAL).alias("debits"),
            F.sum("credits").cast(TOTAL).alias("credits"),
        )
