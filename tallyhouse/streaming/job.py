"""Base classes and helpers for streaming jobs: file sources, checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.plans.scratch import scratch_folder
from tallyhouse.session import defaults, is_local
from tallyhouse.sources.store import WriteTransaction, TableStore

# Compaction threshold for tables that gain one folder per batch.
MAX_FOLDERS = 32

_STATE_STORE = "spark.sql.streaming.stateStore"


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default config. State is never evicted, so it uses RocksDB with changelog checkpointing."""
    options = {
        f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each shuffle partition has its own RocksDB instance, and one per core is enough in local mode.
        options["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return options


def file_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder of Parquet files as a stream."""
    return spark.readStream.schema(schema).parquet(folder)


class StreamingJob(ABC):
    """A resumable streaming job that keeps its results and checkpoint in one table store."""

    name: str
    output_mode = "append"

    def __init__(self, store: TableStore) -> None:
        self.store = store

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. The same batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from storage."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, e.g. ``"1 minute"``. If omitted, process available data and stop."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.handle)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with defaults(stream.sparkSession, _stream_defaults(stream.sparkSession)):
            return writer.start(
                checkpointLocation=f"{self.store.location}/_checkpoints/{self.name}"
            )

    def replay(self, df: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Backfill a new job from a stored table, and return its result.

        Rows are written as files in ``num_chunks`` chunks, in no particular order. The stream stops after
        each chunk and restarts from its checkpoint for the next.
        """
        inbox = scratch_folder(self.store.spark, "inbox")
        chunk_col = F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks))
        for chunk_id in range(num_chunks):
            df.filter(chunk_col == chunk_id).write.mode("append").parquet(inbox)
            self.start(
                file_stream(self.store.spark, inbox, df.schema)
            ).awaitTermination()
        return self.result()


class TableJob(StreamingJob):
    """A job that commits each batch's rows atomically with the batch id, making writes idempotent."""

    @abstractmethod
    def write(self, txn: WriteTransaction, batch: DataFrame) -> None:
        """Write a batch that has not been committed before."""

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        with self.store.transaction() as txn:
            if batch_id > txn.marks.get(self.name, -1):
                self.write(txn, batch)
                txn.marks[self.name] = batch_id
            else:
                # The batch must still be evaluated for the state store to advance.
                batch.write.format("noop").mode("append").save()


def compact_if_needed(
    txn: WriteTransaction, name: str, compact: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite a table once it reaches `MAX_FOLDERS`. The output of ``compact`` must be equivalent for readers."""
    if len(txn.paths(name)) >= MAX_FOLDERS:
        txn.replace(**{name: compact(txn.read(name))})


def compact_new_folders(txn: WriteTransaction, name: str, *sort_cols: str) -> None:
    """Merge a table's uncompacted folders into one once they reach `MAX_FOLDERS`. No row is rewritten twice."""
    table = txn.tables[name]
    mark_key = f"{name}_merged_folders"
    compacted = table.folders[: txn.marks.get(mark_key, 0)]
    if len(table.folders) - len(compacted) >= MAX_FOLDERS:
        del table.folders[: len(compacted)]
        txn.replace(
            **{
                name: (
                    txn.read(name).orderBy(*sort_cols)
                    if sort_cols
                    else txn.read(name).hint("rebalance")
                )
            }
        )
        table.folders[:0] = compacted
        txn.marks[mark_key] = len(table.folders)


class UpsertJob(TableJob):
    """A streaming aggregation by ``keys``. Batches append changed groups, and reads use the latest row per key."""

    keys: list[str]
    output_mode = "update"

    def write(self, txn: WriteTransaction, batch: DataFrame) -> None:
        txn.append(**{self.name: batch.withColumn("edition", F.lit(txn.number))})
        compact_if_needed(txn, self.name, self._newest)

    def groups(self) -> DataFrame:
        """Return the stored aggregate, with one row per group."""
        return self._newest(self.store.current().read(self.name)).drop("edition")

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "edition").alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values)
