"""Hash-bucketed tables with one directory per bucket, so that updates rewrite only the affected buckets."""

from collections.abc import Sequence, Set
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.filesystem import FileSystem
from tallyhouse.schemas import LIVE_TABLE
from tallyhouse.sources.store import WriteTransaction, Edition

# Minimum bucket count. More buckets are used if the live postings would exceed `_BUCKET_BYTES` per bucket.
MIN_BUCKETS = "spark.tallyhouse.minBuckets"
_DEFAULT_MIN_BUCKETS = "16"
_BUCKET_BYTES = 4 << 30
# Above this bucket count, a task writing to every bucket would produce too many small files.
_FILES_PER_TASK = 32


@dataclass(frozen=True)
class BucketedTable:
    """The table ``name``, bucketed by ``key``. Passing ``buckets=None`` to a method selects all rows."""

    name: str
    key: str
    order: Sequence[str] = ()

    def touched_by(self, edition: Edition, df: DataFrame) -> Set[int] | None:
        """Return the bucket IDs of the keys in ``df``, or None if the table has not been bucketed yet."""
        if self._mark not in edition.marks:
            return None
        return {row[0] for row in df.select(self._bucket(edition)).distinct().collect()}

    def all_but(self, edition: Edition, buckets: Set[int] | None) -> Set[int]:
        """Return the bucket IDs not in ``buckets``."""
        return (
            set()
            if buckets is None
            else set(range(edition.marks[self._mark])) - buckets
        )

    def read(self, edition: Edition, buckets: Set[int] | None) -> DataFrame:
        """Read the given buckets without listing or opening files in any other bucket."""
        return edition.read(
            self.name, lambda path: buckets is None or _parse_bucket_id(path) in buckets
        )

    def replace(
        self,
        txn: WriteTransaction,
        df: DataFrame,
        buckets: Set[int] | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Overwrite the given buckets with ``df``, which must not contain keys from other buckets.

        With ``gather=False``, rebalancing is skipped unless more than `_FILES_PER_TASK` buckets are overwritten.
        """
        txn.declare(self.name, df.schema)
        if buckets is None:
            txn.marks[self._mark] = _bucket_count(txn)
        output_dir = txn.new_folder(self.name)
        bucketed_df = df.to(txn.schema(self.name)).withColumn(
            "bucket", self._bucket(txn)
        )
        if (
            gather
            or (txn.marks[self._mark] if buckets is None else len(buckets))
            > _FILES_PER_TASK
        ):
            # Rebalancing produces few files per bucket while still splitting skewed buckets across tasks.
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        sorted_df = bucketed_df.sortWithinPartitions("bucket", self.key, *self.order)
        sorted_df.write.partitionBy("bucket").parquet(f"{txn.location}/{output_dir}")

        table = txn.tables[self.name]
        for paths in (table.folders, table.borrowed):
            paths[:] = (
                []
                if buckets is None
                else [path for path in paths if _parse_bucket_id(path) not in buckets]
            )
        written_names = FileSystem(txn.spark, txn.location).names_in(
            f"{txn.location}/{output_dir}"
        )
        table.folders += [
            f"{output_dir}/{name}"
            for name in sorted(written_names)
            if name.startswith("bucket=")
        ]

    @property
    def _mark(self) -> str:
        return f"{self.name}_buckets"

    def _bucket(self, edition: Edition) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(edition.marks[self._mark]))


def _parse_bucket_id(path: str) -> int:
    return int(path.rpartition("=")[2])


def _bucket_count(edition: Edition) -> int:
    paths = (
        LIVE_TABLE in edition.tables and edition.paths(LIVE_TABLE)
    ) or edition.paths("ledger_content")
    total_bytes = sum(FileSystem(edition.spark, path).size_of(path) for path in paths)
    return max(
        int(edition.spark.conf.get(MIN_BUCKETS, _DEFAULT_MIN_BUCKETS)),
        ceil(total_bytes / _BUCKET_BYTES),
    )
