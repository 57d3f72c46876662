"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shuffle_partitions

# A key is hot if its row count exceeds both this setting and the average rows per shuffle partition.
HOT_GROUP_ROWS = "spark.tallyhouse.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = "50000"
_BUCKETS_PER_PARTITION = 16
# Salted groups are hash-partitioned, so they must be small enough for one task to handle several.
_SALTS_PER_SHARE = 8


@dataclass(frozen=True)
class Skew:
    """The hash buckets that contain hot keys, with the number of salt values for each."""

    bucket: Column
    pieces: dict[int, int]

    def is_hot(self) -> Column:
        """Return whether a row's key is hot or shares a bucket with a hot key."""
        return self.bucket.isin(list(self.pieces))

    def piece_count(self) -> Column:
        """Return the number of salt values for a row's key, or 1 if its bucket is not hot."""
        salt_counts = F.map_from_arrays(
            F.lit(list(self.pieces)), F.lit(list(self.pieces.values()))
        )
        return F.coalesce(F.try_element_at(salt_counts, self.bucket), F.lit(1))


def measure_skew(df: DataFrame, keys: Sequence[str]) -> Skew | None:
    """Detect hot keys in ``df``, returning None if there are none.

    Rows are counted per hash bucket in a single pass over the key columns. The number of buckets
    depends only on the session's shuffle partition count, regardless of key cardinality.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    # Cast so that another table with wider or narrower key types hashes to the same buckets.
    typed_keys = [F.col(key).cast(dtype) for key, dtype in df.select(*keys).dtypes]
    bucket = F.pmod(
        F.xxhash64(*typed_keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
    ).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())

    avg_partition_rows = sum(bucket_sizes.values()) / num_partitions
    threshold = max(
        int(spark.conf.get(HOT_GROUP_ROWS, _DEFAULT_HOT_GROUP_ROWS)), avg_partition_rows
    )
    salt_counts = {
        bucket_id: ceil(_SALTS_PER_SHARE * size / avg_partition_rows)
        for bucket_id, size in bucket_sizes.items()
        if size > threshold
    }
    return Skew(bucket, salt_counts) if salt_counts else None


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed groups. The second result is None if there are no hot keys."""
    skew = measure_skew(df, keys)
    return (df.filter(~skew.is_hot()), df.filter(skew.is_hot())) if skew else (df, None)
