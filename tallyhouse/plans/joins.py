"""Joins between a large, possibly skewed table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.scratch import materialize, materialize_if_shuffled, stored_bytes
from tallyhouse.plans.skew import measure_skew
from tallyhouse.schemas import JOURNAL_ORDER
from tallyhouse.session import broadcast_threshold

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 18


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on shared key columns, without sending a hot key to a single task.

    Every table here grows with the data, so ``lookup`` is materialized and measured first. If it fits the session's
    broadcast threshold, it is broadcast and ``df`` is not shuffled. Otherwise this falls back to `salted_join`,
    computing ``df`` only once.

    ``how`` must be an inner or left join type. With ``null_safe``, null keys match each other.
    """
    lookup = materialize(lookup)
    if stored_bytes(lookup) <= broadcast_threshold(df.sparkSession):
        return _join(df, F.broadcast(lookup), list(keys), how, null_safe)
    return salted_join(
        materialize_if_shuffled(df), lookup, keys, how, null_safe=null_safe
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join by salting the hot keys of ``df`` and replicating the matching ``lookup`` rows for each salt value.

    Detecting hot keys takes an extra scan of the keys of ``df``. Adaptive query execution alone is not enough: it
    does not split joins that it converts to broadcast after the shuffle, and it detects skew by compressed size,
    which underestimates partitions with many identical rows.
    """
    skew = measure_skew(df, keys)
    if skew is None:
        return _join(df, lookup, list(keys), how, null_safe)
    # Hashing column values spreads rows from one partition, and the partition ID spreads identical rows. Unlike a
    # random salt, both are deterministic across task retries.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *_row_identity_columns(df.drop(*keys))),
        skew.piece_count(),
    )
    salt_col = unique_column_name(df, "_salt")
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), skew.piece_count() - 1))
    )
    return _join(
        df.withColumn(salt_col, salt), replicated, [*keys, salt_col], how, null_safe
    ).drop(salt_col)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup`` and rows whose key is not.

    Only the first result needs an exact join. It may contain false positives, since each lookup key sets a single
    bit of a Bloom filter. Rows with equal keys end up in the same result. Each result rescans ``df``.
    """
    key_hash = F.xxhash64(
        *[F.col(key).cast(dtype) for key, dtype in df.select(*keys).dtypes]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(bitmask.alias("_bits"))
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.getbit("_bits", bit_index).eqNullSafe(1)
    return probed.filter(might_match).drop(*bloom_filter.columns), probed.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def _row_identity_columns(df: DataFrame) -> list[Column]:
    """Return columns that distinguish rows, preferring `JOURNAL_ORDER` so that scans can prune the others."""
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    identity_cols = (
        JOURNAL_ORDER if set(JOURNAL_ORDER) <= set(hashable_cols) else hashable_cols
    )
    return [F.col("`" + name.replace("`", "``") + "`") for name in identity_cols]


def _join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, null_safe: bool
) -> DataFrame:
    if not null_safe:
        return df.join(lookup, keys, how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def anti_join(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Return rows whose ``column`` is null or absent from the single-column DataFrame ``values``."""
    return lookup_join(df, values.toDF(column), [column], "left_anti").select(
        *df.columns
    )


def add_membership_flag(
    df: DataFrame, column: str, values: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` is in ``values``, a single column of distinct values."""
    flagged = lookup_join(
        df, values.toDF(column).withColumn(flag_col, F.lit(True)), [column], "left"
    )
    return flagged.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
