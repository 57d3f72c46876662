"""Distributed generation of row pairs.

Some reports need the Cartesian product of two matching groups, so the data determines their output size.
These helpers distribute that work and avoid generating unnecessary pairs. Groups are split into chunks of
bounded size, chunks are joined instead of rows, and the resulting chunk pairs are repartitioned across the
cluster before being exploded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.groups import WindowStrategy, apply_per_group, row_count
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.session import shuffle_partitions

MAX_CHUNK_ROWS = 256
_JOIN_CHUNK_ROWS = 16


def chunk_with_windows(
    df: DataFrame,
    windows: WindowStrategy,
    keys: Sequence[str],
    member_cols: Sequence[str],
) -> DataFrame:
    """Chunk groups like `chunk_groups`, for use inside an `apply_per_group` transform."""
    numbered = windows.running(df, keys, member_cols, _place=row_count())
    chunk_id = F.expr(f"(_place - 1) div {MAX_CHUNK_ROWS}").alias("bundle_no")
    sorted_members = F.sort_array(F.collect_list(F.struct(*member_cols)))
    return numbered.groupBy(*keys, chunk_id).agg(sorted_members.alias("members"))


def chunk_groups(
    df: DataFrame, keys: Sequence[str], member_cols: Sequence[str]
) -> DataFrame:
    """Split each group, sorted by ``member_cols``, into arrays of at most `MAX_CHUNK_ROWS` structs.

    Returns the ``keys`` columns, ``bundle_no`` (the chunk ID) and ``members``.
    """
    return apply_per_group(
        df,
        keys,
        lambda subset, windows: chunk_with_windows(subset, windows, keys, member_cols),
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys with many rows on both sides, distributing each key's Cartesian product across tasks.

    Each key's left rows are salted into small chunks, and its right rows are replicated for each salt value.
    """
    left = materialize(left)
    salt_counts = materialize(
        left.groupBy(*keys).agg(F.ceil(F.count("*") / _JOIN_CHUNK_ROWS).alias("_piece"))
    )
    salted = lookup_join(left, salt_counts, keys).withColumn(
        "_piece", F.pmod(F.xxhash64(*left.columns), F.col("_piece"))
    )
    replicated = lookup_join(right, salt_counts, keys).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.col("_piece") - 1))
    )
    repartitioned = (
        side.repartition(shuffle_partitions(left.sparkSession), *keys, "_piece")
        for side in (salted, replicated)
    )
    return DataFrame.join(*repartitioned, [*keys, "_piece"]).drop("_piece")


def explode_pairs(chunk_pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Explode two chunk columns into one row per pair of members."""
    repartitioned = chunk_pairs.repartition(
        shuffle_partitions(chunk_pairs.sparkSession)
    )
    return repartitioned.withColumn(left_col, F.explode(left_col)).withColumn(
        right_col, F.explode(right_col)
    )


class Blocks:
    """A blocking index for pairing rows that differ in the first of ``member_cols``.

    A group's chunks with the same minimum and maximum in that column form one block. Any number of rows
    sharing one value, which cannot pair with each other, can therefore be pruned with a single comparison.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], member_cols: Sequence[str]
    ) -> None:
        min_value, max_value = (
            F.element_at("members", index)[member_cols[0]] for index in (1, -1)
        )
        block_key = F.struct(*keys, min_value.alias("low"), max_value.alias("high"))
        self._by = keys
        self._bundles = materialize(
            chunk_groups(df, keys, member_cols).select(
                block_key.alias("block"), "members"
            )
        )

    def named(self, block_col: str) -> DataFrame:
        """Return one row per block: the group keys and a ``block_col`` struct of the keys, ``low`` and ``high``."""
        blocks = self._bundles.select(F.col("block").alias(block_col)).distinct()
        return blocks.select(
            *[f"{block_col}.{column}" for column in self._by], block_col
        )

    def fill(self, matches: DataFrame, block_col: str) -> DataFrame:
        """Expand the block in ``block_col`` into one row per chunk. Expanding both sides yields chunk pairs."""
        joined = lookup_join(
            self._bundles.withColumnRenamed("block", block_col), matches, [block_col]
        )
        return joined.drop(block_col).withColumnRenamed("members", block_col)


def has_multiple_values(left_col: str, right_col: str) -> Column:
    """Return whether two blocks together contain more than one distinct value."""
    return F.least(f"{left_col}.low", f"{right_col}.low") != F.greatest(
        f"{left_col}.high", f"{right_col}.high"
    )
