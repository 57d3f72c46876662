"""Skew-aware window functions.

A standard window sorts each group in one task, which becomes a straggler when one source, account or
load holds a large share of the rows. `apply_per_group` therefore checks for skew first. Non-skewed groups
use standard windows after a single shuffle. Hot groups are range-partitioned, and each range is scanned
by its own task and merged with the subtotals of the preceding ranges. Both strategies return the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import split_hot_groups
from tallyhouse.session import shuffle_partitions

Ordering = Sequence[Column | str]


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int = Window.currentRow

    def before(self) -> "Measure":
        """Return a copy whose running window frame excludes the current row."""
        return replace(self, frame_end=-1)


def total(value: Column | str) -> Measure:
    """Return a measure that sums the non-null values, or is null if there are none."""
    return Measure(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def row_count() -> Measure:
    """Return a measure that counts rows. As a running measure, it gives 1-based row numbers."""
    return total(F.lit(1))


def maximum(value: Column | str) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(value, F.max, F.greatest)


def minimum(value: Column | str) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(value, F.min, F.least)


class WindowStrategy(Protocol):
    """Interface for adding one column per named measure to a DataFrame. Null keys form their own group."""

    def running(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Ordering,
        **measures: Measure,
    ) -> DataFrame:
        """Aggregate each group from its first row to the current row. ``order_by`` must have no ties."""

    def overall(
        self, df: DataFrame, keys: Sequence[str], **measures: Measure
    ) -> DataFrame:
        """Add aggregates computed over each entire group."""


def _running_aggregate(
    measure: Measure, keys: Sequence[str], order_by: Ordering
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, measure.frame_end)
    )
    return measure.aggregate(measure.value).over(window)


class StandardWindows:
    """A `WindowStrategy` for groups known to fit in a single task."""

    def running(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Ordering,
        **measures: Measure,
    ) -> DataFrame:
        return df.withColumns(
            {
                name: _running_aggregate(measure, keys, order_by)
                for name, measure in measures.items()
            }
        )

    def overall(
        self, df: DataFrame, keys: Sequence[str], **measures: Measure
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: m.aggregate(m.value).over(window) for name, m in measures.items()}
        )


class SkewedWindows:
    """A `WindowStrategy` that distributes each large group across multiple tasks."""

    def running(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Ordering,
        **measures: Measure,
    ) -> DataFrame:
        range_partitioned = df.repartitionByRange(
            shuffle_partitions(df.sparkSession), *keys, *order_by
        )
        range_key = F.struct(
            F.spark_partition_id().alias("range_no"), F.struct(*keys).alias("keys")
        )
        # Range boundaries are sampled. Checkpoint so that both consumers below see the same boundaries.
        with_range_key = materialize(range_partitioned.withColumn("_piece", range_key))

        # This window holds at most one row per shuffle partition.
        preceding_window = Window.partitionBy("_piece.keys").orderBy("_piece.range_no")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        subtotals = with_range_key.groupBy("_piece").agg(
            *[m.aggregate(m.value).alias(n) for n, m in measures.items()]
        )
        prefix_aggs = F.struct(
            *[
                m.aggregate(name).over(preceding_window).alias(name)
                for name, m in measures.items()
            ]
        )
        with_prefix_aggs = with_range_key.join(
            subtotals.select("_piece", prefix_aggs.alias("_carry")), "_piece"
        )
        return with_prefix_aggs.withColumns(
            {
                n: m.merge(
                    F.col(f"_carry.{n}"), _running_aggregate(m, ["_piece"], order_by)
                )
                for n, m in measures.items()
            }
        ).drop("_piece", "_carry")

    def overall(
        self, df: DataFrame, keys: Sequence[str], **measures: Measure
    ) -> DataFrame:
        aggregates = df.groupBy(*keys).agg(
            *[m.aggregate(m.value).alias(name) for name, m in measures.items()]
        )
        return lookup_join(df, aggregates, keys, null_safe=True)


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, WindowStrategy], DataFrame],
) -> DataFrame:
    """Apply ``transform`` using the `WindowStrategy` appropriate for each group's size.

    Every window and aggregation in ``transform`` should group by ``keys`` or a superset, so that non-skewed
    groups need only one shuffle. ``df`` is read more than once, so materialize it first
    if its keys are expensive to compute.
    """
    non_skewed, skewed = split_hot_groups(df, keys)
    result = transform(non_skewed.repartition(*keys), StandardWindows())
    return (
        result
        if skewed is None
        else result.unionByName(transform(skewed, SkewedWindows()))
    )


def running(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, **measures: Measure
) -> DataFrame:
    """Apply `WindowStrategy.running` to groups of any size."""
    return apply_per_group(
        df,
        keys,
        lambda subset, windows: windows.running(subset, keys, order_by, **measures),
    )


def add_global_row_number(
    df: DataFrame, order_by: Ordering, output_col: str, after: int = 0
) -> DataFrame:
    """Add a consecutive row number across all rows, starting at ``after + 1``."""
    single_group = materialize(df.withColumn("_all", F.lit(0)))
    numbered = running(single_group, ["_all"], order_by, _place=row_count())
    return numbered.withColumn(output_col, F.col("_place") + after).drop(
        "_all", "_place"
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest preceding event in each row's group, or null if there is none."""
    event_structs = events.select(
        *keys, *order_by, F.struct(*order_by, value_col).alias("_event")
    )
    combined = running(
        df.unionByName(event_structs, allowMissingColumns=True),
        keys,
        order_by,
        _latest=maximum("_event"),
    )
    return combined.filter(F.col("_event").isNull()).select(
        *df.columns, f"_latest.{value_col}"
    )
