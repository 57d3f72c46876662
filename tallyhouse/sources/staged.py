"""Validate raw register rows and cast their string fields to typed postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import casts
from tallyhouse.plans.groups import WindowStrategy, maximum, apply_per_group, row_count
from tallyhouse.plans.joins import lookup_join
from tallyhouse.schemas import POSTING_COLUMNS, REGISTER_FIELDS

_CASTS = {
    "tx_line": casts.to_line_number,
    "tx_date": casts.to_date,
    "tx_amount": casts.to_money,
    "tx_cleared": casts.to_flag,
    "tx_virtual": casts.to_flag,
    "tx_cost": casts.to_money,
}
_REQUIRED_FIELDS = {"tx_line"}


def _typed_name(field: str) -> str:
    return field.replace("tx_", "ledger_")


def _is_invalid(field: str) -> Column:
    cast_is_null = F.col(_typed_name(field)).isNull()
    return (
        cast_is_null
        if field in _REQUIRED_FIELDS
        else cast_is_null & F.col(field).isNotNull()
    )


def filter_requests_by_kind(requests: DataFrame, input_kind: str) -> DataFrame:
    """Return the deduplicated requests for ``input_kind``."""
    return requests.filter(F.col("input_kind") == input_kind).distinct()


def filter_by_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the rows whose ``load_id`` appears in ``loads``."""
    return lookup_join(df, loads.select("load_id"), ["load_id"], "left_semi")


def cast_rows(df: DataFrame) -> DataFrame:
    """Add a typed ``ledger_`` column for each ``tx_`` field, and an ``is_bad`` flag for rows with invalid values."""
    typed_columns = {
        _typed_name(f): _CASTS[f](F.col(f)) if f in _CASTS else F.col(f)
        for f in REGISTER_FIELDS
    }
    return df.withColumns(typed_columns).withColumn(
        "is_bad", F.greatest(*map(_is_invalid, _CASTS))
    )


def typed_postings(register_rows: DataFrame) -> DataFrame:
    """Convert staged rows to ``load_id`` and the posting columns, numbering entries in ``row_pos`` order.

    Duplicate rows are dropped. A load with any invalid value is rejected entirely,
    since a partial snapshot would make the omitted postings look deleted.
    """

    def cast_and_number(df: DataFrame, window_strategy: WindowStrategy) -> DataFrame:
        typed_df = cast_rows(df.distinct()).drop(*REGISTER_FIELDS)
        numbered_df = window_strategy.running(
            typed_df, ["load_id"], ["row_pos"], ledger_entry=row_count()
        )
        return window_strategy.overall(
            numbered_df, ["load_id"], refused=maximum("is_bad")
        )

    return (
        apply_per_group(register_rows, ["load_id"], cast_and_number)
        .filter("NOT refused")
        .select("load_id", *POSTING_COLUMNS)
    )


def get_failed_load_rows(register_rows: DataFrame) -> DataFrame:
    """Return all distinct raw rows, including valid ones, from loads that contain an invalid value."""
    failed_loads = (
        cast_rows(register_rows).filter("is_bad").select("load_id").distinct()
    )
    return filter_by_loads(register_rows, failed_loads).distinct()


def find_invalid_values(df: DataFrame) -> DataFrame:
    """Return ``load_id``, ``row_pos``, ``field_name`` and ``raw_value`` for each value that fails to cast."""
    checks = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(field).alias("raw_value"),
            _is_invalid(field).alias("bad"),
        )
        for field in _CASTS
    ]
    invalid_df = cast_rows(df).filter("is_bad")
    return (
        invalid_df.select("load_id", "row_pos", F.inline(F.array(*checks)))
        .filter("bad")
        .drop("bad")
    )
