"""Aggregates that select one value per group, with deterministic tie-breaking."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_at_max_weight(value_col: str, weight_col: str) -> Column:
    """Return ``value_col`` from the row with the highest ``weight_col``, breaking ties by smallest value."""
    return F.min(F.struct(-F.col(weight_col), value_col))[value_col]


def latest_version_columns() -> list[Column]:
    """Return the highest ``ledger_version`` and its ``created_on``, which may not be the latest timestamp."""
    return [
        F.max("ledger_version").alias("ledger_version"),
        F.max_by("created_on", "ledger_version").alias("created_on"),
    ]
