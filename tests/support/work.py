"""Spies and metrics for measuring how much data a step processes."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def spy_on_row_counts(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str
) -> list[int]:
    """Patch a function and return a list that records the row count of its first argument on each call."""
    original_func = getattr(target, name)
    row_counts = []

    def record_row_count(df: DataFrame, *args, **kwargs):
        row_counts.append(df.count())
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(target, name, record_row_count)
    return row_counts


def spy_on_table_writes(monkeypatch: pytest.MonkeyPatch) -> dict[str, DataFrame]:
    """Patch the Parquet writer and return a dict that records the last DataFrame written to each store table."""
    original_write = DataFrameWriter.parquet
    written_tables = {}

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_tables[path.split("/")[-2]] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_tables


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written across its physical plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
