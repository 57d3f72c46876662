"""Tests for the warehouse lifecycle across multiple runs."""

import pyarrow.parquet as pq
import pytest
from tallyhouse.operators.controls.queries import integrity_audit, stats_reconciliation
from tallyhouse.operators.history.queries import postings_as_of
from tallyhouse.operators.reports.queries import trial_balance
from tallyhouse.schemas import BASE_TABLES
from tallyhouse.sources.buckets import MIN_BUCKETS
from tallyhouse.sources.tables import open_tables
from tallyhouse.warehouse import maintenance, summary
from tallyhouse.warehouse.postings import read_live_buckets
from tallyhouse.warehouse.storage import Warehouse
from tests.support.builders import make_posting
from tests.support.compare import assert_same_rows, collect_rows

GIFT = [
    make_posting(line=1, account="Assets:Bank", amount="100"),
    make_posting(line=1, account="Income:Gifts", amount="-100"),
]
RENT = [
    make_posting(line=5, account="Expenses:Rent", amount="30"),
    make_posting(line=5, account="Assets:Bank", amount="-30"),
]
MOVED_RENT = [row | {"ledger_line": 6} for row in RENT]


def test_bucket_pruning_with_few_and_many_sources(spark, folder_with, configure):
    configure(MIN_BUCKETS, "300")
    warehouse = Warehouse.working_copy(
        spark, folder_with(ledger_content=[make_posting(n) for n in range(600)])
    )
    maintenance.compact(warehouse)
    for source_count in (1, 101):
        pruned_df = read_live_buckets(
            warehouse.current(), spark.range(source_count).toDF("source_id")
        )
        assert (
            len(pruned_df.inputFiles())
            <= source_count
            == pruned_df.filter(f"source_id < {source_count}").count()
        )


def test_history_import_is_idempotent_and_writes_column_comments(
    spark, awkward_data, tmp_path
):
    history_tables = open_tables(spark, awkward_data)
    for _ in range(2):
        Warehouse.create(spark, str(tmp_path)).take_over(history_tables)
    for name in BASE_TABLES:
        stored_df = spark.read.parquet(
            *Warehouse.open(spark, str(tmp_path)).current().paths(name)
        )
        assert_same_rows(collect_rows(stored_df), collect_rows(history_tables[name]))
        assert all(field.metadata["comment"] for field in stored_df.schema)
