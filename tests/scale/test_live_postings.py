"""Test that a load does not shuffle unchanged postings."""

from tallyhouse.schemas import LIVE_TABLE
from tallyhouse.warehouse.postings import upsert_postings
from tallyhouse.warehouse.storage import Warehouse
from tests.support.builders import make_posting
from tests.support.compare import assert_has_records
from tests.support.work import count_shuffled_rows, spy_on_table_writes


def test_only_changed_transactions_are_shuffled(
    spark, folder_with, monkeypatch, split_hot_groups
):
    postings = [make_posting(n % 20, line=n // 40, entry=n) for n in range(1000)]
    expired_posting = postings[0] | {"version_to": 2}
    new_posting = make_posting(0, 2)
    warehouse = Warehouse.working_copy(spark, folder_with(ledger_content=postings))
    expired_df, new_df = (
        spark.createDataFrame([row], warehouse.tables().content.schema)
        for row in (expired_posting, new_posting)
    )
    table_writes = spy_on_table_writes(monkeypatch)
    with warehouse.transaction() as txn:
        upsert_postings(txn, new_df, new_df, expired_df)
    assert_has_records(
        warehouse.tables().content, [expired_posting, new_posting, *postings[1:]]
    )
    assert 0 < count_shuffled_rows(table_writes[LIVE_TABLE]) < 10
