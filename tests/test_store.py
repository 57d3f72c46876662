"""Tests that TableStore transactions are atomic across tables."""

from pathlib import Path

import pytest

from tallyhouse.sources.store import ConcurrentWriteError, TableStore


def ids(snapshot, table_name: str) -> list[int]:
    return sorted(row.id for row in snapshot.read(table_name).collect())


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path / "store"))
    with store.transaction() as txn:
        txn.append(left=spark.range(2), right=spark.range(1))
    return store


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append(left=spark.range(5, 6))
        assert ids(txn, "left") == [0, 1, 5]
        raise ZeroDivisionError
    assert ids(store.current(), "left") == [0, 1]
    assert len(store.unused_folders()) == 1


def test_snapshot_is_isolated_from_later_overwrites(store):
    snapshot = store.current()
    with store.transaction() as txn:
        txn.replace(left=txn.read("left").selectExpr("id + 10 AS id"))
        txn.clear("right")
    assert (ids(snapshot, "left"), ids(snapshot, "right")) == ([0, 1], [0])
    assert (ids(store.current(), "left"), ids(store.current(), "right")) == (
        [10, 11],
        [],
    )


def test_concurrent_write_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_txn:
        stale_txn.append(left=spark.range(7, 8))
        with store.transaction() as concurrent_txn:
            concurrent_txn.append(left=spark.range(8, 9))
    assert ids(store.current(), "left") == [0, 1, 8]


def test_empty_transaction_creates_no_snapshot(store):
    with store.transaction():
        pass
    assert store.current().number == 1


def test_store_is_readable_after_move(spark, store, tmp_path):
    new_path = Path(tmp_path, "store").rename(tmp_path / "elsewhere")
    assert ids(TableStore(spark, str(new_path)).current(), "left") == [0, 1]
