"""Streaming tests for late data, duplicates and crash recovery, using a controlled arrival order."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.schemas import BASE_TABLES, INPUT_TABLES, SNAPSHOT_SEAL
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import job
from tallyhouse.streaming.loads import RegisterValidation, SealedLoadStream
from tallyhouse.streaming.postings import AccountBalances, TransferCandidates
from tallyhouse.streaming.requests import LoadSessions
from tallyhouse.warehouse.storage import Warehouse
from tests.support.builders import make_posting, make_request, make_staged_rows


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the inbox and runs a job until all available input is processed."""

    def append_and_process(
        streaming_job: job.StreamingJob, table_name: str, rows: list[dict]
    ) -> None:
        schema = (BASE_TABLES | INPUT_TABLES)[table_name]
        inbox = str(tmp_path / "inbox")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            inbox
        )
        streaming_job.start(job.file_stream(spark, inbox, schema)).awaitTermination()

    return append_and_process


def test_late_request_merges_two_sessions(store, deliver):
    def make_request_at(minutes: int) -> dict:
        return make_request(
            minutes,
            "club",
            requested_at=datetime(2024, 10, 2, tzinfo=UTC) + timedelta(minutes=minutes),
        )

    sessions_job = LoadSessions(store)
    deliver(
        sessions_job,
        "load_requests",
        [make_request_at(10), make_request_at(70), make_request_at(100_000)],
    )
    assert sorted(row.requests for row in sessions_job.result().collect()) == [1, 1, 1]
    deliver(sessions_job, "load_requests", [make_request_at(40), make_request_at(10)])
    assert sorted(row.requests for row in sessions_job.result().collect()) == [1, 3]


def test_late_posting_corrects_subsequent_balances_after_compaction(
    store, deliver, monkeypatch
):
    monkeypatch.setattr(job, "MAX_FOLDERS", 2)
    balances_job = AccountBalances(store)
    deliver(
        balances_job,
        "ledger_content",
        [make_posting(1, 2, amount="5"), make_posting(1, 3, amount="-8")],
    )
    deliver(balances_job, "ledger_content", [make_posting(1, 1, 3, amount="-9")])
    assert len(store.current().paths(balances_job.name)) == 1
    balances_df = balances_job.result().select(
        "ledger_version", "net_change", "balance", "turned_negative"
    )
    assert sorted(balances_df.collect()) == [
        (1, -9, -9, True),
        (2, 5, -4, False),
        (3, 1, -3, False),
    ]


def test_transfers_match_across_batches_and_folders_are_compacted_once(
    store, deliver, monkeypatch
):
    monkeypatch.setattr(job, "MAX_FOLDERS", 2)
    candidates_job = TransferCandidates(store)
    paths_by_batch = []
    for source_id, amount in enumerate([5, -5, 5, -5]):
        deliver(
            candidates_job,
            "ledger_content",
            [make_posting(source_id, account="Assets:Transfer:x", amount=amount)],
        )
        paths_by_batch.append(store.current().paths("transfer_legs"))
    assert candidates_job.result().count() == 4
    assert (
        list(map(len, paths_by_batch)) == [1, 1, 2, 2]
        and paths_by_batch[3][0] == paths_by_batch[1][0]
    )


def test_batch_replay_is_idempotent_after_crash_before_checkpoint(store, deliver):
    class CrashingValidation(RegisterValidation):
        def handle(self, batch, batch_id):
            super().handle(batch, batch_id)
            raise OSError("power cut")

    rows = make_staged_rows(1, [make_posting(), make_posting(), make_posting()])
    # Deliberately invalid date.
    rows[1]["tx_date"] = "2023/02/30"
    with pytest.raises(StreamingQueryException):
        deliver(CrashingValidation(store), "register_rows", rows[:2])
    validation_job = RegisterValidation(store)
    deliver(validation_job, "register_rows", rows)
    assert validation_job.result().collect() == [(1, 3, 1, 6, 20, None, False)]
    assert [row.asDict() for row in validation_job.quarantine().collect()] == [rows[1]]


def test_running_stream_defers_request_until_snapshot_is_complete(spark, tmp_path):
    schemas = {
        name: INPUT_TABLES[name] for name in ("load_requests", "register_rows")
    } | {"seals": SNAPSHOT_SEAL}
    for name in schemas:
        (tmp_path / name).mkdir()
    warehouse = Warehouse.create(spark, f"{tmp_path}/warehouse")
    load_job = SealedLoadStream(
        warehouse, f"{tmp_path}/register_rows", f"{tmp_path}/seals"
    )
    query = load_job.start(
        job.file_stream(spark, f"{tmp_path}/load_requests", schemas["load_requests"]),
        "1 second",
    )

    def ingest_and_get_outcomes(**rows_by_table: list) -> dict[int, str]:
        for name, rows in rows_by_table.items():
            spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/{name}")
        query.processAllAvailable()
        return dict(
            warehouse.tables()["load_log"].select("load_id", "outcome").collect()
        )

    snapshots = {
        n: make_staged_rows(n, [make_posting(amount=n), make_posting(amount=10)])
        for n in (1, 2, 3)
    }
    try:
        assert ingest_and_get_outcomes(
            register_rows=snapshots[1],
            seals=[(1, 2)],
            load_requests=[make_request(1, "club")],
        ) == {1: "versioned"}
        assert (
            ingest_and_get_outcomes(load_requests=[make_request(3, "club")])[3]
            == "missing"
        )
        assert (
            ingest_and_get_outcomes(register_rows=snapshots[3][:1] * 2, seals=[(3, 2)])[
                3
            ]
            == "missing"
        )
        assert ingest_and_get_outcomes(register_rows=snapshots[3][1:])[3] == "versioned"
        final_outcomes = ingest_and_get_outcomes(
            register_rows=snapshots[2],
            seals=[(2, 2)],
            load_requests=[make_request(2, "club")],
        )
    finally:
        query.stop()
    assert final_outcomes == {1: "versioned", 2: "superseded", 3: "versioned"}
    assert [
        row.ledger_balance
        for row in warehouse.tables()["monthly_ledger_balances"].collect()
    ] == [13]
