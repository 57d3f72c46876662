"""Small test cases with hand-computed results. The ledgers are synthetic, and some are deliberately invalid."""

from datetime import date

from tallyhouse.operators.controls import queries as controls
from tallyhouse.operators.reports import queries as reports
from tallyhouse.warehouse import queries as warehouse
from tests.support.builders import (
    make_posting,
    make_request,
    source,
    make_staged_rows,
    make_version,
)


def test_rows_in_same_month_share_balance_regardless_of_version_count(
    spark, folder_with
):
    content = [
        make_posting(entry=1, amount="10", date=date(2024, 1, 3)),
        make_posting(entry=2, amount="5", date=date(2024, 1, 9), commodity="EUR"),
        make_posting(entry=3, amount="1", date=date(2024, 2, 1)),
        make_posting(entry=4, amount="4", date=None),
    ]
    folder = folder_with(
        ledger_sources=[source(1)],
        ledger_versions=[make_version(1), make_version(2)],
        ledger_content=content,
    )
    assert sorted(
        row.ledger_balance for row in reports.monthly_balances(spark, folder).collect()
    ) == [15, 15, 16, 20]


def test_duplicate_posting_is_moved_in_existence_diff_and_new_in_paired_diff(
    spark, folder_with
):
    folder = folder_with(
        ledger_sources=[source(1, "club")],
        ledger_content=[make_posting(line=5)],
        load_requests=[make_request(1, "club")],
        register_rows=make_staged_rows(1, [make_posting(line=5), make_posting(line=9)]),
    )
    for diff_query, expected_status in (
        (warehouse.diff_existence, "moved"),
        (warehouse.diff_paired, "new"),
    ):
        assert dict(
            diff_query(spark, folder).select("new_line", "status").collect()
        ) == {5: "unmodified", 9: expected_status}


def test_payments_settle_invoices_in_fifo_order(spark, folder_with):
    amounts = {1: "-30", 2: "100", 3: "50", 4: "20", 5: "-90"}
    content = [
        make_posting(
            line=n,
            date=date(2024, 1, n),
            account="Assets:Receivable",
            amount=amounts[n],
        )
        for n in amounts
    ]
    invoices_df = reports.receivable_settlement(
        spark, folder_with(ledger_content=content)
    )
    assert sorted(
        invoices_df.select("ledger_line", "paid", "outstanding", "settled_on").collect()
    ) == [
        (2, 100, 0, date(2024, 1, 5)),
        (3, 20, 30, None),
        (4, 0, 20, None),
    ]


def test_integrity_audit_detects_duplicate_and_missing_keys(spark, folder_with):
    metadata_row = {"source_id": 1, "ledger_version": 1, "metadata_label": "user"}
    folder = folder_with(
        ledger_sources=[source(1), source(1), source(2) | {"first_loaded": None}],
        ledger_versions=[
            make_version(1),
            make_version(1),
            make_version(2, source_id=2),
        ],
        ledger_metadata=[
            metadata_row,
            metadata_row,
            metadata_row,
            metadata_row | {"metadata_label": None},
        ],
        ledger_content=[
            make_posting(),
            make_posting(),
            make_posting(line=None),
            make_posting(1, 2, 1),
            make_posting(3, 7, 8),
        ],
    )
    assert set(
        controls.integrity_audit(spark, folder).filter("violations > 0").collect()
    ) == {
        ("ledger_sources", "primary_key", 1),
        ("ledger_sources", "unique_label", 1),
        ("ledger_sources", "not_null", 1),
        ("ledger_versions", "primary_key", 1),
        ("ledger_metadata", "primary_key", 2),
        ("ledger_metadata", "not_null", 1),
        ("ledger_content", "primary_key", 1),
        ("ledger_content", "not_null", 1),
        ("ledger_content", "source_exists", 1),
        ("ledger_content", "version_exists", 1),
        ("ledger_content", "version_owner", 1),
        ("ledger_content", "version_order", 1),
    }
