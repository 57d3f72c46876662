"""Test reports, checks and consolidations on small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from tallyhouse.catalog import QUERIES
from tests.support.builders import make_posting, make_request, source, make_staged_rows
from tests.support.compare import assert_same_rows, collect_rows

ORG_UNITS = [
    {"ledger_label": label, "parent_label": parent}
    for label, parent in [("a", "gone"), ("b", "a"), ("c", "c")]
]


@pytest.fixture
def expect(spark, folder_with):
    """Return a helper that runs a query on postings from sources 1-3 (labelled a-c) and checks selected columns."""

    def assert_query_result(
        query_name: str,
        postings: list[dict],
        columns: str,
        expected: list[tuple],
        where: str = "true",
        **tables,
    ) -> None:
        numbered_rows = [
            row | {"ledger_entry": entry} for entry, row in enumerate(postings)
        ]
        folder = folder_with(
            ledger_sources=list(map(source, (1, 2, 3), "abc")),
            ledger_content=numbered_rows,
            **tables,
        )
        assert_same_rows(
            collect_rows(
                QUERIES[query_name](spark, folder)
                .filter(where)
                .select(*columns.split())
            ),
            expected,
        )

    return assert_query_result


def test_balance_carries_forward_to_last_month_of_source(expect):
    postings = [
        make_posting(account="A"),
        make_posting(account="B", amount=None, date=date(2024, 3, 1)),
    ]
    expected = [
        ("A", date(2024, 1, 31), 10, 10),
        ("A", date(2024, 2, 29), 0, 10),
        ("A", date(2024, 3, 31), 0, 10),
    ]
    expected += [("B", date(2024, 3, 31), 0, 0)]
    expect(
        "month_end_balances",
        postings,
        "ledger_account month_end movement balance",
        expected,
    )


def test_fiscal_year_is_labelled_by_end_year(expect):
    postings = [
        make_posting(date=date(2022, 3, 31)),
        make_posting(amount=5, date=date(2023, 4, 1)),
        make_posting(2),
    ]
    expected = [
        ("a", date(2022, 3, 31), 0, 10),
        ("a", date(2023, 3, 31), 10, 10),
        ("a", date(2024, 3, 31), 10, 15),
    ]
    units = [
        {"ledger_label": "a", "year_end_month": 3},
        {"ledger_label": "b", "year_end_month": 13},
    ]
    columns = "ledger_label year_end opening_balance closing_balance"
    expect(
        "fiscal_year_balances",
        postings,
        columns,
        [*expected, ("b", date(2024, 12, 31), 0, 10)],
        org_units=units,
    )


def test_account_rollup_matches_whole_path_segments(expect):
    postings = [
        make_posting(account=name, amount=amount)
        for name, amount in (("A:Bank", 1), ("A:Bank:X", 2), ("A:Banking", 4))
    ]
    expected = [
        ("A", 0, 7, 3),
        ("A:Bank", 1, 3, 2),
        ("A:Bank:X", 2, 2, 1),
        ("A:Banking", 4, 4, 1),
    ]
    expect(
        "account_tree_totals",
        postings,
        "account_node own_amount total_amount postings",
        expected,
    )


def test_income_statement_reports_year_to_date_and_prior_year_surplus(expect):
    postings = [
        make_posting(account="Income", amount=-50, date=date(year, 5, 1))
        for year in (2023, 2024)
    ] + [make_posting()]
    expected = [
        (date(2023, 4, 1), 50, 50, None),
        (date(2024, 1, 1), -10, -10, None),
        (date(2024, 4, 1), 50, 40, 50),
    ]
    expect(
        "income_statement",
        postings,
        "quarter_start surplus year_to_date surplus_year_before",
        expected,
    )


def test_top_payees_breaks_ties_by_name_and_computes_share_over_all_payees(expect):
    postings = [
        make_posting(payee=payee) for payee in ["z", "z", "z", *"edcbB", ""]
    ] + [make_posting(payee="refund", amount=-9)]
    expected = [
        (1, "z", 0.375),
        (2, "B", 0.125),
        (3, "b", 0.125),
        (4, "c", 0.125),
        (5, "d", 0.125),
    ]
    expect("top_payees", postings, "payee_rank ledger_payee share", expected)


def test_one_month_gap_ends_recurring_payment_streak(expect):
    postings = [
        make_posting(date=date(2024, month, 9)) for month in (1, 2, 2, 4, 5)
    ] + [make_posting(date=date(2023, 12, 31))]
    expected = [(date(2023, 12, 1), date(2024, 2, 1), 3, 4)]
    expect(
        "recurring_payments",
        postings,
        "first_month last_month months postings",
        expected,
    )


def test_credits_are_allocated_to_debits_pro_rata_even_when_unbalanced(expect):
    postings = [
        make_posting(account=name, amount=amount)
        for name, amount in (("Bank", -20), ("Rent", 30), ("Tax", 10))
    ]
    expected = [("Bank", "Rent", 15.0), ("Bank", "Tax", 5.0)]
    expect(
        "account_flows",
        [*postings, make_posting(line=2, amount=-1)],
        "from_account to_account flow",
        expected,
    )


def test_large_transaction_joins_each_credit_to_each_debit_once(
    expect, split_hot_groups
):
    credits = [make_posting(account=f"Income:{n}", amount=-257) for n in range(513)]
    debits = [make_posting(account=f"Assets:{n}", amount=513) for n in range(257)]
    expected = [(credit["ledger_account"], 1.0, 1) for credit in credits] * 2
    first_and_last_filter = "to_account IN ('Assets:0', 'Assets:99')"
    expect(
        "account_flows",
        credits + debits,
        "from_account flow transactions",
        expected,
        first_and_last_filter,
    )


def test_holdings_are_valued_at_implied_price_across_all_sources(expect):
    eur_fields = {"account": "Assets:Purse", "commodity": "EUR"}
    postings = [
        make_posting(date=date(2023, 5, 1), **eur_fields),
        make_posting(amount=10, cost=12, **eur_fields),
    ]
    postings += [make_posting(2, amount=-30, cost=-48, **eur_fields)]
    expect(
        "implied_prices",
        postings,
        "price_date price postings",
        [(date(2024, 1, 15), 1.5, 2)],
    )
    expected = [
        (1, date(2023, 12, 31), 10, None),
        (1, date(2024, 12, 31), 20, 30.0),
        (2, date(2024, 12, 31), -30, -45.0),
    ]
    expect(
        "holdings_valuation",
        postings,
        "source_id valued_on quantity market_value",
        expected,
    )


def test_one_cent_difference_or_null_cost_marks_transaction_unbalanced(expect):
    costs = [(1, 10), (1, -10), (2, 10), (2, "-9.99"), (3, None)]
    postings = [make_posting(line=line, cost=cost) for line, cost in costs] + [
        make_posting(virtual=True)
    ]
    expect(
        "unbalanced_transactions",
        postings,
        "ledger_line postings missing_costs",
        [(2, 2, 0), (3, 1, 1)],
    )


def test_age_band_boundaries(expect):
    amount_by_date = {
        date(2024, 10, 2): 1,
        date(2024, 10, 1): 2,
        date(2024, 9, 1): -4,
        date(2024, 8, 31): 8,
        None: 16,
    }
    postings = [
        make_posting(
            account="Assets:Bank:Main",
            cleared=None,
            date=day,
            amount=amount_by_date[day],
        )
        for day in amount_by_date
    ]
    expected = [("future", 1, 0), ("0-30", 2, -4), ("31-90", 8, 0), ("undated", 16, 0)]
    expect("uncleared_aging", postings, "age_band inflow outflow", expected)


def test_audit_sample_counts_one_hit_per_sampling_point(expect):
    postings = [
        make_posting(line=line, amount=amount)
        for line, amount in enumerate([2499, 1, 4999, 5001])
    ]
    expect(
        "audit_sample",
        postings,
        "ledger_line running_total hits",
        [(1, 2500, 1), (3, 12500, 2)],
    )


def test_duplicate_transactions_require_same_multiset_of_postings(expect):
    postings = [
        make_posting(line=line, amount=amount)
        for line, amounts in enumerate(["12", "21", "112", "1"])
        for amount in amounts
    ]
    expect(
        "repeated_transactions",
        postings,
        "ledger_line first_line copies postings",
        [(1, 0, 2, 2)],
    )


def test_duplicate_load_detection_ignores_label_row_order_and_number_format(expect):
    loads = [
        [make_posting(amount="1"), make_posting()],
        [make_posting(line=7), make_posting(amount="1.00")],
        [make_posting(), make_posting()],
    ]
    tables = {
        "load_requests": [
            make_request(load_id, label) for load_id, label in enumerate("abc")
        ]
        * 2,
        "register_rows": [
            row
            for load_id, rows in enumerate(loads)
            for row in make_staged_rows(load_id, rows)
        ],
    }
    expected = [(0, "a", False), (1, "a", True), (2, "c", False)]
    expect(
        "duplicate_loads", [], "load_id first_label is_duplicate", expected, **tables
    )


def test_cross_source_duplicates_are_reported_and_deduplicated_to_max_per_source_count(
    expect,
):
    postings = [
        make_posting(1),
        make_posting(1),
        make_posting(2),
        make_posting(2, note=None, amount=1),
        make_posting(3, 1, 2),
    ]
    expected = [(False, "a", 20, 1), (False, "b", 11, 1), (True, None, 31, 2)]
    expect(
        "consolidated_summary",
        postings,
        "all_sources ledger_label ledger_amount sources",
        expected,
    )
    expect(
        "deduplicated_consolidation",
        postings,
        "gross_postings gross_amount kept_postings kept_amount",
        [(4, 31, 3, 21)],
    )
    expect(
        "cross_source_duplicates",
        postings,
        "ledger_amount labels copies",
        [(10, ["a", "b"], 3)],
    )


def test_transfers_are_reconciled_and_eliminated_within_a_group(expect):
    transfers = [
        (1, "Assets:Transfer:b", 10),
        (2, "Liabilities:Transfer:a", -9),
        (2, "Assets:Transfer:c", 4),
    ]
    postings = [
        make_posting(source_id, account=account, amount=amount)
        for source_id, account, amount in transfers
    ]
    expected = [("a", "b", 10, -9, False), ("b", "c", 4, 0, False)]
    expect(
        "transfer_reconciliation",
        postings,
        "label_a label_b booked_a booked_b agreed",
        expected,
    )
    expected = [("a", "Assets", 2, 14, 4), ("a", "Liabilities", 1, -9, 0)]
    expected += [("b", "Assets", 1, 4, 4), ("b", "Liabilities", 1, -9, -9)]
    expect(
        "group_consolidation",
        postings,
        "group_label account_root members gross consolidated",
        expected,
        org_units=ORG_UNITS,
    )


def test_unit_with_missing_parent_is_root_and_cycle_has_no_root(expect):
    expected = [
        ("a", "a", 0, True),
        ("b", "b", 0, False),
        ("b", "a", 1, True),
        ("c", "c", 0, False),
    ]
    expect(
        "org_hierarchy",
        [],
        "ledger_label ancestor_label distance is_top",
        expected,
        org_units=ORG_UNITS,
    )
