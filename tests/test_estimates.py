"""Tests that approximate queries stay within their stated error bounds."""

from math import ceil, floor

from tallyhouse.definitions import definition
from tallyhouse.operators.estimates import queries
from tests.support.builders import make_posting
from tests.support.compare import collect_rows, run_sql

LIVE_POSTINGS_SQL = "ledger_content WHERE version_to IS NULL"


def query_exact_results(
    folder: str, sql: str, num_key_columns: int
) -> dict[tuple, tuple]:
    return {
        row[:num_key_columns]: row[num_key_columns:] for row in run_sql(folder, sql)[1]
    }


def test_distinct_counts(spark, data):
    expected = query_exact_results(
        data,
        f"""SELECT grain, if(grain = 'all', NULL, date_trunc(replace(grain, 'all', 'year'), ledger_date)::DATE),
                   count(*), count(DISTINCT ledger_account), count(DISTINCT ledger_payee), count(DISTINCT source_id)
            FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM {LIVE_POSTINGS_SQL} AND ledger_date IS NOT NULL)
            GROUP BY ALL""",
        2,
    )
    rows = collect_rows(queries.approx_distinct_counts(spark, data))
    assert len(rows) == len(expected)
    for grain, period_start, posting_count, *estimates in rows:
        expected_posting_count, *exact_counts = expected[grain, period_start]
        assert posting_count == expected_posting_count
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(estimates, exact_counts)
        )


def test_amount_quantiles(spark, data):
    expected = query_exact_results(
        data,
        f"""SELECT split_part(ledger_account, ':', 1), ledger_commodity, list_sort(list(abs(ledger_amount)))
            FROM {LIVE_POSTINGS_SQL} AND ledger_account IS NOT NULL AND ledger_amount IS NOT NULL GROUP BY ALL""",
        2,
    )
    rows = collect_rows(queries.approx_amount_quantiles(spark, data))
    assert len(rows) == len(expected)
    for root, commodity, count, *quantiles, max_amount in rows:
        [amounts] = expected[root, commodity]
        assert (count, max_amount) == (len(amounts), amounts[-1])
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            assert (
                value
                in amounts[
                    max(floor((probability - 0.005) * count) - 1, 0) : ceil(
                        (probability + 0.005) * count
                    )
                ]
            )


def assert_frequent_payees_found(spark, folder: str) -> None:
    counts = dict(
        run_sql(
            folder,
            f"SELECT ledger_payee, count(*) FROM {LIVE_POSTINGS_SQL} AND ledger_payee <> '' GROUP BY ALL",
        )[1]
    )
    total = sum(counts.values())
    rows = collect_rows(queries.approx_frequent_payees(spark, folder))
    assert {payee for payee, *_ in rows} >= {
        payee for payee, count in counts.items() if count >= 0.005 * total
    }
    for payee, estimate, total_postings in rows:
        assert total_postings == total
        assert counts[payee] >= 0.004 * total
        assert abs(estimate - counts[payee]) <= 0.001 * total


def test_frequent_payees(spark, data):
    assert_frequent_payees_found(spark, data)


def test_frequent_payees_when_cardinality_exceeds_sketch_capacity(spark, folder_with):
    payees = [
        "at the limit" if n % 200 == 0 else "below" if n % 260 == 1 else f"once {n}"
        for n in range(60_000)
    ]
    content = [make_posting(entry=n, payee=payee) for n, payee in enumerate(payees)]
    assert_frequent_payees_found(spark, folder_with(ledger_content=content))


def assert_similar_sources_found(spark, folder: str) -> None:
    overlap_sql = definition("source_overlap")
    expected = query_exact_results(
        folder,
        f"SELECT source_a, source_b, size_a, size_b, jaccard FROM ({overlap_sql})",
        2,
    )
    rows = collect_rows(queries.approx_similar_sources(spark, folder))
    assert (
        {row[:2] for row in rows}
        >= {pair for pair, (*_, jaccard) in expected.items() if jaccard >= 0.65}
        > set()
    )
    for source_a, source_b, size_a, size_b, estimate in rows:
        *sizes, jaccard = expected[source_a, source_b]
        assert sizes == [size_a, size_b]
        assert jaccard >= 0.35
        assert abs(estimate - jaccard) <= 0.15


def test_similar_sources(spark, data):
    assert_similar_sources_found(spark, data)


def test_similar_sources_when_source_size_exceeds_sketch_capacity(spark, folder_with):
    offsets = [0, 0, 300, 1000, 2000, 4000]
    content = [
        make_posting(n, entry=k, amount=offset + k)
        for n, offset in enumerate(offsets)
        for k in range(5000)
    ]
    assert_similar_sources_found(spark, folder_with(ledger_content=content))
