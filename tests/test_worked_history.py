"""Test the history reports against a small synthetic ledger with hand-calculated expected results.

Version 1 adds a rent posting and a gift posting. Version 3 moves the rent to another line and deletes the gift.
Version 4 corrects the rent amount and restores the gift.
"""

from datetime import UTC, date, datetime

import pytest

from tallyhouse.functions.times import utc_midnight
from tallyhouse.operators.history import queries
from tests.support.builders import (
    make_posting,
    make_request,
    source,
    make_version,
    write_tables,
)
from tests.support.compare import assert_same_rows, collect_rows

RENT = {"account": "Rent", "amount": 30, "date": date(2023, 12, 1)}
GIFT = {"account": "Gifts", "amount": -100, "date": date(2024, 1, 20)}
CREATED_ON_BY_VERSION = {
    1: utc_midnight(2024, 1, 10),
    3: utc_midnight(2024, 2, 10),
    4: utc_midnight(2024, 5, 1),
}

EXPECTED_RESULTS = {
    "version_history": (
        "ledger_version version_no previous_version rows_opened rows_closed rows_valid",
        [(1, 1, None, 2, 0, 2), (3, 2, 1, 1, 2, 1), (4, 3, 3, 2, 1, 2)],
    ),
    # January had not ended at version 1, so deleting the gift is not a restatement. Restoring it is.
    "restated_months": (
        "ledger_version ledger_month restated_by",
        [(4, date(2023, 12, 1), 5), (4, date(2024, 1, 1), -100)],
    ),
    "year_end_then_and_now": (
        "balance_year ledger_account known_version balance_then balance_now",
        [(2023, "Rent", 3, 30, 35)],
    ),
    "version_change_feed": (
        "ledger_version change_type old_line new_line",
        [
            (1, "new", None, 1),
            (1, "new", None, 5),
            (3, "moved", 1, 2),
            (3, "removed", 5, None),
        ]
        + [(4, "removed", 2, None), (4, "new", None, 2), (4, "new", None, 6)],
    ),
    "posting_edits": (
        "ledger_version ledger_line field_name old_value new_value",
        [(4, 2, "ledger_amount", "30.00", "35.00")],
    ),
    "content_lifetimes": (
        "ledger_amount spell_no spell_from spell_to stored_rows",
        [
            (30, 1, 1, 4, 2),
            (35, 1, 4, None, 1),
            (-100, 1, 1, 3, 1),
            (-100, 2, 4, None, 1),
        ],
    ),
    "posting_lineage": (
        "ledger_line origin_version origin_line origin_amount moves edits",
        [(2, 1, 1, 30, 1, 1), (6, 4, 6, -100, 0, 0)],
    ),
    "posting_provenance": (
        "ledger_line created_on loaded_at hostname username",
        [
            (
                line,
                CREATED_ON_BY_VERSION[4],
                datetime(2024, 5, 1, 0, 30, tzinfo=UTC),
                None,
                "keeper",
            )
            for line in (2, 6)
        ],
    ),
    # The lags are -10, 40 and 152 days.
    "booking_lag": (
        "contents median_days p90_days max_days post_dated",
        [(3, 40, 152, 152, 1)],
    ),
    "source_freshness": (
        "source_id versions latest_version days_idle longest_gap_days waiting_loads",
        [(1, 3, 4, 153, 81, 1), (2, 0, None, None, None, 0)],
    ),
}


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    metadata = {"user": "keeper", "load date": "2024-04-30 19:30:00 -0500"}
    return write_tables(
        tmp_path_factory.mktemp("story"),
        ledger_sources=[source(1), source(2)],
        ledger_versions=[
            make_version(version, 1, created_on)
            for version, created_on in CREATED_ON_BY_VERSION.items()
        ],
        ledger_metadata=[
            {"ledger_version": 4, "metadata_label": k, "metadata_value": v}
            for k, v in metadata.items()
        ],
        ledger_content=[
            make_posting(1, 1, 3, line=1, **RENT),
            make_posting(1, 1, 3, line=5, **GIFT),
            make_posting(1, 3, 4, line=2, **RENT),
            make_posting(1, 4, line=2, **RENT | {"amount": 35, "cost": 30}),
            make_posting(1, 4, line=6, **GIFT),
        ],
        load_requests=[
            make_request(1, "club-1"),
            make_request(1, "club-1"),
            make_request(2, "Club-2"),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_history_query_returns_expected_rows(spark, story, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        collect_rows(getattr(queries, name)(spark, story).select(*columns.split())),
        expected,
    )
