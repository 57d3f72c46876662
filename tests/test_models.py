"""Tests that evaluate the models on held-out postings."""

from collections import Counter, defaultdict
from datetime import date
from itertools import product
from random import Random

import numpy as np
import pytest

from tallyhouse.operators.models import queries
from tallyhouse.schemas import POSTING_KEY
from tests.support.builders import make_posting, read_table, collect_records
from tests.support.compare import assert_same_rows, collect_rows


def live_expenses(folder: str) -> list[dict]:
    return [
        row | {"group": row["ledger_account"].split(":")[1]}
        for row in read_table(folder, "ledger_content")
        if row["version_to"] is None
        and (row["ledger_account"] or "").startswith("Expenses:")
    ]


def key_of(row: dict) -> tuple:
    return tuple(row[name] for name in POSTING_KEY)


def split_for_suggestions(folder: str) -> tuple[list[dict], dict[tuple, dict]]:
    dated_expenses = [row for row in live_expenses(folder) if row["ledger_date"]]
    held_out = {
        key_of(row): row
        for row in dated_expenses
        if row["ledger_date"].year >= 2024 or row["group"] == "Unsorted"
    }
    return [row for row in dated_expenses if key_of(row) not in held_out], held_out


def test_every_held_out_posting_gets_one_suggestion(spark, data):
    training, held_out = split_for_suggestions(data)
    rows = collect_records(queries.account_suggestion(spark, data))
    assert sorted(map(key_of, rows)) == sorted(held_out)
    assert {row["suggested_group"] for row in rows} <= {
        row["group"] for row in training
    }
    assert all(
        0 <= row["confidence"] <= 1
        and row["booked_group"] == held_out[key_of(row)]["group"]
        for row in rows
    )


def test_suggestions_outperform_per_payee_majority_baseline(spark, sample_data):
    training, held_out = split_for_suggestions(sample_data)
    counts_by_payee = defaultdict(Counter)
    overall_counts = Counter(row["group"] for row in training)
    for row in training:
        if row["ledger_payee"] is not None:
            counts_by_payee[row["ledger_payee"]][row["group"]] += 1

    def predict_most_frequent_group(row: dict) -> str:
        counts = counts_by_payee.get(row["ledger_payee"], overall_counts)
        return min(counts, key=lambda group: (-counts[group], group))

    correct_count = (
        queries.account_suggestion(spark, sample_data)
        .filter("suggested_group = booked_group")
        .count()
    )
    assert correct_count > sum(
        predict_most_frequent_group(row) == row["group"] for row in held_out.values()
    )


def test_suggestions_have_no_target_leakage_from_account(spark, folder_with):
    training = [
        make_posting(entry=n, date=date(2023, 1, 1), account="Expenses:Office")
        for n in range(2)
    ]
    held_out = [
        make_posting(
            entry=n, account="Expenses:Meals", payee=None if n % 2 else "Corner Shop"
        )
        for n in range(2, 20)
    ]
    suggestions_df = queries.account_suggestion(
        spark, folder_with(ledger_content=training + held_out)
    )
    assert [row.suggested_group for row in suggestions_df.collect()] == [
        "Office"
    ] * len(held_out)
    assert (
        queries.account_suggestion(
            spark, folder_with(ledger_content=held_out)
        ).collect()
        == []
    )


def test_exact_payee_match_outweighs_shared_tokens(spark, folder_with):
    training = [
        make_posting(
            entry=n, date=date(2023, 1, 1), payee="City Taxi", account="Expenses:Travel"
        )
        for n in range(20)
    ]
    training.append(
        make_posting(
            entry=20,
            date=date(2023, 1, 1),
            payee="City Water",
            account="Expenses:Utilities",
        )
    )
    held_out = [
        make_posting(
            n, line=2, payee="City Water", amount=n, account="Expenses:Utilities"
        )
        for n in range(5)
    ]
    suggestions_df = queries.account_suggestion(
        spark, folder_with(ledger_content=training + held_out)
    )
    assert [row.suggested_group for row in suggestions_df.collect()] == [
        "Utilities"
    ] * 5


@pytest.mark.parametrize("first_year", [2019, 2021])
def test_forecast_adapts_to_level_shift_in_last_training_year(
    spark, folder_with, first_year
):
    rng = Random(first_year)
    content = [
        make_posting(
            source_id,
            line=year,
            entry=month,
            date=date(year, month, 1),
            amount=f"{rent * rng.gauss(1, 0.01):.2f}",
        )
        for source_id, year, month in product(
            range(50), range(first_year, 2024), range(1, 13)
        )
        for rent in [1500 if year >= 2022 else 1000]
    ]
    rows = collect_rows(
        queries.expense_forecast(spark, folder_with(ledger_content=content))
    )
    actual, year_before, forecast = np.array([row[2:] for row in rows], dtype=float).T
    assert np.abs(forecast - actual).sum() <= 1.05 * np.abs(year_before - actual).sum()


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_data):
    monthly_spend = Counter()
    for row in live_expenses(sample_data):
        is_payment = (row["ledger_amount"] or 0) > 0 and not row["ledger_virtual"]
        if is_payment and row["ledger_commodity"] == "$" and row["ledger_date"]:
            monthly_spend[row["group"], row["ledger_date"].replace(day=1)] += row[
                "ledger_amount"
            ]
    active_month_counts = Counter(
        group for group, month in monthly_spend if month.year < 2023
    )
    expected = [
        (
            group,
            date(2023, month, 1),
            monthly_spend[group, date(2023, month, 1)],
            monthly_spend[group, date(2022, month, 1)],
        )
        for group, month_count in active_month_counts.items()
        for month in range(1, 13)
        if month_count >= 12
    ]
    rows = collect_rows(queries.expense_forecast(spark, sample_data))
    assert_same_rows([row[:4] for row in rows], expected)
    actual, year_before, forecast = np.array([row[2:] for row in rows], dtype=float).T
    assert (forecast >= 0).all()
    assert np.abs(forecast - actual).sum() < np.abs(year_before - actual).sum()


def test_forecast_learns_per_group_seasonality_and_ignores_future_data(
    spark, folder_with
):
    def make_monthly_expenses(
        group: str, years: range, amounts: list[int]
    ) -> list[dict]:
        account = f"Expenses:{group}"
        return [
            make_posting(
                len(group),
                line=year,
                entry=month,
                date=date(year, month, 1),
                account=account,
                amount=amount,
            )
            for year in years
            for month, amount in enumerate(amounts, 1)
        ]

    seasonal_amounts = [90] * 3 + [10] * 9
    past = make_monthly_expenses(
        "Rent", range(2019, 2023), [1000] * 12
    ) + make_monthly_expenses("Heating", range(2020, 2023), seasonal_amounts)
    past += make_monthly_expenses(
        "Ended", range(2019, 2020), [5] * 12
    ) + make_monthly_expenses("Recent", range(2022, 2023), [7] * 12)
    future = make_monthly_expenses("Rent", range(2023, 2025), [99_999] * 12)
    with_future, without_future = (
        collect_rows(
            queries.expense_forecast(spark, folder_with(ledger_content=rows)).drop(
                "actual", "year_before"
            )
        )
        for rows in (past + future, past)
    )
    assert_same_rows(with_future, without_future)
    assert (
        all(forecast >= 0 for *_, forecast in without_future)
        and len(without_future) == 48
    )
    assert [
        forecast for group, _, forecast in sorted(without_future) if group == "Heating"
    ] == pytest.approx(seasonal_amounts)


def check_segments(spark, folder: str) -> float:
    """Assert that the segments form a k-means solution and return the fraction of variance unexplained."""
    counts = defaultdict(Counter)
    for row in live_expenses(folder):
        counts[row["source_id"]][row["group"]] += 1
    rows = collect_rows(queries.source_segments(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (n, c.total()) for n, c in counts.items() if c.total() >= 10
    )

    groups = sorted(set().union(*counts.values()))
    profiles = np.array(
        [
            [counts[source_id][group] / posting_count for group in groups]
            for source_id, posting_count, *_ in rows
        ]
    )
    segments = np.array([row[2] for row in rows])
    distinct_profile_count = len(set(map(tuple, profiles)))
    assert set(segments) == set(range(min(6, distinct_profile_count)))
    assert (
        len({(*profile, segment) for profile, segment in zip(profiles, segments)})
        == distinct_profile_count
    )

    centroids = np.array(
        [
            profiles[segments == segment].mean(axis=0)
            for segment in sorted(set(segments))
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    return (assigned_distances**2).sum() / max(
        ((profiles - profiles.mean(axis=0)) ** 2).sum(), 1e-12
    )


def test_segments_meet_explained_variance_threshold(spark, data):
    assert check_segments(spark, data) <= 0.7


@pytest.mark.parametrize("profiles", [1, 3])
def test_one_segment_per_profile_when_fewer_profiles_than_k(
    spark, folder_with, profiles
):
    content = [
        make_posting(n, entry=e, account=f"Expenses:{n % profiles}")
        for n in range(12)
        for e in range(10 + n)
    ]
    check_segments(spark, folder_with(ledger_content=content))


def test_segments_are_found_when_sources_differ_only_in_rare_groups(spark, folder_with):
    common = [
        make_posting(n, line=1, entry=e, account=f"Expenses:common {e}")
        for n in range(14)
        for e in range(70)
    ]
    rare = [
        make_posting(n, line=2, entry=e, account=f"Expenses:rare {n % 7}")
        for n in range(14)
        for e in range(30)
    ]
    assert check_segments(spark, folder_with(ledger_content=common + rare)) <= 0.7


def test_segments_are_robust_to_noise_in_most_common_groups(spark, folder_with):
    groups = {
        n: [*range(64), *[n % 6] * 2, *[f"rare {n // 6}"] * 60] for n in range(36)
    }
    content = [
        make_posting(n, entry=e, account=f"Expenses:{group}")
        for n in groups
        for e, group in enumerate(groups[n])
    ]
    assert check_segments(spark, folder_with(ledger_content=content)) <= 0.7


def test_alignment_recovers_masked_account_names(spark, sample_data, folder_with):
    content = read_table(sample_data, "ledger_content")
    aliases = {}
    for row in content:
        if row["source_id"] % 4 == 0 and (row["ledger_account"] or "").startswith(
            "Expenses:"
        ):
            row["ledger_account"] = aliases.setdefault(
                row["ledger_account"], f"Konto {len(aliases)}"
            )
            row["ledger_account"] += f"-{row['source_id']}"
    name_by_alias = {alias: name for name, alias in aliases.items()}

    rows = collect_records(
        queries.chart_alignment(spark, folder_with(ledger_content=content))
    )
    live_postings = [
        row
        for row in content
        if row["version_to"] is None and row["ledger_account"] is not None
    ]
    accounts = {(row["source_id"], row["ledger_account"]) for row in live_postings}
    assert sorted((row["source_id"], row["ledger_account"]) for row in rows) == sorted(
        accounts
    )
    match_counts = Counter()
    for row in rows:
        if name := name_by_alias.get(row["ledger_account"].split("-")[0]):
            match_counts[
                (row["standard_account"] or "").split(":")[:2] == name.split(":")[:2]
            ] += row["postings"]
    assert match_counts[True] >= 0.75 * match_counts.total()


def test_alignment_reports_basis_for_each_mapping(spark, folder_with):
    standard_accounts = {"Expenses:Office:Rent": "Landlord", "Expenses:Meals": "Bistro"}
    custom_accounts = {"expenses: meals": "Diner", "Expenses:Meals:Tea": "Diner"}
    custom_accounts |= {"Miete": "landlord", "Costs:Office": "", "Misc": "Who"}
    content = [
        make_posting(source_id, entry=entry, account=account, payee=payee)
        for source_id, accounts in enumerate(
            [standard_accounts, standard_accounts, custom_accounts]
        )
        for entry, (account, payee) in enumerate(accounts.items())
    ]
    rows = (
        queries.chart_alignment(spark, folder_with(ledger_content=content))
        .filter("source_id = 2")
        .collect()
    )
    assert {row.ledger_account: (row.standard_account, row.basis) for row in rows} == {
        "expenses: meals": ("Expenses:Meals", "name"),
        "Expenses:Meals:Tea": ("Expenses:Meals", "parent"),
        "Miete": ("Expenses:Office:Rent", "learned"),
        "Costs:Office": ("Expenses:Office", "learned"),
        "Misc": (None, "none"),
    }
