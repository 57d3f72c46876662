"""Tests for cross-source matching against brute-force results. Payees are synthetic and deliberately misspelled."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product
from random import Random
from string import ascii_lowercase

import pytest

from tallyhouse.operators.consolidation import assignment, queries
from tallyhouse.operators.controls.queries import near_duplicate_payments
from tests.support.builders import make_posting, read_table, source
from tests.support.compare import (
    assert_has_records,
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.graphs import reference_components


def greedy_assignment(folder: str) -> list[dict]:
    labels = {
        row["source_id"]: row["ledger_label"]
        for row in read_table(folder, "ledger_sources")
    }
    postings = [
        row | {"ledger_label": labels[row["source_id"]]}
        for row in read_table(folder, "ledger_content")
        if row["version_to"] is None
        and row["source_id"] in labels
        and ":Transfer:" in (row["ledger_account"] or "")
    ]
    key_columns = ["ledger_label", "ledger_line", "ledger_entry", "version_from"]
    postings.sort(key=lambda row: [row[name] for name in [*key_columns, "source_id"]])
    legs = [
        (n, row)
        for n, row in enumerate(postings)
        if row["ledger_amount"] and row["ledger_date"]
    ]
    candidates = [
        (
            abs((debit["ledger_date"] - credit["ledger_date"]).days),
            debit_idx,
            credit_idx,
        )
        for (debit_idx, debit), (credit_idx, credit) in product(legs, legs)
        if debit["ledger_amount"] == -credit["ledger_amount"] > 0
        and debit["ledger_commodity"] == credit["ledger_commodity"] is not None
        and debit["source_id"] != credit["source_id"]
    ]
    for days_apart, debit_idx, credit_idx in sorted(candidates):
        if (
            days_apart <= 3
            and "partner_label" not in postings[debit_idx] | postings[credit_idx]
        ):
            for idx, partner_idx in ((debit_idx, credit_idx), (credit_idx, debit_idx)):
                postings[idx] |= {
                    f"partner_{name.removeprefix('ledger_')}": postings[partner_idx][
                        name
                    ]
                    for name in key_columns
                }
    return postings


def test_transfer_assignment_matches_greedy_reference(spark, data):
    assert_has_records(
        queries.transfer_assignment(spark, data), greedy_assignment(data)
    )


@pytest.mark.parametrize(
    "sources, days, front_lots", [(2, 1, 499), (3, 25, 1000), (3, 12, 20), (200, 2, 40)]
)
def test_transfer_matching_with_identical_amounts(
    spark, folder_with, monkeypatch, sources, days, front_lots
):
    monkeypatch.setattr(assignment, "FRONT_LOTS", front_lots)
    rng = Random(sources)
    debit_probabilities = [rng.random() for _ in range(days)]
    content = []
    for entry in range(500):
        day = rng.randrange(days)
        fields = {
            "date": date(2024, 1, 1) + timedelta(day),
            "amount": 5 if rng.random() < debit_probabilities[day] else -5,
        }
        content.append(
            make_posting(
                rng.randrange(sources),
                entry=entry,
                account="Assets:Transfer:x",
                **fields,
            )
        )
    folder = folder_with(
        ledger_sources=[source(n) for n in range(sources)], ledger_content=content
    )
    assert_has_records(
        queries.transfer_assignment(spark, folder), greedy_assignment(folder)
    )
    assert_matches_definition(
        queries.transfer_matches(spark, folder), "transfer_matches", folder
    )


def _within_one_edit(a: str, b: str) -> bool:
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[prefix_len + 1 :] == b[prefix_len + 1 :]
        or a[prefix_len:] == b[prefix_len + 1 :]
        or a[prefix_len + 1 :] == b[prefix_len:]
    )


def test_payee_clusters_match_brute_force_reference(spark, data):
    payees = [
        row["ledger_payee"]
        for row in read_table(data, "ledger_content")
        if row["version_to"] is None
    ]
    counts = Counter(payee for payee in payees if payee and payee.strip(" "))
    normalized_names = {
        payee: re.sub(" +", " ", payee.encode().lower().decode()).strip(" ")
        for payee in counts
    }
    long_names = {name for name in normalized_names.values() if len(name) >= 12}
    cluster_by_name = reference_components(
        pair for pair in combinations(long_names, 2) if _within_one_edit(*pair)
    )
    clusters = defaultdict(list)
    for payee, name in normalized_names.items():
        clusters[cluster_by_name.get(name, name)].append(payee)
    expected = [
        (
            payee,
            counts[payee],
            len(members),
            min(members, key=lambda member: (-counts[member], member)),
        )
        for members in clusters.values()
        for payee in members
    ]
    assert_same_rows(collect_rows(queries.payee_clusters(spark, data)), expected)


def test_near_duplicates_among_many_short_payees(spark, folder_with):
    rng = Random(4)
    content = [
        make_posting(
            line=n,
            payee="".join(rng.choices("abé", k=rng.randrange(1, 9))),
            date=date(2024, 1, n % 9 + 1),
        )
        for n in range(320)
    ]
    folder = folder_with(ledger_content=content)
    assert_matches_definition(
        near_duplicate_payments(spark, folder), "near_duplicate_payments", folder
    )


@pytest.mark.parametrize(
    ("payees", "lengths"), [(33, [500]), (5_000, [500]), (600, range(8, 60))]
)
def test_near_duplicates_among_many_long_payees(spark, folder_with, payees, lengths):
    rng = Random(payees)
    names = [
        "".join(rng.choices(ascii_lowercase + "😀", k=rng.choice(lengths)))
        for _ in range(payees)
    ]
    for n in range(1, payees, 3):
        chars = list(names[n - 1])
        for position in rng.sample(range(len(chars)), 2):
            chars[position] = rng.choice(["", "#", chars[position] + "#"])
        names[n] = "".join(chars)
    pairs_df = near_duplicate_payments(
        spark,
        folder_with(
            ledger_content=[
                make_posting(line=n, payee=name) for n, name in enumerate(names)
            ]
        ),
    )
    assert sorted(pairs_df.select("a_line", "b_line").collect()) == [
        (n - 1, n) for n in range(1, payees, 3)
    ]


def test_overlap_when_all_sources_share_one_posting(
    spark, folder_with, split_hot_groups
):
    rng = Random(6)
    content = [
        make_posting(source_id, entry=amount, amount=amount)
        for source_id in range(300)
        for amount in {
            0,
            *(source_id * 2 + rng.randrange(9) for _ in range(rng.randrange(2, 9))),
        }
    ]
    posting_counts = Counter(row["source_id"] for row in content)
    folder = folder_with(
        ledger_content=[row for row in content if posting_counts[row["source_id"]] > 2]
    )
    assert_matches_definition(
        queries.overlap_clusters(spark, folder), "overlap_clusters", folder
    )
    assert_matches_definition(
        queries.source_overlap(spark, folder), "source_overlap", folder
    )
