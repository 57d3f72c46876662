"""Generate small random tables full of edge cases that still satisfy their key constraints.

All values are synthetic, and many are deliberately malformed. They are drawn from small pools so that
ties, duplicates and near-duplicates are common. A third of the postings share the same content to create skew.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.plans.skew import HOT_GROUP_ROWS
from tallyhouse.schemas import POSTING_KEY, REGISTER_FIELDS
from tests.support.builders import (
    make_posting,
    make_request,
    source,
    make_staged_rows,
    make_version,
)

# Disable automatic broadcast joins and treat every key that dominates its table as a hot key.
LARGE_SCALE_CONF = {HOT_GROUP_ROWS: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}

# The last two labels sort differently by code point than by UTF-16 code unit. Sources 2 and 9 share a label.
LABELS = [
    "head office",
    "club",
    "Club",
    "club ",
    "o'neil's",
    "société",
    "lab:7",
    "guild",
    "club",
    "～",
    "\U0001f4d2",
]
UNLISTED_SOURCE = len(LABELS) + 1

_PAYEES = [
    None,
    "",
    "  ",
    "Corner Shop",
    "corner  shop ",
    "Cörner Shop",
    "Corner Shp",
    "Northern Railways",
    "northern railway",
    "Northern Rallways",
    "Northern Rallwayz",
    "Northern \U0001f686ailways",
    'The "Best" Café',
    "Café du Nord",
]
_ACCOUNTS = [
    None,
    "",
    "Expenses",
    "Expenses:",
    "expenses:office",
    "Expenses:Office",
    "Expenses:Office:Rent",
    "Expenses:Meals",
    "Expenses:Unsorted",
    "Income",
    "Income:Gifts",
    "Assets:Bank",
    "Assets:Bank:Main",
    "Assets:Banking",
    "Assets::Cash",
    "Assets:Receivable",
    "Assets:Receivable",
    "Assets:Receivable",
    "Assets:Holdings",
]
_AMOUNTS = [
    None,
    "0.00",
    "0.01",
    "-0.50",
    "10.00",
    "-10.00",
    "12.50",
    "-7.25",
    "2500.00",
    "-2500.00",
    "999999999999.99",
]
_DAYS = [
    (2019, 12, 31),
    (2020, 2, 29),
    (2022, 12, 26),
    (2023, 6, 30),
    (2024, 6, 29),
    (2024, 9, 30),
]
_CUT_OFF_DAYS = [(2020, 4, 1), (2023, 4, 1), (2023, 7, 1), (2024, 1, 1), (2024, 7, 1)]
_NOTES = [
    None,
    "",
    "",
    "",
    " padded ",
    'said "no", twice',
    "back\\slash\\",
    "two\r\nlines\rand\nmore",
]
_LOAD_DATES = [
    None,
    "2020-11-01 14:58:23 -0500",
    "2024-02-29 23:59:59 +1345",
    "2023-02-29 10:00:00 +0000",
    "2020-11-01 24:00:00 +0000",
    "2020-11-01 14:58:23 +2500",
    "2020-11-01 14:58:23 +0560",
    "2020-11-01 14:58:23",
    " 2020-11-01 14:58:23 -0500",
]
_STATISTICS = [
    "batch lines",
    "batch unique accounts",
    "batch sum of debits",
    "batch sum of credits",
]
_VALID_RAW_VALUES = {
    "tx_line": [" 7 ", "007", "999999999999999999"],
    "tx_date": ["2024/02/29", " 2024-01-05 "],
    "tx_amount": ["$-12.345", "$$+0.005$", "$ 3 ", "-0.004", "999999999999.994"],
    "tx_cleared": ["YES", " t ", "Off", "0"],
}
_INVALID_RAW_VALUES = {
    "tx_line": [None, "", "-1", "1.0", "1234567890123456789", "٣", "5\n"],
    "tx_date": [
        "",
        "2023/02/30",
        "2024/01-05",
        "2024-1-5",
        "0000-01-01",
        "2024-01-05 10:00",
    ],
    "tx_amount": [
        "",
        "$",
        "-$5",
        " $5",
        "1,000.00",
        "10 EUR",
        "5.",
        ".5",
        "1e3",
        "999999999999.995",
        "\t5",
    ],
    "tx_virtual": ["", "maybe", "tru", "2"],
    "tx_cost": ["NaN"],
}
_HEADERS = [
    "2024/01/05 * (101) Corner Shop  ; gift",
    "2024-02-10",
    "2024/02/10 !\tHostco ",
    "2024/03/01 *Star",
    "2024/03/01 (7)x",
    "2024/03/02 * ( 8 )",
    "2024/03/03 ()  Two  Spaces;note; more",
    "2024/03/04 (open Payee",
]
_VALID_BODIES = [
    ["    Assets:Bank  $100.00", "\tIncome:Gifts"],
    [
        " Expenses:Office Supplies \t 1.005 EUR  ; own note ",
        "    ; a comment",
        "; another",
        "  Assets:Cash  -1.01 EUR",
    ],
    ["  (Budget:Meals)  5 GBP", "  [ Funds:A ]  $-0.005", "  [Funds:B]  ;"],
    ["  A  $1", "  B  $-1", "  C  2 eur", "  D  -2.00 eur", "  (Odd  $0"],
    ["  A  $5", "  A  $5", "  B"],
    [],
]
_INVALID_BODIES = [
    ["  A  $1", "  B  $-0.99"],
    ["  A  1 EUR", "  B  -1 eur"],
    ["  A", "  B", "  C  $1"],
    ["  A  $1", "  (B)"],
    ["  A  $1", "  B  1 EUR", "  C"],
    ["  (A)  $1", "  B"],
    ["  A  $1,000.00", "  B  $5"],
    ["  A  -$1", "  B"],
    ["  A  2 FUNDQ @ $41", "  B"],
    ["  A  $123456789012", "  B"],
    ["  A  $1", " \t", "  B"],
    ["  A  5", "  B"],
    ["  A  $1", "include other.journal", "  B"],
    ["2023/02/30 Never", "  A  $1"],
    ["2024/01/05x"],
    ["  A  5  EUR"],
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = Random(seed)
    source_ids = [1] * 8 + [None, *range(2, UNLISTED_SOURCE + 1)]
    versions = [
        make_version(10 * n, rng.choice(source_ids), _random_timestamp(rng))
        for n in range(1, 61)
    ]
    content = _random_content(rng, versions)
    return {
        "ledger_sources": [source(n, label) for n, label in enumerate(LABELS, 1)],
        "ledger_versions": versions,
        "ledger_content": content,
        **_random_version_records(rng, versions),
        "org_units": _random_org_units(rng),
        **_random_loads(rng, content),
    }


def _random_timestamp(rng: Random) -> datetime:
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
    ]
    midnight = datetime(*rng.choice(_CUT_OFF_DAYS), tzinfo=UTC)
    return midnight + rng.choice(
        [*offsets, timedelta(days=rng.randrange(-99, 99), hours=13)]
    )


def _random_posting(rng: Random, **overrides) -> dict:
    posting_date = date(*rng.choice(_DAYS)) + timedelta(
        days=rng.choice([0, 0, 1, 2, 3, 6, 31, 62])
    )
    amount = rng.choice(_AMOUNTS)
    random_fields = {
        "line": rng.randrange(1, 25),
        "entry": rng.randrange(1, 60),
        "date": rng.choice([posting_date] * 15 + [None]),
        "payee": rng.choice(_PAYEES),
        "account": rng.choice(_ACCOUNTS),
        "commodity": rng.choice(["$", "$", "$", "$", "EUR", "", None]),
        "amount": amount,
        "cost": rng.choice([amount, amount, rng.choice(_AMOUNTS)]),
        "cleared": rng.choice([True, False, None]),
        "virtual": rng.choice([False, False, False, True, None]),
        "note": rng.choice(_NOTES),
        "code": rng.choice([None, "", "", "101"]),
    }
    return make_posting(**random_fields | overrides)


def _random_content(rng: Random, versions: list[dict]) -> list[dict]:
    def sample_version(source_id: int) -> int:
        source_versions = [
            row["ledger_version"] for row in versions if row["source_id"] == source_id
        ]
        return rng.choice(source_versions * 5 + [rng.randrange(5, 600, 5)])

    def sample_posting(source_id: int | None = None, **overrides) -> dict:
        source_id = source_id or rng.randrange(1, UNLISTED_SOURCE + 1)
        version_to = rng.choice([None, None, None, sample_version(source_id)])
        foreign_keys = {
            "source_id": source_id,
            "version_from": sample_version(source_id),
            "version_to": version_to,
        }
        return _random_posting(rng, **foreign_keys, **overrides)

    rows = [sample_posting() for _ in range(450)]
    for _ in range(200):
        account = f"{rng.choice(['Assets', 'Liabilities', 'Other'])}:Transfer:{rng.choice([*LABELS, 'bank'])}"
        rows.append(
            sample_posting(
                account=account, amount=rng.choice(["10.00", "-10.00"] * 6 + _AMOUNTS)
            )
        )
    rows += [
        sample_posting(1, account="Assets:Receivable", payee=None, commodity="$")
        for _ in range(60)
    ]
    rows += [
        sample_posting(
            1, account="Expenses:Meals", commodity="$", amount=rng.randrange(1, 5) ** 5
        )
        for _ in range(60)
    ]

    for current in rng.sample(rows, 60):
        for _ in range(rng.randrange(1, 7)):
            current["version_to"] = current["version_from"] + 10
            change = rng.choice(
                [
                    {"ledger_line": current["ledger_line"] + 1},
                    {"ledger_note": rng.choice(_NOTES)},
                ]
            )
            rows.append(
                current := current
                | change
                | {"version_from": current["version_to"], "version_to": None}
            )
    rows_to_duplicate = [
        row for row in rows if row["source_id"] == 3 and row["ledger_line"] < 6
    ]
    rows += [
        row | {"ledger_line": row["ledger_line"] + 100} for row in rows_to_duplicate
    ]
    for from_id, to_id, fraction in [
        (3, 20, 1.0),
        (3, 21, 0.7),
        (4, 21, 0.6),
        (5, 6, 0.3),
        (7, 8, 0.6),
        (7, 22, 0.1),
    ]:
        rows += [
            row | {"source_id": to_id}
            for row in rows
            if row["source_id"] == from_id and rng.random() < fraction
        ]

    for entry in range(100, 100 + len(rows) // 2):
        key_row = sample_posting(rng.choice([1] * 30 + [None]))
        version_range = rng.choice(
            [(20, None), (20, None), (key_row["version_from"], key_row["version_to"])]
        )
        rows.append(
            make_posting(
                key_row["source_id"],
                *version_range,
                line=rng.choice([7] * 60 + [8, 9]),
                entry=entry,
            )
        )
    return list(
        {tuple(row[name] for name in POSTING_KEY): row for row in rows}.values()
    )


def _random_version_records(rng: Random, versions: list[dict]) -> dict[str, list[dict]]:
    def sample_foreign_keys(row: dict) -> dict:
        source_id = rng.choice([row["source_id"]] * 8 + [None, 3, 99])
        return {"source_id": source_id, "ledger_version": row["ledger_version"]}

    metadata, stats = [], []
    for row in [*versions, make_version(15), make_version(25)]:
        metadata_values = {
            "hostname": rng.choice(
                [
                    "shell.umbrella.example",
                    "Shell.umbrella.example",
                    "desk.example",
                    None,
                ]
            ),
            "user": rng.choice(["keeper", None]),
            "User": "someone else",
            "load date": rng.choice(_LOAD_DATES),
            "filename": " books.journal",
            "label": "club",
        }
        for label in rng.sample(sorted(metadata_values), 5):
            metadata.append(
                sample_foreign_keys(row)
                | {"metadata_label": label, "metadata_value": metadata_values[label]}
            )
        for label in rng.sample(_STATISTICS, 3):
            value = rng.choice(
                [None, Decimal("0.50"), Decimal("-0.51"), Decimal(rng.randrange(15))]
            )
            stats.append(
                sample_foreign_keys(row) | {"stats_label": label, "stats_value": value}
            )
    return {"ledger_metadata": metadata, "ledger_stats": stats}


def _random_org_units(rng: Random) -> list[dict]:
    hierarchy = [
        "head office",
        "club",
        *(f"level {n}" for n in range(9)),
        "Club",
        "o'neil's",
    ]
    parents = dict(zip(hierarchy, [None, *hierarchy]))
    parents |= {"club ": "head office", "société": "unlisted", "lab:7": "lab:7"}
    parents |= {"guild": "ring", "ring": "～", "～": "guild", "\U0001f4d2": "ring"}
    return [
        {
            "ledger_label": label,
            "parent_label": parent,
            "year_end_month": rng.choice([None, 0, 1, 2, 6, 12, 13]),
        }
        for label, parent in parents.items()
    ]


def mutate_postings(rng: Random, postings: list[dict]) -> list[dict]:
    """Return a new snapshot with postings randomly dropped, duplicated, moved, added and reordered."""
    resampled = [
        row for row in postings for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
    ]
    moved = [
        row | {"ledger_line": row["ledger_line"] + rng.choice([0] * 9 + [1])}
        for row in resampled
    ]
    result = (
        moved
        + [_random_posting(rng) for _ in range(2)]
        + [make_posting(line=7)] * rng.randrange(3)
    )
    return rng.sample(result, len(result))


def _random_loads(rng: Random, content: list[dict]) -> dict[str, list[dict]]:
    tables = {
        "load_requests": [],
        "register_rows": [],
        "export_files": [],
        "journal_files": [],
    }
    snapshots = {"newcomer": [[]], "Newcomer": [[]]}
    for label in LABELS:
        source_ids = [
            n for n, source_label in enumerate(LABELS, 1) if source_label == label
        ]
        snapshots[label] = [
            [
                row
                for row in content
                if row["source_id"] in source_ids and row["version_to"] is None
            ]
        ]

    for load_id in range(100, 400, 3):
        label = rng.choice([*LABELS[1:6], "newcomer", "Newcomer", "newcomer"])
        input_kind = rng.choice(["staged", "staged", "csv", "journal"])
        if load_id % 100 == 0:
            label, input_kind = LABELS[0], "staged"
        user = rng.choice(["keeper", "keeper", "Keeper", None])
        request = make_request(
            load_id,
            label,
            input_kind,
            requested_at=_random_timestamp(rng),
            username=user,
        )
        tables["load_requests"] += [request] * rng.choice([1, 1, 2])

        history = snapshots[label]
        history.append(
            rng.choice(
                [mutate_postings(rng, history[-1])] * 4
                + [history[-1], rng.choice(history)]
            )
        )
        rows = make_staged_rows(load_id, history[-1])
        if 0 < len(rows) < 200 and (
            raw_values := rng.choice(
                [None, None, _VALID_RAW_VALUES, _INVALID_RAW_VALUES]
            )
        ):
            for _ in range(4):
                field = rng.choice(sorted(raw_values))
                rng.choice(rows)[field] = rng.choice(raw_values[field])

        if load_id % 13 == 0:
            continue
        if input_kind == "staged":
            tables["register_rows"] += rows + rows[:2]
        elif input_kind == "csv":
            tables["export_files"].append(
                {"load_id": load_id, "csv_text": _random_csv_text(rng, rows)}
            )
        else:
            tables["journal_files"].append(
                {"load_id": load_id, "journal_text": journal_text(rng)}
            )
    tables["register_rows"] += make_staged_rows(1, [make_posting()])
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_file_text(rng: Random, lines: list[str]) -> str:
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        line_ending.join(lines) + rng.choice([line_ending] * 5 + [""] * 4 + ["\r"])
        if lines
        else ""
    )


def _random_csv_text(rng: Random, rows: list[dict]) -> str:
    def quote_field(value: str | None) -> str:
        return (
            ""
            if value is None
            else '"' + value.replace('"', '""').replace("\n", "\0") + '"'
        )

    lines = [
        ",".join(quote_field(row[field]) for field in REGISTER_FIELDS) for row in rows
    ]
    if lines and rng.random() < 0.3:
        line = lines[0]
        lines.insert(
            0,
            rng.choice(
                [
                    "",
                    line[:-3],
                    f"{line},",
                    f" {line}",
                    f"\ufeff{line}",
                    'a"b' + "," * 10,
                ]
            ),
        )
    return _random_file_text(rng, rng.choice([lines] * 12 + [[]]))


def journal_text(rng: Random, error_rate: float = 0.08) -> str:
    """Generate a short journal in which each transaction is invalid with probability ``error_rate``."""
    lines = []
    for _ in range(rng.randrange(7)):
        body = rng.choice(
            _INVALID_BODIES if rng.random() < error_rate else _VALID_BODIES
        )
        lines += [
            rng.choice(_HEADERS),
            *body,
            *rng.choice([[""], [""], [], ["\t", " ; aside"]]),
        ]
    return _random_file_text(rng, lines)
