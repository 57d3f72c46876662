"""Pure-Python reference model that applies loads sequentially, used to verify the single-pass loader."""

from collections import defaultdict, deque
from collections.abc import Callable
from functools import partial
from operator import itemgetter

from tallyhouse.schemas import CONTENT_COLUMNS, JOURNAL_ORDER, POSTING_COLUMNS
from tests.support import parsers
from tests.support.builders import read_table
from tests.support.full_language import JournalError, Journal


def _remove_matched_pairs(
    incoming: list[dict], live: list[dict], key: Callable
) -> tuple[list[dict], list[dict]]:
    """Match rows by key and occurrence number, and return each side's unmatched rows. Both inputs must be ordered."""
    live_by_key = defaultdict(deque)
    for row in live:
        live_by_key[key(row)].append(row)
    unmatched = [
        row
        for row in incoming
        if not (live_by_key[key(row)] and live_by_key[key(row)].popleft())
    ]
    return unmatched, [row for rows in live_by_key.values() for row in rows]


def _journal_postings(text: str) -> list[dict]:
    postings, errors = parsers.parse_journal(text)
    if errors:
        raise ValueError(errors)
    return postings


def _full_journal_postings(
    text: str, path: str, included: dict[str, str]
) -> list[dict]:
    journal = Journal(included)
    try:
        journal.read(text, path)
    except JournalError as error:
        raise ValueError(journal.place) from error
    return [dict(zip(POSTING_COLUMNS, row[1:])) for row in journal.rows]


class LoadModel:
    """Computes the expected ``history``, ``log`` and ``stats`` for the load requests of one input kind in ``folder``.

    If ``input_kind`` is None, all requests and full journals are applied, and journals use the full-language parser.
    """

    def __init__(self, folder: str, input_kind: str | None = None) -> None:
        labels = {
            row["source_id"]: row["ledger_label"]
            for row in read_table(folder, "ledger_sources")
        }
        self._books = defaultdict(list)
        for row in read_table(folder, "ledger_content"):
            if row["source_id"] in labels:
                self._books[labels[row["source_id"]]].append(row)
        self._version = max(
            (row["ledger_version"] for row in read_table(folder, "ledger_versions")),
            default=0,
        )
        self.log, self.stats = [], []

        readers = {
            kind: self._inputs(folder, kind) for kind in ("journal", "csv", "staged")
        }
        pending_requests, included = read_table(folder, "load_requests"), defaultdict(
            dict
        )
        if input_kind is None:
            pending_requests += [
                row | {"input_kind": "journal"}
                for row in read_table(folder, "full_journals")
            ]
            for row in read_table(folder, "included_files"):
                included[row["load_id"]][row["file_path"]] = row["journal_text"]
        for load_id, request in sorted(
            {row["load_id"]: row for row in pending_requests}.items()
        ):
            inputs, parse = readers.get(request["input_kind"], ({}, None))
            if (input_kind, request["input_kind"]) == (None, "journal"):
                parse = partial(
                    _full_journal_postings,
                    path=request["filename"],
                    included=included[load_id],
                )
            if input_kind in (None, request["input_kind"]):
                log_entry = request | self._load(
                    request, request.get("journal_text", inputs.get(load_id)), parse
                )
                live = [
                    row
                    for row in self._books[request["ledger_label"]]
                    if row["version_to"] is None
                ]
                self.log.append(log_entry | {"live_rows": len(live)})
        self.history = [
            row | {"ledger_label": label}
            for label, rows in self._books.items()
            for row in rows
        ]

    @staticmethod
    def _inputs(folder: str, input_kind: str) -> tuple[dict, Callable]:
        if input_kind == "journal":
            texts = {
                row["load_id"]: row["journal_text"]
                for row in read_table(folder, "journal_files")
            }
            return texts, _journal_postings
        if input_kind == "csv":
            texts = {
                row["load_id"]: row["csv_text"]
                for row in read_table(folder, "export_files")
            }
            return texts, lambda text: parsers.cast_register_rows(
                parsers.register_rows(text)
            )
        staged = defaultdict(dict)
        for row in read_table(folder, "register_rows"):
            staged[row["load_id"]][row["row_pos"]] = row
        return staged, lambda rows: parsers.cast_register_rows(
            [rows[row_pos] for row_pos in sorted(rows)]
        )

    def _load(
        self, request: dict, raw_input: str | dict | None, parse: Callable
    ) -> dict:
        if raw_input is None:
            return {"outcome": "missing"}
        try:
            snapshot = parse(raw_input)
        except ValueError as error:
            return {"outcome": "invalid", "fault": error.args}
        if not snapshot:
            return {"outcome": "empty"}

        history = self._books[request["ledger_label"]]
        live = sorted(
            (row for row in history if row["version_to"] is None),
            key=itemgetter(*JOURNAL_ORDER),
        )
        opened, closed = _remove_matched_pairs(
            snapshot, live, itemgetter("ledger_line", *CONTENT_COLUMNS)
        )
        new, removed = _remove_matched_pairs(
            opened, closed, itemgetter(*CONTENT_COLUMNS)
        )
        log_entry = {
            "outcome": "unchanged",
            "unmodified_rows": len(snapshot) - len(opened),
            "moved_rows": len(opened) - len(new),
            "new_rows": len(new),
            "removed_rows": len(removed),
        }
        if opened or closed:
            self._version += 1
            for row in closed:
                row["version_to"] = self._version
            history += [
                row | {"version_from": self._version, "version_to": None}
                for row in opened
            ]
            log_entry |= {"outcome": "versioned", "ledger_version": self._version}
            log_entry |= {"rows_opened": len(opened), "rows_closed": len(closed)}
            self._note_statistics(request | log_entry, raw_input, snapshot, history)
        return log_entry

    def _note_statistics(
        self,
        load: dict,
        raw_input: str | dict,
        snapshot: list[dict],
        history: list[dict],
    ) -> None:
        amounts = [row["ledger_amount"] for row in snapshot if row["ledger_amount"]]
        metrics = {
            "batch lines": len(snapshot),
            "batch unmodified entries": load["unmodified_rows"],
            "batch shifted entries": load["moved_rows"],
            "batch new entries": load["new_rows"],
            "batch deleted entries": load["removed_rows"],
            "batch unique accounts": len(
                {row["ledger_account"] for row in snapshot} - {None}
            ),
            "batch sum of debits": sum(amount for amount in amounts if amount > 0)
            or None,
            "batch sum of credits": sum(amount for amount in amounts if amount < 0)
            or None,
            "ledger live lines for source": sum(
                row["version_to"] is None for row in history
            ),
            "ledger newly obsolete lines for source": load["rows_closed"],
        }
        if isinstance(raw_input, str):
            metrics |= {
                "ledger file lines": raw_input.count("\n"),
                "ledger file bytes": len(raw_input.encode()),
            }
        self.stats += [
            load | {"stats_label": label, "stats_value": value}
            for label, value in metrics.items()
        ]
