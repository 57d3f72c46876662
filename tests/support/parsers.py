"""Pure-Python, line-by-line reference parsers used to verify the Spark readers."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.schemas import POSTING_COLUMNS, REGISTER_FIELDS

_BLANKS = " \t"


def file_lines(text: str) -> list[str]:
    """Split text into lines, removing LF and CRLF line endings."""
    *terminated_lines, remainder = text.split("\n")
    return [line.removesuffix("\r") for line in terminated_lines] + (
        [remainder] if remainder else []
    )


def _round_to_cents(number: str) -> Decimal:
    return Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _require_match(pattern: str, text: str) -> re.Match:
    if match := re.fullmatch(pattern, text, re.ASCII | re.DOTALL):
        return match
    raise ValueError(text)


def _date(text: str) -> date:
    year, _, month, day = _require_match(
        r" *(\d{4})([/-])(\d\d)\2(\d\d) *", text
    ).groups()
    return date(int(year), int(month), int(day))


def _parse_money(text: str) -> Decimal:
    value = _round_to_cents(
        _require_match(r" *([+-]?\d+(\.\d+)?) *", text.strip("$"))[1]
    )
    if abs(value) >= 10**12:
        raise ValueError(text)
    return value


def _parse_boolean(text: str) -> bool:
    return bool(
        _require_match(r" *(?:(true|t|yes|y|on|1)|false|f|no|n|off|0) *", text.lower())[
            1
        ]
    )


def cast_register_rows(rows: list[dict]) -> list[dict]:
    """Cast one load's register rows to typed postings. Raise ValueError for an invalid value."""
    converters = {
        "date": _date,
        "amount": _parse_money,
        "cost": _parse_money,
        "cleared": _parse_boolean,
        "virtual": _parse_boolean,
    }
    postings = []
    for entry, row in enumerate(rows, 1):
        posting = {
            "ledger_line": int(
                _require_match(r" *\d{1,18} *", row["tx_line"] or "")[0]
            ),
            "ledger_entry": entry,
        }
        for field in REGISTER_FIELDS[1:]:
            name, text = field.removeprefix("tx_"), row[field]
            posting[f"ledger_{name}"] = (
                None if text is None else converters.get(name, str)(text)
            )
        postings.append(posting)
    return postings


def register_rows(text: str) -> list[dict]:
    """Parse a register CSV file into records. Raise ValueError for a malformed record."""
    record_pattern = ",".join([r'("(?:[^"]|"")*"|[^",]*)'] * len(REGISTER_FIELDS))
    return [
        {
            name: (
                field[1:-1].replace('""', '"')
                if field.startswith('"')
                else field or None
            )
            for name, field in zip(
                REGISTER_FIELDS, _require_match(record_pattern, line).groups()
            )
        }
        for line in file_lines(text)
    ]


def _parse_header(body: str) -> dict:
    def consume_token(pattern: str) -> str:
        nonlocal body
        match = re.match(rf"({pattern})([ \t]+|\Z)", body)
        body = body[match.end() :] if match else body
        return match[1] if match else ""

    tx_date, status, code = (
        _date(consume_token(r"\S{10}")),
        consume_token(r"[*!]"),
        consume_token(r"\([^)]*\)"),
    )
    return {
        "date": tx_date,
        "cleared": status == "*",
        "code": code[1:-1].strip(_BLANKS),
        "payee": body,
    }


def _posting(body: str) -> dict:
    name, amount = [
        part.strip(_BLANKS)
        for part in [*re.split(r"\t|  ", body.strip(_BLANKS), maxsplit=1), ""][:2]
    ]
    is_virtual = len(name) > 2 and name[0] + name[-1] in ("()", "[]")
    posting = {
        "account": name[1:-1].strip(_BLANKS) if is_virtual else name,
        "virtual": is_virtual,
    }
    posting |= {"balancing": not (is_virtual and name[0] == "("), "amount": None}
    if amount:
        number, commodity = (
            (amount[1:], "$")
            if amount[0] == "$"
            else _require_match(r"(\S+) ([A-Za-z]+)", amount).groups()
        )
        posting |= {
            "amount": _round_to_cents(_require_match(r"-?\d{1,11}(\.\d+)?", number)[0]),
            "commodity": commodity,
        }
    return posting


def _balance_transaction(postings: list[dict]) -> str | None:
    """Infer an omitted amount in place. Return an error code if the transaction cannot be balanced."""
    omitted = [posting for posting in postings if posting["amount"] is None]
    sums = Counter()
    for posting in postings:
        if posting["balancing"] and posting["amount"] is not None:
            sums[posting["commodity"]] += posting["amount"]
    if not omitted:
        return "unbalanced" if any(sums.values()) else None
    if len(omitted) > 1 or not omitted[0]["balancing"] or len(sums) != 1:
        return "omitted"
    [(commodity, total)] = sums.items()
    omitted[0].update(amount=-total, commodity=commodity)
    return None


def parse_journal(text: str) -> tuple[list[dict], list[tuple[int, str]]]:
    """Parse a journal using the strict grammar and return its postings and errors."""
    transactions, errors, current_tx = [], [], None
    for line_no, line in enumerate(file_lines(text), 1):
        if line.lstrip(_BLANKS).startswith(";"):
            continue
        body, _, note = line.partition(";")
        body = body.rstrip(_BLANKS)
        note = note.strip(_BLANKS)
        is_indented = body.startswith(tuple(_BLANKS))
        current_tx = current_tx if is_indented else None
        try:
            if is_indented and current_tx:
                current_tx["postings"].append(
                    _posting(body) | {"note": note or current_tx["note"]}
                )
            elif is_indented and _posting(body):
                errors.append((line_no, "stray"))
            elif body:
                current_tx = _parse_header(body) | {
                    "line": line_no,
                    "note": note,
                    "postings": [],
                    "readable": True,
                }
                transactions.append(current_tx)
        except ValueError:
            errors.append((line_no, "syntax"))
            if current_tx:
                current_tx["readable"] = False

    for transaction in transactions:
        if transaction["readable"] and (
            error_code := _balance_transaction(transaction["postings"])
        ):
            errors.append((transaction["line"], error_code))
    if errors:
        return [], errors
    flattened_rows = [
        transaction | posting
        for transaction in transactions
        for posting in transaction["postings"]
    ]
    numbered_rows = [
        row | {"entry": entry, "cost": row["amount"]}
        for entry, row in enumerate(flattened_rows, 1)
    ]
    return [
        {name: row[name.removeprefix("ledger_")] for name in POSTING_COLUMNS}
        for row in numbered_rows
    ], []
