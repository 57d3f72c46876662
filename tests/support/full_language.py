"""Reference parser for the full journal language. Parses line by line and stops at the first error."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from fractions import Fraction

NUMBER_PATTERN = r"(?:\d{1,3}(?:,\d{3})+|\d{1,11})(?:\.\d+)?"
AMOUNT_PATTERN = (
    rf"(?:\$-?{NUMBER_PATTERN}|-\${NUMBER_PATTERN}|-?{NUMBER_PATTERN} [A-Za-z]+)"
)


class JournalError(Exception):
    """Raised when a journal violates a rule of the language."""


def require(condition):
    """Return ``condition`` if it is truthy; otherwise raise `JournalError`."""
    if not condition:
        raise JournalError
    return condition


def round_to_cents(number: Fraction) -> Fraction:
    """Round to two decimal places, half away from zero. Raise `JournalError` on overflow."""
    rounded = Fraction(int(abs(number) * 100 + Fraction(1, 2)), 100)
    require(rounded < 10**12)
    return rounded if number >= 0 else -rounded


def parse_amount(text: str) -> tuple[Fraction, str]:
    """Parse an amount or a bare number into a (number, commodity) pair."""
    require(re.fullmatch(rf"{AMOUNT_PATTERN}|-?{NUMBER_PATTERN}", text))
    return Fraction(re.sub(r"[^-\d.]", "", text)), re.sub(r"[-\d., ]", "", text)


def evaluate_expression(text: str) -> tuple[Fraction, str]:
    """Evaluate an expression by recursively splitting at the last lowest-precedence operator outside parentheses."""
    text = text.strip()
    for operators in ("+-", "*/"):
        for i in reversed(range(1, len(text))):
            left = text[:i].rstrip()
            if (
                text[i] in operators
                and left.count("(") == left.count(")")
                and left[-1] not in "+-*/$"
            ):
                (a, unit_a), (b, unit_b) = evaluate_expression(
                    left
                ), evaluate_expression(text[i + 1 :])
                require(
                    {"*": not (unit_a and unit_b), "/": b and not unit_b}.get(
                        text[i], unit_a == unit_b
                    )
                )
                return (
                    a / b
                    if text[i] == "/"
                    else {"+": a + b, "-": a - b, "*": a * b}[text[i]]
                ), unit_a or unit_b
    return (
        evaluate_expression(text[1:-1])
        if text[:1] + text[-1:] == "()"
        else parse_amount(text)
    )


@dataclass
class Posting:
    """A posting parsed from an indented line of a transaction or an automated transaction rule."""

    account: str
    brackets: str
    mark: str
    note: str
    text: str = ""
    amount: tuple[Fraction, str] | None = None
    cost: tuple[Fraction, str] | None = None


class Journal:
    """Parses one load into ``rows``. After a `JournalError`, ``place`` holds the file and line numbers being parsed."""

    def __init__(self, included: dict[str, str]) -> None:
        self.included = included
        self.year = None
        self.aliases = {}
        self.prefixes = []
        self.rules = []
        self.balances = defaultdict(Fraction)
        self.rows = []
        self.place = None

    def read(self, text: str, *include_stack: str | None) -> None:
        """Parse the text of the last file in ``include_stack``."""
        for (line_no, body, note), *child_lines in _blocks(text):
            self.place = include_stack[-1], [
                line_no,
                *(line[0] for line in child_lines),
            ]
            if header := re.fullmatch(
                r"([\d/=-]+)(?:[ \t]+([*!]))?(?:[ \t]+\(([^)]*)\))?(?:[ \t]+(.*))?",
                body,
            ):
                if body[0] != "=":
                    self._transaction(
                        header, note, [self._posting(*line[1:]) for line in child_lines]
                    )
                    continue
            self._directive(
                re.sub(r"^(\S+)[ \t]+", r"\1 ", body), child_lines, include_stack
            )

    def _directive(
        self, body: str, child_lines: list[tuple], include_stack: tuple
    ) -> None:
        directive, _, argument = body.partition(" ")
        if directive == "=":
            require(
                re.fullmatch(r"/[^/]+/( or /[^/]+/)*|expr account =~ /[^/]+/", argument)
            )
            postings = [self._posting(*line[1:]) for line in child_lines]
            self.rules.append(
                (
                    list(map(_compile_pattern, re.findall("/([^/]+)/", argument))),
                    [(p, parse_amount(p.text)) for p in postings],
                )
            )
        elif directive in ("account", "commodity", "payee", "tag") and argument:
            for _, line, _ in child_lines:
                keyword, *name = line.split(None, 1)
                require(
                    keyword in ("note", "format")
                    or (directive, keyword, len(name)) == ("account", "alias", 1)
                )
                self.aliases |= {name[0]: argument} if keyword == "alias" else {}
        elif not (directive == "~" and argument):
            require(not child_lines)
            self._setting(directive, argument, include_stack)

    def _setting(self, directive: str, argument: str, include_stack: tuple) -> None:
        if directive == "include":
            path = posixpath.normpath(
                posixpath.join(posixpath.dirname(include_stack[-1] or ""), argument)
            )
            require(path in self.included and path not in include_stack)
            self.read(self.included[path], *include_stack, path)
        elif directive in ("Y", "year"):
            self.year = require(re.fullmatch(r"\d{4}", argument))[0]
        elif directive == "alias":
            name, account = require(re.fullmatch("([^=]+)=(.+)", argument)).groups()
            self.aliases[name.strip()] = account.strip()
        elif directive == "apply":
            self.prefixes.append(
                require(re.fullmatch(r"account[ \t]+(.+)", argument))[1]
            )
        elif directive == "end":
            require(argument in ("apply", "apply account") and self.prefixes).pop()
        elif directive == "P":
            self._date(
                require(
                    re.fullmatch(
                        rf"(\S+)\s+(?:\$|[A-Za-z]+)\s+{AMOUNT_PATTERN}", argument
                    )
                )[1]
            )
        else:
            require(directive == "")

    def _date(self, text: str) -> date:
        year, year_sep, month, month_sep, day = require(
            re.fullmatch(r"(?:(\d{4})([/-]))?(\d\d?)([/-])(\d\d?)", text)
        ).groups()
        require(year_sep in (None, month_sep))
        try:
            return date(int(require(year or self.year)), int(month), int(day))
        except ValueError as error:
            raise JournalError from error

    def _posting(self, body: str, note: str) -> Posting:
        mark, rest = re.fullmatch(r"[ \t]+(?:([*!])[ \t]+)?(.*)", body).groups("")
        name, *text = (
            part.strip(" \t") for part in re.split(r"\t|  ", rest, maxsplit=1)
        )
        brackets = name[0] + name[-1] if name[0] + name[-1] in ("()", "[]") else ""
        account = name[1:-1].strip(" \t") if brackets else name
        root, colon, tail = account.partition(":")
        account = (
            self.aliases[root] + colon + tail
            if root in self.aliases
            else ":".join([*self.prefixes, account])
        )
        return Posting(account, brackets, mark, note, "".join(text))

    def _evaluate(self, posting: Posting) -> None:
        amount_text, equals, balance_text = (
            part.strip() for part in posting.text.partition("=")
        )
        if amount_text:
            pattern = r"([^{\[@]+?)\s*(?:(\{\{?)([^{}]+)(\}\}?))?\s*(?:\[(.+)\])?\s*(?:(@@?)\s*(.+))?"
            quantity, lbrace, lot, rbrace, lot_date, price_op, price = require(
                re.fullmatch(pattern, amount_text)
            ).groups("")
            require(
                len(lbrace) == len(rbrace) and (not lot_date or self._date(lot_date))
            )
            number, unit = cost = (
                evaluate_expression(quantity)
                if quantity[0] == "("
                else parse_amount(quantity)
            )
            for marker, (value, currency) in [
                (marker, parse_amount(text))
                for marker, text in ((price_op, price), (lbrace, lot))
                if marker
            ]:
                require(value >= 0 and currency not in ("", unit))
                cost = (
                    value
                    * (number if len(marker) == 1 else (number > 0) - (number < 0)),
                    currency,
                )
            self._book(posting, (number, require(unit)), cost)
        if equals:
            number, unit = parse_amount(balance_text)
            balance_delta = (
                round_to_cents(number) - self.balances[posting.account, require(unit)]
            )
            (
                require(balance_delta == 0)
                if amount_text
                else self._book(posting, (balance_delta, unit))
            )

    def _book(
        self, posting: Posting, amount: tuple, cost: tuple | None = None
    ) -> Posting:
        posting.amount, posting.cost = (
            (round_to_cents(number), unit) for number, unit in (amount, cost or amount)
        )
        self.balances[posting.account, amount[1]] += posting.amount[0]
        return posting

    def _balance(self, postings: list[Posting]) -> list[Posting]:
        sums = _sum_by_commodity(postings)
        omitted = [
            index for index, posting in enumerate(postings) if not posting.amount
        ]
        if omitted:
            index = omitted[0]
            require(len(omitted) == 1 and postings[index].brackets != "()" and sums)
            inferred = [
                self._book(Posting(**vars(postings[index])), (-sums[unit], unit))
                for unit in sorted(sums)
            ]
            return postings[:index] + inferred + postings[index + 1 :]
        if any(sums.values()):
            balancing = [posting for posting in postings if posting.brackets != "()"]
            require(
                len(sums) == 2
                and all(posting.cost == posting.amount for posting in balancing)
            )
            (base_unit, base_total), (quote_unit, quote_total) = sums.items()
            require(base_total * quote_total < 0)
            for posting in balancing:
                if posting.amount[1] == base_unit:
                    posting.cost = (
                        round_to_cents(
                            posting.amount[0] * abs(quote_total / base_total)
                        ),
                        quote_unit,
                    )
        return postings

    def _transaction(
        self, header: re.Match, note: str, postings: list[Posting]
    ) -> None:
        dates, mark, code, payee = header.groups("")
        tx_date, *_ = map(self._date, dates.split("=", 1))
        for posting in postings:
            self._evaluate(posting)
        balanced, generated = self._balance(postings), []
        for patterns, templates in self.rules:
            for matched in (
                posting
                for posting in balanced
                if any(pattern.search(posting.account) for pattern in patterns)
            ):
                for template, (number, unit) in templates:
                    auto_posting = Posting(
                        **vars(template)
                        | {
                            "account": template.account.replace(
                                "$account", matched.account
                            )
                        }
                    )
                    amount = (
                        (number, unit)
                        if unit
                        else (number * matched.amount[0], matched.amount[1])
                    )
                    generated.append(self._book(auto_posting, amount))
        require(not any(_sum_by_commodity(generated).values()))
        for posting in balanced + generated:
            amount, cost = (
                Decimal(int(number * 100)) / 100
                for number, _ in (posting.amount, posting.cost)
            )
            location = self.place[0], self.place[1][0], len(self.rows) + 1
            flags = (posting.mark or mark) == "*", bool(posting.brackets)
            posting_fields = (
                posting.account,
                posting.amount[1],
                amount,
                *flags,
                posting.note or note,
                cost,
            )
            self.rows.append(
                (*location, tx_date, payee, *posting_fields, code.strip(" \t"))
            )


def _compile_pattern(text: str) -> re.Pattern:
    try:
        return re.compile(
            require(re.fullmatch(r"[\w :^$.*+?|()\[\]-]+", text))[0],
            re.ASCII | re.IGNORECASE,
        )
    except re.error as error:
        raise JournalError from error


def _sum_by_commodity(postings: list[Posting]) -> dict[str, Fraction]:
    sums = defaultdict(Fraction)
    for posting in postings:
        if posting.cost and posting.brackets != "()":
            sums[posting.cost[1]] += posting.cost[0]
    return sums


def _blocks(text: str) -> Iterator[list[tuple[int, str, str]]]:
    """Yield each unindented line and the indented lines that follow it as a list of (line number, body, note)."""
    block, in_comment_block = [(0, "", "")], False
    for line_no, line in enumerate(re.split(r"\r?\n", text), 1):
        body, _, note = line.partition(";")
        body = body.rstrip(" \t")
        if (
            in_comment_block
            or line.lstrip(" \t").startswith(";")
            or line.startswith(tuple("#%|*"))
        ):
            in_comment_block &= body != "end comment"
            continue
        if not body.startswith((" ", "\t")):
            yield block
            block, in_comment_block = [], body == "comment"
        block.append((line_no, "" if in_comment_block else body, note.strip(" \t")))
    yield block
