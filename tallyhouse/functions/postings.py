"""Predicates and derived columns over the standard posting columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_CURRENCY = "$"
# A transfer account is one of these prefixes followed by the counterparty organization's label.
TRANSFER_PREFIXES = ("Assets:Transfer:", "Liabilities:Transfer:")


def is_live() -> Column:
    """Return whether the posting is part of the current ledger version."""
    return F.col("version_to").isNull()


def is_valid_at(version: Column) -> Column:
    """Return whether the posting was part of the ledger as of ``version``."""
    return (F.col("version_from") <= version) & (
        is_live() | (F.col("version_to") > version)
    )


def was_ever_valid() -> Column:
    """Return false for a corrupt row whose ``version_to`` is at or before its ``version_from``."""
    return is_live() | (F.col("version_to") > F.col("version_from"))


def is_real() -> Column:
    """Return whether the posting is real (moves money). A null virtual flag counts as real."""
    return ~F.col("ledger_virtual").eqNullSafe(True)


def is_debit() -> Column:
    """Return whether the amount is positive."""
    return F.col("ledger_amount") > 0


def is_expense() -> Column:
    """Return whether the account is a subaccount of ``Expenses``."""
    return F.col("ledger_account").startswith("Expenses:")


def is_payment() -> Column:
    """Return whether the posting is a live expense payment, excluding refunds and budget entries."""
    return is_live() & is_real() & is_expense() & is_debit()


def in_home_currency() -> Column:
    """Return whether the amount is in the home currency, in which costs are recorded."""
    return F.col("ledger_commodity") == HOME_CURRENCY


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def ledger_month() -> Column:
    """Return the first day of the posting's month."""
    return F.trunc("ledger_date", "month").alias("ledger_month")


def account_root() -> Column:
    """Return the first segment of the account name, such as ``Assets``."""
    return F.substring_index("ledger_account", ":", 1)


def account_group() -> Column:
    """The second name of the account: ``Travel`` in ``Expenses:Travel:Rail``."""
    return F.get(F.split("ledger_account", ":"), 1)


def transfer_counterparty() -> Column:
    """Return the counterparty label of a transfer account, or null for any other account."""
    account = F.col("ledger_account")
    return F.coalesce(
        *[
            F.when(
                account.startswith(prefix), F.substr(account, F.lit(len(prefix) + 1))
            )
            for prefix in TRANSFER_PREFIXES
        ]
    )


def explode_version_events() -> Column:
    """Explode a posting into (``ledger_version``, ``sign``) rows: +1 when it opens and -1 when it closes."""
    open_event = F.struct(
        F.col("version_from").alias("ledger_version"), F.lit(1).alias("sign")
    )
    close_event = F.struct(
        F.col("version_to").alias("ledger_version"), F.lit(-1).alias("sign")
    )
    return F.inline(
        F.when(is_live(), F.array(open_event)).otherwise(
            F.array(open_event, close_event)
        )
    )


def posting_location_columns(side: str, *owner_cols: str) -> list[Column]:
    """Return the columns locating the posting in struct ``side``, e.g. ``debit_label`` and ``debit_line``."""
    fields = [*owner_cols, "version_from", "ledger_line", "ledger_entry"]
    return [
        F.col(f"{side}.{field}").alias(f"{side}_{field.removeprefix('ledger_')}")
        for field in fields
    ]
