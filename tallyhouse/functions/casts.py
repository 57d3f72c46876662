r"""Strict casts for ledger register strings. Each returns null for invalid input.

Spark's built-in casts are too lenient for accounting: they accept ``1e3`` as money and ``2024-1`` as a date.
Patterns end in ``\z`` because ``$`` would allow a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MONEY

# Accepted boolean strings, in lowercase.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

DATE_PATTERN = r"(?!0000)[0-9]{4}(?:/[0-9]{2}/|-[0-9]{2}-)[0-9]{2}"


def to_line_number(text: Column) -> Column:
    """Parse a line number of 1 to 18 digits."""
    return F.when(text.rlike(r"^ *[0-9]{1,18} *\z"), text.try_cast("long"))


def to_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy/MM/dd`` or ``yyyy-MM-dd`` format."""
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(rf"^ *{DATE_PATTERN} *\z"), normalized.try_cast("date"))


def to_flag(text: Column) -> Column:
    """Parse any accepted boolean string, ignoring case."""
    normalized = F.lower(F.trim(text))
    return F.when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def to_money(text: Column) -> Column:
    """Parse a plain decimal, ignoring leading and trailing ``$``, and round to cents half away from zero."""
    number = F.btrim(text, F.lit("$"))
    return F.when(
        number.rlike(r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"), number.try_cast(MONEY)
    )
