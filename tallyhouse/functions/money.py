"""Column expressions for exact sums of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import TOTAL


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def amount_if(condition: Column) -> Column:
    """Return the posting's amount if the condition is true, otherwise null."""
    return F.when(condition, F.col("ledger_amount"))


def debit_amount() -> Column:
    """Return the amount if it is positive, otherwise null."""
    return amount_if(F.col("ledger_amount") > 0)


def credit_amount() -> Column:
    """Return the signed amount if it is negative, otherwise null."""
    return amount_if(F.col("ledger_amount") < 0)
