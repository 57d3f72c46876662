"""UTC timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOAD_DATE_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
)


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime(year, month, day, tzinfo=UTC)


def _to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    return F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_timestamp_ntz(timestamp).cast("date")


def format_load_date(timestamp: Column | str) -> Column:
    """Format a timestamp as a provenance load date, such as ``2024-10-02 15:13:08 +0000``."""
    return F.concat(_to_utc_timestamp_ntz(timestamp).cast("string"), F.lit(" +0000"))


def parse_load_date(text: Column) -> Column:
    """Parse a load date with any UTC offset into a timestamp, returning null if it is malformed."""
    return F.when(
        text.rlike(_LOAD_DATE_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xx")),
    )
