"""Hash digests of wide values, so that shuffles move 32 bytes instead of a posting's string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import CONTENT_COLUMNS


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a string, as bytes."""
    return F.unhex(F.sha2(text, 256))


def content_digest() -> Column:
    """Hash a posting's ten content columns for null-safe equality comparison.

    The columns are hashed as JSON, which distinguishes null from ``''`` and preserves field boundaries.
    """
    return text_digest(F.to_json(F.struct(*CONTENT_COLUMNS)))


def multiset_digest(value: Column | str) -> Column:
    """Aggregate a group into an order-independent digest of its values, including duplicates.

    Two independent 64-bit hashes are each summed without overflow. Sums support map-side aggregation,
    so a group of any size can be hashed without sorting it or collecting it in a single task.
    """
    return F.array(
        *[
            F.sum(F.xxhash64(F.lit(seed), value).cast("decimal(28,0)"))
            for seed in (1, 2)
        ]
    )
