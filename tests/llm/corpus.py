"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.definitions import definition
from tests.support.compare import assert_same_rows, collect_rows

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 + 34",
    "a\u00a0b\u2003c",
    "\x00",
    "İ ß ǅ e\u0301 😀 漢字",
    "x" * 70_000,
]
# Names that the operators use for internal columns, plus some that are hard to quote.
CLASHING_COLUMNS = [
    "key",
    "Key_",
    "copy",
    "place",
    "size",
    "leaf",
    "plan",
    "found",
    "intervals",
    "annotation",
    "_salt",
    "a.b",
    "c`d",
]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = TEXT_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    fields = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], to_arrow_schema(fields)
    )
    return spark.createDataFrame(arrow_table, fields).repartition(partitions)


def words(count: int, seed: object) -> list[str]:
    """Generate random words with a negligible chance of duplicates."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(5, 12)))
        for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    """Return the output of `words` joined with spaces."""
    return " ".join(words(count, seed))


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CLASHING_COLUMNS`, plus two columns for each name in ``output_columns``."""
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in [*CLASHING_COLUMNS, *output_columns, *output_columns]
        ],
    )


def assert_clashing_columns_survive(result: DataFrame) -> list:
    """Assert that `CLASHING_COLUMNS` are unchanged and column names are unique. Return the collected rows."""
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def assert_matches_sql(query, spark: SparkSession, folder: str) -> None:
    """Assert that a query returns the same rows as the SQL definition of the same name."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{Path(folder, name)}.parquet'"
        )
    expected = connection.sql(definition(query.__name__))
    result = query(spark, folder)
    assert result.columns == expected.columns
    assert_same_rows(collect_rows(result), expected.fetchall())
