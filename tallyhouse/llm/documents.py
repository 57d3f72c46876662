"""Schema conventions and helpers for document tables, shared by all operators.

A document table has a ``text`` column and, when documents are compared or labelled, an integer ``doc_id``. Both are
nullable, and duplicate rows are allowed. Other columns pass through unchanged regardless of their names, unless an
operator overwrites them with an output column of the same name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.joins import unique_column_name

# Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last.

    Its type matches the type read back from a table, so joins need no cast that would trigger another shuffle.
    """
    return F.struct(
        F.col("doc_id").isNull(),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        F.xxhash64("text"),
    ).cast("struct<nameless: boolean, id: long, digest: long>")


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a `document_key`."""
    return F.when(~key["nameless"], key["id"])


def limit_per_group(
    df: DataFrame, limit: int, group_by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep at most ``limit`` rows per group, taking the first by ``order_by`` if given.

    Spark also applies this limit before the shuffle, so groups can be arbitrarily large.
    """
    rank_col = unique_column_name(df, "place")
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*(order_by or group_by))
        ),
    )
    return ranked.filter(F.col(rank_col) <= limit).drop(rank_col)


def with_result_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Add the result columns, replacing any existing columns with the same names."""
    conflicting_cols = [name.lower() for name in df.columns if name.lower() in results]
    if len(conflicting_cols) == len(set(conflicting_cols)):
        return df.withColumns(dict(results))
    struct_col = unique_column_name(df, "results")
    df = df.withColumn(
        struct_col, F.struct(*[column.alias(name) for name, column in results.items()])
    )
    return df.drop(*results).select("*", f"{struct_col}.*").drop(struct_col)
