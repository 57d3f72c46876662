"""Labelled training examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 20_000


def fold_id(num_folds: int) -> Column:
    """Return the row's fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` must have ``doc_id`` and the column named by ``label_col``. Null ids and labels other than 0 and 1 are
    ignored. Texts are deduplicated so that repeated ones are not overweighted, and conflicting labels resolve to 1.
    Null text is treated as an empty string.
    """
    valid_labels = labels.filter(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select(
        "doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    )
    examples = (
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return examples.groupBy("text").agg(F.max("label").alias("label"))
