"""Entry points for approximate queries on the warehouse or table directory at ``location``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.estimates import similarity, sketches
from tallyhouse.sources.tables import open_tables


def approx_distinct_counts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct accounts, payees and sources in each period."""
    return sketches.approx_distinct_counts(open_tables(spark, location).content)


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate posting amount quantiles per account root and commodity."""
    return sketches.approx_amount_quantiles(open_tables(spark, location).content)


def approx_frequent_payees(spark: SparkSession, location: str) -> DataFrame:
    """Estimate which payees account for at least 0.5% of postings with a payee."""
    return sketches.approx_frequent_payees(open_tables(spark, location).content)


def approx_similar_sources(spark: SparkSession, location: str) -> DataFrame:
    """Screen for near-duplicate sources using estimated Jaccard similarity."""
    return similarity.approx_similar_sources(open_tables(spark, location).content)
