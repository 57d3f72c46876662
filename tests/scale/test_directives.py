"""Test the pre-filter that limits directive joins to potentially affected postings, using synthetic data."""

from tallyhouse.plans import joins
from tests.support.work import count_shuffled_rows


def test_bloom_filter_split_has_no_false_negatives_or_shuffle(spark):
    df = spark.range(5000).selectExpr("id", "nullif(id % 1000, 1) AS key")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, spark.range(0, 1000, 10).selectExpr("CAST(id AS INT) AS key"), ["key"]
    )
    assert count_shuffled_rows(candidates_df) == count_shuffled_rows(unmatched_df) == 0
    assert sorted(
        row.id for row in candidates_df.union(unmatched_df).collect()
    ) == list(range(5000))
    assert unmatched_df.filter("key % 10 = 0").isEmpty() and candidates_df.count() < 550
