"""Test that exporting many small sources has low per-source overhead."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.sources import queries
from tests.support.builders import make_posting


def test_writes_one_file_per_source_and_reads_them_in_one_partition(
    spark, folder_with, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    configure("spark.sql.files.minPartitionNum", "1")
    folder = folder_with(
        ledger_content=[make_posting(n, payee=f"Café {n}") for n in range(-5, 95)]
    )
    records = queries.register_csv_write(spark, folder, str(tmp_path / "my export"))
    actual = [
        (row.source_id, row.record_no, row.csv_line.split(",")[2])
        for row in records.collect()
    ]
    assert sorted(actual) == [(n, 1, f'"Café {n}"') for n in range(-5, 95)]
    assert records.rdd.getNumPartitions() == 1
    assert len(list(tmp_path.glob("*/source_id=*/*"))) == 100
    with pytest.raises(AnalysisException, match="already exists"):
        queries.register_csv_write(spark, folder, str(tmp_path / "my export"))


def test_ledger_without_live_postings_produces_empty_export(spark, folder_with):
    assert (
        queries.register_csv_write(
            spark, folder_with(ledger_content=[make_posting(version_to=2)])
        ).collect()
        == []
    )
