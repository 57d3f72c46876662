"""Test that the number of inbox read tasks scales with data size rather than file count."""

from tallyhouse.sources.text_files import read_inbox


def test_coalesces_small_files_into_few_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    configure("spark.sql.files.minPartitionNum", "1")
    for load_id in range(100):
        (tmp_path / f"{load_id}.csv").write_text("line\n")
    lines = read_inbox(
        str(tmp_path), "csv", spark.range(100, numPartitions=1).toDF("load_id")
    ).lines
    assert sorted(lines.collect()) == [(load_id, 1, "line") for load_id in range(100)]
    assert lines.rdd.getNumPartitions() <= 2
