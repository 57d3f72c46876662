"""Tests that query plan helpers match reference results and distribute hot keys across tasks."""

from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import QUERIES
from tallyhouse.operators.consolidation.overlap import enrich_source_pairs
from tallyhouse.plans import graphs, groups, pairs
from tallyhouse.plans.joins import lookup_join
from tallyhouse.plans.scratch import scratch_folder, workspace
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import reference_components


def make_skewed_df(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame with a null key in a third of its rows and long runs of null values."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id % 1000) AS key",
        "if(id % 4000 < 2500, NULL, hash(id) % 100) AS value",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def explain_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_skewed_windows_match_standard_windows(spark):
    def compute_aggregates(strategy: groups.WindowStrategy) -> list[tuple]:
        df = strategy.running(
            make_skewed_df(spark, 12_000),
            ["key"],
            [F.desc("id")],
            place=groups.row_count(),
            so_far=groups.total("value"),
            record=groups.maximum("value").before(),
        )
        return collect_rows(
            strategy.overall(
                df, ["key"], least=groups.minimum("value"), size=groups.row_count()
            )
        )

    assert_same_rows(
        compute_aggregates(groups.SkewedWindows()),
        compute_aggregates(groups.StandardWindows()),
    )


def test_running_window_distributes_hot_key_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = groups.running(
        make_skewed_df(spark, 300_000), ["key"], ["id"], place=groups.row_count()
    )
    assert largest_task_share(numbered_df) < 0.2


def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(spark, 300_000)
    counts_df = df.groupBy("key").count()
    assert largest_task_share(df.join(counts_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup_join(df, counts_df, ["key"], "left")) < 0.2


def test_lookup_join_salts_hot_key_from_single_input_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(spark, 300_000).repartition("key")
    assert (
        largest_task_share(lookup_join(df, df.groupBy("key").count(), ["key"], "left"))
        < 0.2
    )


def test_lookup_joins_evaluate_expensive_left_side_once(spark, split_hot_groups):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    pairs_df = spark.range(500).selectExpr("id % 3 AS source_a", "id AS source_b")
    sizes_df = spark.range(500).selectExpr("id AS source_id", "id AS size")
    assert (
        enrich_source_pairs(
            pairs_df.mapInArrow(count_rows, pairs_df.schema), sizes_df
        ).count()
        == rows_processed.value
        == 500
    )


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(600).withColumn("key", F.col("id") * 0)
    joined_df = pairs.many_to_many_join(df, df.toDF("other", "key"), ["key"])
    assert sorted(collect_rows(joined_df.select("id", "other"))) == list(
        product(range(600), repeat=2)
    )
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(spark, split_hot_groups, how):
    df = make_skewed_df(spark, 9000).fillna(7, ["key"])
    lookup_df = spark.range(1000).selectExpr(
        "CAST(id % 500 AS INT) AS key", "id AS found"
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, ["key"], how)),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_broadcasts_only_tables_below_threshold(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    small_join_df, large_join_df = (
        lookup_join(
            make_skewed_df(spark, 10**5), spark.range(size).toDF("key"), ["key"]
        )
        for size in (100, 10**5)
    )
    assert "Broadcast" in explain_plan(small_join_df, capsys)
    assert "Broadcast" not in explain_plan(large_join_df, capsys)


def test_pair_generation_distributes_large_group_across_tasks(spark):
    chunks_df = pairs.chunk_groups(
        spark.range(1000).withColumn("key", F.col("id") * 0), ["key"], ["id"]
    ).drop("bundle_no")
    pairs_df = pairs.explode_pairs(
        chunks_df.toDF("key", "a").join(chunks_df.toDF("key", "b"), "key"), "a", "b"
    )
    assert set(
        collect_rows(pairs_df.select("a.id", F.col("b.id").alias("other")))
    ) == set(product(range(1000), repeat=2))
    assert largest_task_share(pairs_df) < 0.2


def test_connected_components_with_long_path_star_and_random_edges(spark):
    rng = Random(2)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(400, 900)), (950, 950)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert_same_rows(
        collect_rows(components_df),
        reference_components((a, b) for a, b in edges if a != b).items(),
    )


def test_find_chain_roots_resolves_long_chain(spark):
    edges_df = spark.range(1, 300).selectExpr(
        "id AS node", "id - 1 AS parent", "2 AS cost"
    )
    assert_same_rows(
        collect_rows(graphs.find_chain_roots(edges_df, ["cost"])),
        [(n, 0, 2 * n) for n in range(1, 300)],
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
            "conf": {},
        }
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "test")


def test_workspace_deletes_temporary_tables_on_exit(spark):
    with workspace(spark) as materialize:
        [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists()


def test_monthly_summary_uses_predicate_pushdown_and_column_pruning(
    spark, sample_data, capsys
):
    plan = explain_plan(QUERIES["monthly_summary"](spark, sample_data), capsys)
    assert "IsNull(version_to)" in plan
    assert "ledger_note" not in plan


@pytest.mark.parametrize(
    "name",
    ["account_register", "amount_outliers", "receivable_settlement", "typed_postings"],
)
def test_windows_share_one_shuffle_when_data_is_not_skewed(
    spark, sample_data, capsys, name
):
    assert (
        explain_plan(QUERIES[name](spark, sample_data), capsys).count("- Exchange") == 1
    )
