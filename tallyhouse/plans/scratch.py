"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import FileSystem
from tallyhouse.session import defaults, is_local, shuffle_partitions

Store = Callable[[DataFrame], DataFrame]

_CHECKPOINTS_PER_SPILL = 4
_NARROW_PLAN_NODES = {
    "Project",
    "Filter",
    "Generate",
    "Expand",
    "SubqueryAlias",
    "Union",
    "View",
    "ResolvedHint",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = f"{_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def _checkpoint_path(df: DataFrame) -> str | None:
    """Return the checkpoint directory if ``df`` is a direct scan of a reliable checkpoint, otherwise None."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRDD":
        return None
    checkpoint_dir = plan.rdd().getCheckpointFile()
    return checkpoint_dir.get() if checkpoint_dir.isDefined() else None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse and truncate its lineage with a reliable checkpoint."""
    _checkpoint_folder(df.sparkSession)
    return df if _checkpoint_path(df) else df.checkpoint()


def materialize_for_union(df: DataFrame) -> DataFrame:
    """Materialize one input of a union and coalesce it to at most the number of shuffle partitions.

    Spark can fail to plan a union directly above a checkpoint that shares lineage with another input.
    """
    return materialize(df).coalesce(shuffle_partitions(df.sparkSession))


def _is_narrow_plan(plan) -> bool:
    children = plan.children()
    if children.isEmpty():
        return True
    if (
        plan.nodeName() == "Join"
        and plan.right().simpleString(1) == "ResolvedHint (strategy=broadcast)"
    ):
        return _is_narrow_plan(plan.left())
    return plan.nodeName() in _NARROW_PLAN_NODES and all(
        _is_narrow_plan(children.apply(i)) for i in range(children.size())
    )


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` unless it is deterministic and shuffle-free, so rereads are cheap and in the same order."""
    plan = df._jdf.queryExecution().analyzed()
    return df if plan.deterministic() and _is_narrow_plan(plan) else materialize(df)


def stored_bytes(materialized: DataFrame) -> int:
    """Return the storage size in bytes of a DataFrame returned by `materialize`."""
    checkpoint_dir = _checkpoint_path(materialized)
    return FileSystem(materialized.sparkSession, checkpoint_dir).size_of(checkpoint_dir)


def spill(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, optionally in another session."""
    table_path = f"{scratch_folder(df.sparkSession, 'spill')}/rows"
    df.write.parquet(table_path)
    return (
        (target_session or df.sparkSession).read.schema(df.schema).parquet(table_path)
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a `spill`-like function for large intermediate results, whose tables are deleted on context exit.

    A table's shuffle files are cleaned up as soon as it is written, so they do not accumulate on disk.
    """
    work_dir = f"{_checkpoint_folder(spark)}/work-{uuid4().hex}"

    def spill_to_workspace(df: DataFrame) -> DataFrame:
        table_path = f"{work_dir}/{uuid4().hex}"
        with defaults(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(table_path)
        return spark.read.schema(df.schema).parquet(table_path)

    with FileSystem(spark, work_dir).folder_for_now(work_dir):
        yield spill_to_workspace


def materialize_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """Materialize the state of an iterative algorithm. ``iteration`` starts at 1.

    A checkpoint inherits its plan's size estimate, which every self-join squares. Periodically writing
    a table resets the estimate to the actual size before it grows enough to slow down query planning.
    """
    return spill(df) if iteration % _CHECKPOINTS_PER_SPILL == 0 else materialize(df)
