"""Simulate shuffle file loss in a local session, as happens on a cluster when an executor is lost."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark aborts a stage after four consecutive failures, so injected losses must be several jobs apart.
_JOBS_BETWEEN_LOSSES = 5


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Report a lost worker to the scheduler every few jobs. On exit, assert that at least one stage was retried."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event, stage_ids = threading.Event(), set()

    def inject_worker_loss() -> None:
        next_loss_job_id = 0
        while not stop_event.wait(0.01):
            stage_ids.update(tracker.getActiveStageIds())
            if (
                job_id := max(tracker.getActiveJobsIds(), default=-1)
            ) >= next_loss_job_id:
                context.dagScheduler().workerRemoved("worker", host, "lost for a test")
                next_loss_job_id = job_id + _JOBS_BETWEEN_LOSSES

    injector_thread = threading.Thread(target=inject_worker_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()
    stage_infos = map(tracker.getStageInfo, range(min(stage_ids), max(stage_ids) + 1))
    assert any(stage and stage.currentAttemptId > 0 for stage in stage_infos)
