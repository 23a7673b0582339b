"""Fault injection that drops shuffle output mid-query to simulate a worker failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffles(spark, every: int = 2) -> Iterator[None]:
    """Report the only worker as lost each time another ``every`` jobs have started.

    Each job gets at most one injected failure, so none exhausts its retries. Raises AssertionError
    on exit if no stage was retried, since the test would not have exercised recovery.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    affected_stage_ids = set()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_worker_failures() -> None:
        last_affected_job_id = -every
        while not stop_event.wait(_POLL_SECONDS):
            active_job_ids = tracker.getActiveJobsIds()
            if active_job_ids and min(active_job_ids) >= last_affected_job_id + every:
                jvm_context.dagScheduler().workerRemoved("worker", host, "planned loss")
                last_affected_job_id = jvm_context.dagScheduler().numTotalJobs() - 1
                for job in filter(None, map(tracker.getJobInfo, active_job_ids)):
                    affected_stage_ids.update(job.stageIds)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = filter(None, map(tracker.getStageInfo, affected_stage_ids))
    assert any(
        stage.currentAttemptId for stage in stages
    ), "no stage had to be repeated"
