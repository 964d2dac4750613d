"""Test that results are unchanged after a simulated executor loss (killed tasks and lost shuffle output)."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from cardwarden.llm import queries
from tests.compare import assert_same_rows, normalize_rows


@contextmanager
def losing_work(spark) -> Iterator[set[int]]:
    """Kill running tasks and unregister all shuffle output once in every third Spark job. Yield the affected job IDs."""
    jvm_context = spark.sparkContext._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    affected_jobs, stop_event = set(), Event()

    def inject_failures() -> None:
        while not stop_event.wait(0.02):
            if (
                target_jobs := {
                    job_id
                    for job_id in status_tracker.getActiveJobsIds()
                    if job_id % 3 == 0
                }
                - affected_jobs
            ):
                affected_jobs.update(target_jobs)
                jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                    jvm_context.env().executorId()
                )
                next_task_id = jvm_context.taskScheduler().nextTaskId()
                for task_id in range(
                    next_task_id - spark.sparkContext.defaultParallelism, next_task_id
                ):
                    jvm_context.killTaskAttempt(task_id, False, "lost for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.quality_scores, corpus_pipeline.run]
)
def test_results_are_unchanged_after_executor_loss(spark, sample_data, query):
    expected = query(spark, sample_data).toArrow()
    with losing_work(spark) as affected_jobs:
        actual = query(spark, sample_data).toArrow()
    assert affected_jobs and len(expected)
    assert_same_rows(normalize_rows(actual), normalize_rows(expected))
