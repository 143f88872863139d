"""Submit independent Spark jobs concurrently so that small jobs can share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_JOBS_SETTING = "spark.startgate.parallelJobs"
DEFAULT_PARALLEL_JOBS = 12

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int | None = None
) -> list[T]:
    """Run the jobs in threads that inherit the caller's job group, and return their results in order.

    ``max_workers`` caps concurrency below the configured limit, for memory-intensive jobs.
    """
    configured_limit = int(
        spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS))
    )
    pool = ThreadPoolExecutor(min(configured_limit, max_workers or configured_limit))
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
