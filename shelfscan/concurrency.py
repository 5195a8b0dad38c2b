"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently[T](*actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently in the caller's job group, wait for all, and return results in input order."""
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
