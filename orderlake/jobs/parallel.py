"""Run independent Spark jobs concurrently, so small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_WORKERS = 4

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run all tasks in the caller's job group and return their results or raise the first error."""
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
