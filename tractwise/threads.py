"""Run independent Spark actions concurrently so that small jobs don't leave cores idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Jobs inherit the caller's job group and scheduler pool. ``max_workers`` limits concurrency and
    is capped at ``_MAX_CONCURRENT_ACTIONS``.
    """
    with ThreadPoolExecutor(min(max_workers, _MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
