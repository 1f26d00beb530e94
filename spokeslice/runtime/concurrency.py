"""Run independent Spark actions concurrently so the cluster is not left idle by straggler tasks and output commits."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# High enough to keep the cluster busy, low enough to limit memory use when each action caches its own data.
_MAX_CONCURRENT_ACTIONS = 5


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run actions concurrently in the caller's job group and return their results in input order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
