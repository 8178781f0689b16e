"""Run independent Spark actions concurrently, so that small tables do not leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 16

Item = TypeVar("Item")
Result = TypeVar("Result")


class ActionPool(ThreadPoolExecutor):
    """A thread pool whose actions inherit the caller's job group, scheduler pool and tags."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(MAX_CONCURRENT_ACTIONS, thread_name_prefix="starmart")
        self._spark = spark

    def submit(
        self, action: Callable[..., Result], /, *args, **kwargs
    ) -> Future[Result]:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to items concurrently. Wait for all, then raise the first error, if any."""
    with ActionPool(spark) as pool:
        futures = [pool.submit(action, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)
