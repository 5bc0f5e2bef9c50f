"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 32


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a step and its arguments to a thread pool. Wait for all steps on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        yield lambda step, *args: pool.submit(
            inheritable_thread_target(spark)(step), *args
        )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps concurrently and return their results. Small steps can use cores that a large one leaves idle."""
    with side_by_side(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
