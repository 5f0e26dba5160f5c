"""Concurrent submission of independent Spark jobs, so that small tables don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order.

    Exceptions are raised only after every step has finished, so no writes are in flight when the caller handles them.
    Each step inherits the caller's job group and tags, so cancelling by group or tag also cancels its jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``func`` to every item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_concurrently(spark, *(partial(func, item) for item in items)),
            strict=True,
        )
    )
