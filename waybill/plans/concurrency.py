"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Part = TypeVar("Part")

_MAX_WORKERS = 16


def run_concurrently(
    spark: SparkSession, items: Iterable[Part], func: Callable[[Part], object]
) -> dict[Part, Future]:
    """Run `func` on each item concurrently and wait for all calls to finish, even if some fail."""
    with ThreadPoolExecutor(max_workers=_MAX_WORKERS) as pool:
        return {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }


def together(spark: SparkSession, *tasks: Callable[[], object]) -> None:
    """Run tasks concurrently, wait for all of them, then raise the first error in task order."""
    for future in run_concurrently(spark, tasks, lambda task: task()).values():
        future.result()
