"""Helpers for submitting independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently, so that straggler tasks do not leave the cluster idle, and return their results.

    All steps run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def memoize(step: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that runs `step` on first use and caches its result."""
    lock, cached_step = Lock(), cache(step)

    def wrapper() -> Any:
        with lock:
            return cached_step()

    return wrapper
