"""Concurrent execution of a job's independent writes."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run the steps concurrently to keep the cluster utilized, and return their results by name.

    Steps inherit the caller's job group. If one fails, its exception is raised only after all
    steps finish, so no writes are in flight when control returns to the caller.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {
            name: pool.submit(inherit_context(step)) for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
