"""Run independent job branches concurrently, so that a failure in one does not stop the others."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Branch = TypeVar("Branch")
Result = TypeVar("Result")


def run_branches(
    spark: SparkSession, func: Callable[[Branch], Result], branches: Collection[Branch]
) -> dict[Branch, Result]:
    """Run ``func`` on each branch concurrently and return the results. Errors are raised together after all finish."""
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = {
            branch: pool.submit(inheritable_thread_target(spark)(func), branch)
            for branch in branches
        }
    errors = {
        branch: future.exception()
        for branch, future in futures.items()
        if future.exception()
    }
    if errors:
        raise ExceptionGroup(
            f"failed for: {', '.join(map(str, errors))}", list(errors.values())
        )
    return {branch: future.result() for branch, future in futures.items()}


def run_steps(spark: SparkSession, **steps: Callable[[], Result]) -> dict[str, Result]:
    """Run independent steps concurrently and return their results keyed by name."""
    return run_branches(spark, lambda name: steps[name](), steps)
