"""Helpers for running independent Spark actions concurrently, so small jobs share the cluster."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run all ``actions`` to completion, then return their results or raise the first exception."""
    # Each action gets its own copy of the caller's job group, scheduler pool and scratch scope.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]


def once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap ``action`` to run only on the first call. All callers share its result or exception."""
    first_call_lock = threading.Lock()
    future = Future()

    def wrapper() -> Result:
        if first_call_lock.acquire(blocking=False):
            try:
                future.set_result(action())
            except BaseException as exc:
                future.set_exception(exc)
        return future.result()

    return wrapper
