"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    Every action runs to completion even if another fails. The first failure in argument order is
    then raised.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(make_inheritable(action)) for action in actions]
    return [future.result() for future in futures]
