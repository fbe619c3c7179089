"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SIZE_UNITS = "kmgtp"
_QUERY_SETTINGS = {
    # One file or project can account for a third of a table. Split skewed join partitions even if
    # that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep a sketch per parameter name in memory instead of sorting a task's whole input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # The JVM interprets larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression dominates the time to build large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One audit generates more classes than the default codegen cache holds. Enlarge it and share
    # class names and the class loader across jobs and micro-batches, so each class compiles once.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Per-model streaming state never expires, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("plumbline")
    if master:
        builder = builder.master(master)
    return apply_default_settings(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = _QUERY_SETTINGS
) -> SparkSession:
    """Apply settings to a running session without overriding explicitly configured values."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return int(size.rstrip(_SIZE_UNITS)) << 10 * (_SIZE_UNITS.find(size[-1]) + 1)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


class once(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access.

    If the computation fails, the exception propagates to all waiting threads. Later access retries.
    """

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        key = f"_{self.attrname}_pending"
        new_future = Future()
        if (pending_future := vars(instance).setdefault(key, new_future)) is new_future:
            try:
                new_future.set_result(super().__get__(instance, owner))
            except BaseException as error:
                new_future.set_exception(error)
            del vars(instance)[key]
        return pending_future.result()
