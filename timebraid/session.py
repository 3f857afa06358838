"""Helpers for creating and configuring Spark sessions and running actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_settings_lock = ContextVar("settings_lock", default=RLock())

# These settings improve performance and output readability; they do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    with _settings_lock.get():
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        # Concurrent actions inside the block synchronize on a new lock, so they do not block on the outer one.
        token = _settings_lock.set(RLock())
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            _settings_lock.reset(token)
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle."""

    def run_in_session(action: Callable[[], T]) -> T:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Each thread inherits the caller's job group and scratch scope.
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(copy_context().run),
                run_in_session,
                action,
            )
            for action in actions
        ]
        return [future.result() for future in futures]
