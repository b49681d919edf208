"""Helpers for building a Spark session, overriding config temporarily and running concurrent jobs."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CONCURRENT_JOBS = 5


def session_builder() -> SparkSession.Builder:
    """Return a session builder with recommended settings. The jobs do not require them."""
    return (
        SparkSession.builder.appName("playlens").config("spark.ui.enabled", "false")
        # Optimize skewed joins even when that adds a shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Iterative jobs repeat the same stages, so keep their generated code cached.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # Capturing call sites costs about a dozen JVM calls per expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return temporary_settings(spark, defaults)


def get_cores_per_job(spark: SparkSession, num_jobs: int) -> int:
    """Return the cores available per job when ``map_concurrently`` runs ``num_jobs`` jobs."""
    return math.ceil(
        spark.sparkContext.defaultParallelism / min(max(num_jobs, 1), _CONCURRENT_JOBS)
    )


def map_concurrently(spark: SparkSession, func: Callable, args: Iterable) -> list:
    """Map ``func`` over ``args`` in a thread pool so its Spark jobs overlap and use idle cores."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), arg) for arg in args
        ]
        return [future.result() for future in futures]
