"""Utilities for creating a Spark session and running independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Task = TypeVar("Task")
Result = TypeVar("Result")

# These settings only affect performance. Results are the same without them.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("clickloom").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options. A streaming query retains the ones it started with.

    Options already set to the requested value are skipped, as another thread may be about to
    reset them.
    """
    current_values = {key: spark.conf.get(key, None) for key in options}
    values_to_restore = {
        key: value for key, value in current_values.items() if value != options[key]
    }
    for key in values_to_restore:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Task], Result],
    tasks: Iterable[Task],
    max_workers: int,
) -> list[Result]:
    """Run `func` on each task in a thread pool, so stragglers don't leave the cluster idle.

    A failure does not cancel other tasks. The first error, in task order, is raised after all
    tasks have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), task) for task in tasks
        ]
    return [future.result() for future in futures]
