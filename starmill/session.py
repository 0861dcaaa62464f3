"""SparkSession configuration and concurrent submission of independent jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affect results, so any other session works too.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set master, memory and shuffle partitions via ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job(item)`` for a few items, one thread each, inheriting the caller's job group and scheduler pool."""
    # Each wrapper copies the caller's local properties. Threads sharing a copy would clear each other's properties.
    jobs = {item: inheritable_thread_target(spark)(job) for item in items}
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            item: pool.submit(copy_context().run, wrapped_job, item)
            for item, wrapped_job in jobs.items()
        }
    return {item: future.result() for item, future in futures.items()}
