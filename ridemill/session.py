"""SparkSession builders tuned for these jobs, and a helper for running jobs concurrently.

Job results do not depend on these settings, so an existing session works as well.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few late trips can span hundreds of date partitions, which one task would write serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A streaming query would otherwise leave a checkpoint behind for every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default settings, overridden by `settings`."""
    config = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("ridemill").config(map=config).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session, favouring driver-side file listing over a slower Spark job."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session(local_config | dict(settings or {}))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's job group and scheduler pool. All jobs finish before the
    first exception is re-raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
