"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Parsing raw text costs far more than reading it, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Rows expand to up to 20x their Parquet size, and each task's sorts should fit in memory.
    "spark.sql.files.maxPartitionBytes": str(16 * 1024 * 1024),
    # Let each task write its month partitions concurrently to avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batches: with long text rows, every concurrent task would send 64 MB to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024),
}


def get_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("staylake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # One monthly build compiles more stages than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Listing a few dozen month partitions is faster on the driver than in a Spark job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
            **(config or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` without overriding values already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def override_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so straggler tasks do not leave the cluster idle.

    Waits for all steps to finish before returning or raising. Results are in input order.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
