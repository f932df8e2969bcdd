"""Spark session defaults and configuration helpers. The jobs also work with any other session."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this type has statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Tuning and fitting run the same few plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# The largest method, in bytes of bytecode, that the JVM will JIT-compile.
MAX_COMPILED_BYTES = 8000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which sets its own."""
    builder = SparkSession.builder.appName("wearcast").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def without_replanning(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution so queries of known size run as one job each."""
    key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, False)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def cap_size_setting(
    spark: SparkSession, key: str, max_bytes: int
) -> AbstractContextManager:
    """Temporarily cap a size setting at ``max_bytes``, keeping any lower positive value."""
    amount, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    is_within_limit = 0 < int(amount) * 1024 ** "bkmgtp".index(unit) <= max_bytes
    return nullcontext() if is_within_limit else overridden(spark, key, max_bytes)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager:
    """Make Spark split wide projections, since the JVM does not JIT-compile very large methods."""
    return cap_size_setting(
        spark, "spark.sql.codegen.hugeMethodLimit", MAX_COMPILED_BYTES
    )


@contextmanager
def overridden(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily override a setting, then restore its previous value or unset state."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    Overlapping the steps keeps cores busy while straggler tasks finish.
    """
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]
