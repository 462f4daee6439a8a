"""Helpers for configuring a Spark session and running independent jobs concurrently."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Optional performance tuning; the library also works without these settings.
SPARK_TUNING_CONF = {
    # Jobs run many small query plans, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up shuffle files from previous iterations.
    "spark.cleaner.periodicGC.interval": "2min",
    # Store streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_conf: dict[SparkSession, str] = {}


def create_session_builder(app_name: str = "topicrec") -> SparkSession.Builder:
    """Return a builder with ``SPARK_TUNING_CONF``; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_TUNING_CONF)


def task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", threshold).groups()
    return int(number) << 10 * ["", *"kmgtp"].index(unit)


@contextmanager
def shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context completes.

    Otherwise they remain until the driver runs garbage collection. The setting is session-wide,
    so it is reference-counted and restored by the last thread to exit.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _previous_cleanup_conf[spark] = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, _previous_cleanup_conf.pop(spark))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from report rows, ignoring keys that are not in the schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so concurrent jobs can use idle task slots."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession,
    *jobs: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs, max_workers)
