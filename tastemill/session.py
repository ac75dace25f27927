"""Spark session configuration, task sizing and concurrent execution of Spark actions."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

ROWS_PER_TASK = 1 << 20

_COMPRESSED_ROW_BYTES = 16
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state per item or per pair never expires and would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Recording a Python call site costs milliseconds per column expression, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tastemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Cluster size and memory are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to sort or group ``rows`` narrow rows, rounded up to full waves."""
    slots = task_slots(spark)
    return max(math.ceil(rows / ROWS_PER_TASK / slots), 1) * slots


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily limit tasks to about ``ROWS_PER_TASK`` rows for a job on ``rows`` narrow rows.

    Spark sizes tasks by compressed bytes, but ratings take over ten times that space in a sort or
    a hash table. Session settings that already produce smaller tasks are preserved.
    """
    original_conf = {
        name: spark.conf.get(name, None) for name in (*_TASK_SIZES, _INITIAL_PARTITIONS)
    }
    max_bytes = ROWS_PER_TASK * _COMPRESSED_ROW_BYTES
    n_partitions = int(
        original_conf[_INITIAL_PARTITIONS] or get_shuffle_partitions(spark)
    )
    try:
        for name in _TASK_SIZES:
            spark.conf.set(
                name,
                min(max_bytes, _parse_byte_size(original_conf[name] or str(max_bytes))),
            )
        spark.conf.set(
            _INITIAL_PARTITIONS, max(n_partitions, estimate_task_count(spark, rows))
        )
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    The actions inherit the caller's job group, so they are cancelled together with it.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), arg
            )
            for arg in inputs
        ]
        return [future.result() for future in futures]
