"""Session settings, size estimates and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

BYTES_PER_TASK = 128 << 20
CONCURRENT_JOBS = 6

# Joins rely on adaptive query execution (AQE) to split skewed partitions, even at the cost of an extra shuffle.
JOIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # If every partition of one side is within this size, use a shuffled hash join to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}
# Each Arrow batch is held both off-heap and in the Python worker, so cap its size to limit memory use for wide rows.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8MB"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("stopwise")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(settings or {}))
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default tuning settings without overriding any that are already set on the session."""
    settings = JOIN_SETTINGS | ARROW_SETTINGS
    if is_local(spark):
        # File listing would otherwise launch one task per file.
        settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            get_parallelism(spark)
        )
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return the number of tasks needed to use every core and keep each task within ``work_per_task``."""
    return max(get_parallelism(spark), math.ceil(total_work / work_per_task))


def input_bytes(frame: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, in bytes."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        int(scan.stats().sizeInBytes())
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast join threshold."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow preserves size statistics and avoids Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run independent Spark jobs concurrently and yield their results in the order of ``items``.

    An exception propagates when the failed item's result is reached, and jobs that haven't started are cancelled.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
