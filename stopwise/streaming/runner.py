"""Helpers for streaming from landing directories, starting streaming queries and backfilling from stored tables."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stopwise.runtime.files import Folder
from stopwise.runtime.scratch import briefly_stored, new_scratch_path
from stopwise.runtime.session import (
    BYTES_PER_TASK,
    input_bytes,
    get_parallelism,
    task_count,
    temporary_settings,
)

# No job drops late rows, so state is never evicted. RocksDB keeps it on disk and uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each state partition adds a state store and its files to every micro-batch, which isn't worth it below this size.
MIN_BYTES_PER_STATE_PARTITION = 2 << 20

_query_start_lock = threading.Lock()


def read_landing(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream Parquet files recursively from a directory, limiting each micro-batch to one wave of tasks."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option(
        "maxBytesPerTrigger", get_parallelism(spark) * BYTES_PER_TASK
    ).parquet(path)


def each_id_once(stream: DataFrame) -> DataFrame:
    """Deduplicate the stream by ``id``, keeping the first record to arrive."""
    return stream.dropDuplicates(["id"])


def for_each_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return an update-mode writer that calls ``batch_fn``, which must be idempotent, with each micro-batch and its ID.

    The batch is materialised first, so ``batch_fn`` can read it repeatedly while the streaming state is updated only
    once. It is read back in the stream's own session, where adaptive query execution is enabled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with briefly_stored(batch_df, stream.sparkSession) as materialised_df:
            batch_fn(materialised_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    The number of state partitions is fixed on the first start and defaults to the session's shuffle partition count.
    """
    settings = dict(STATE_SETTINGS)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # A query copies the session config when it starts, so the original settings can be restored afterwards.
    with _query_start_lock, temporary_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_path).start()


def backfill(
    build_writer: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    num_chunks: int = 3,
) -> None:
    """Replay every row of the stored tables through a streaming job that takes one stream per table.

    The rows land in chunks. After each chunk, the job resumes from its checkpoint, processes the available data and
    stops, just as it does when a scheduler triggers it every few minutes.
    """
    spark = tables[0].sparkSession
    work_dir = Folder(spark, new_scratch_path(spark, "backfill"))
    streams = []
    for table_index, table in enumerate(tables):
        chunked_df = table.selectExpr(
            "*", f"monotonically_increasing_id() % {num_chunks} AS instalment"
        )
        chunked_df.write.partitionBy("instalment").parquet(
            f"{work_dir.path}/waiting-{table_index}"
        )
        Folder(spark, f"{work_dir.path}/landed-{table_index}").create()
        streams.append(
            read_landing(spark, f"{work_dir.path}/landed-{table_index}", table.schema)
        )

    total_bytes = sum(map(input_bytes, tables))
    max_partitions = math.ceil(total_bytes / MIN_BYTES_PER_STATE_PARTITION)
    num_partitions = max(
        min(max_partitions, task_count(spark, total_bytes, BYTES_PER_TASK)), 1
    )
    writer = build_writer(*streams).trigger(availableNow=True)
    for chunk_index in range(num_chunks):
        for table_index in range(len(tables)):
            if work_dir.contains(
                staged_path := f"waiting-{table_index}/instalment={chunk_index}"
            ):
                work_dir.move(staged_path, f"landed-{table_index}/{chunk_index}")
        start(
            spark, writer, f"{work_dir.path}/checkpoint", num_partitions
        ).awaitTermination()
