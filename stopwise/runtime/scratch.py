"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import os
import threading
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stopwise.errors import ConfigurationError
from stopwise.runtime.files import Folder
from stopwise.runtime.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "STOPWISE_SCRATCH_DIR"

_lock = threading.RLock()
_run_folders: dict[str, str] = {}
_materialized: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without one. It uses the folder that the environment variable
    ``STOPWISE_SCRATCH_DIR`` names, or else its SQL warehouse.
    """
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if not folder and is_local(spark):
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    folder = folder or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return folder


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, created on first use and deleted on exit."""
    with _lock:
        shared_folder = get_shared_folder(spark)
        if shared_folder not in _run_folders:
            _run_folders[shared_folder] = Folder(spark, shared_folder).create_temporary(
                "stopwise"
            )
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(_run_folders[shared_folder])
        return _run_folders[shared_folder]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for data that is needed until the application exits."""
    return f"{get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, for truncated lineage, column pruning and accurate size statistics."""
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    with _lock:
        _materialized[materialized_df] = path
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for frame in frames:
        with _lock:
            path = _materialized.pop(frame, None)
        if path:
            Folder(frame.sparkSession, path).remove()


@contextmanager
def briefly_stored(
    frame: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on context exit so that long-running jobs don't accumulate them."""
    spark = reader or frame.sparkSession
    with Folder(spark, get_run_folder(spark)).briefly("batch") as folder:
        frame.write.parquet(f"{folder}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{folder}/rows")


def checkpoint_partitions(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving its partitions and their order."""
    get_run_folder(frame.sparkSession)
    return frame.checkpoint()
