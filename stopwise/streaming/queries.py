"""Entry points that backfill a streaming job from the export in ``folder`` and return its output table when done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopwise.parameters import DEFAULT_WINDOW
from stopwise.plans.live_tables import LiveTables
from stopwise.sources.warehouse import Warehouse, open_tables


def stream_upsert_assignations(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the upstream changes made after the export and return the assignment table."""
    export = open_tables(spark, folder, verify=True)
    warehouse = Warehouse.temporary(spark).copy_from(export, ["service_assignation"])
    live_tables = LiveTables(
        warehouse, export, first_watermark=DEFAULT_WINDOW.watermark
    )
    live_tables.backfill("assignments", folder)
    return live_tables.read("assignments")


def stream_live_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Track each service's active incident codes as incidents are created, soft-deleted and restored."""
    return _backfill_and_read(spark, folder, "incidents")


def stream_service_boardings(spark: SparkSession, folder: str) -> DataFrame:
    """Count scans and boardings per service from the ticket scan stream."""
    return _backfill_and_read(spark, folder, "service_boardings")


def stream_route_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays and bypassed stops per route and day from the stop event stream."""
    return _backfill_and_read(spark, folder, "route_punctuality").drop(
        "total_delay_mins"
    )


def stream_driver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver's daily duty count, experience and recent app usage from the stream of finished services."""
    return _backfill_and_read(spark, folder, "driver_history").select(
        "driver_id",
        "service_date",
        "duty_count",
        "num_past_services_driver",
        "perc_pressed_play_driver",
    )


def stream_bypassed_boardings(spark: SparkSession, folder: str) -> DataFrame:
    """Find boardings at stops reported as bypassed, using a stream-stream join."""
    return _backfill_and_read(spark, folder, "bypassed_boardings")


def _backfill_and_read(spark: SparkSession, folder: str, job: str) -> DataFrame:
    live_tables = LiveTables(Warehouse.temporary(spark), open_tables(spark, folder))
    live_tables.backfill(job, folder)
    return live_tables.read(job)
