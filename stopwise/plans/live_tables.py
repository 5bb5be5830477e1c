"""Warehouse tables maintained by streaming jobs, which run either incrementally or as a backfill."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stopwise.errors import ConfigurationError
from stopwise.parameters import DEFAULT_PARAMETERS, ModelParameters
from stopwise.plans.incremental_load import MAPPINGS, store_watermark, stored_watermark
from stopwise.sources.changes import CHANGE_FEED
from stopwise.sources.warehouse import SPECS, Sources, Warehouse
from stopwise.streaming import operations, runner, upstream

LATE_MINUTES = 5

_BYPASSED_FOLDER = "live/bypassed_boardings"


def _select_schema(table: str, columns: Sequence[str]) -> dict[str, StructType]:
    return {table: StructType([SPECS[table].schema[name] for name in columns])}


_SCAN_SCHEMAS = _select_schema("ticket_consumptions", operations.SCAN_COLUMNS)
_EVENT_SCHEMAS = _select_schema("ontime", operations.EVENT_COLUMNS)

# Streaming source tables and their read schemas for each ``LiveTables`` job, in argument order.
STREAMED_INPUTS: Mapping[str, Mapping[str, StructType | str]] = {
    "assignments": {CHANGE_FEED: upstream.ASSIGNMENT_FEED_SCHEMA},
    "incidents": {CHANGE_FEED: upstream.INCIDENT_FEED_SCHEMA},
    "service_boardings": _SCAN_SCHEMAS,
    "route_punctuality": _EVENT_SCHEMAS,
    "driver_history": _select_schema("services", operations.SERVICE_COLUMNS),
    "bypassed_boardings": _EVENT_SCHEMAS | _SCAN_SCHEMAS,
}


@dataclass(frozen=True)
class LiveTables:
    """A warehouse's streaming jobs. They join the static tables in ``fixed``, and all but one write under ``live/``.

    Live tables are sorted by id or date so that recent rows, which micro-batches update, are clustered in few files.
    """

    warehouse: Warehouse
    fixed: Sources
    parameters: ModelParameters = DEFAULT_PARAMETERS
    first_watermark: datetime | None = None

    def assignments(self, changes: DataFrame) -> DataStreamWriter:
        """Upsert changes since the stored watermark directly into ``service_assignation``.

        If no watermark is stored, ``first_watermark`` (the time up to which the table is complete) is required and saved.
        """
        name = "service_assignation"
        if stored_watermark(self.warehouse, name) is None:
            if self.first_watermark is None:
                raise ConfigurationError(
                    f"the first start needs a watermark: the time up to which {name} is complete"
                )
            store_watermark(self.warehouse, name, self.first_watermark)
        watermark = stored_watermark(self.warehouse, name)
        return upstream.upsert_changes(
            changes, MAPPINGS[name], self.warehouse.table(name), watermark
        )

    def incidents(self, changes: DataFrame) -> DataStreamWriter:
        """Maintain the active incident codes per service."""
        versions_table = self.warehouse.table("live/incident_versions", ["id"])
        incidents_table = self.warehouse.table("live/incidents", ["service_id"])
        return upstream.maintain_live_incidents(
            changes, versions_table, incidents_table, self.parameters
        )

    def service_boardings(self, scans: DataFrame) -> DataStreamWriter:
        """Maintain scan and boarding counts per service."""
        table = self.warehouse.table("live/service_boardings", ["service_id"])
        return operations.maintain_service_boardings(scans, table, self.parameters)

    def route_punctuality(self, events: DataFrame) -> DataStreamWriter:
        """Maintain daily delay and bypassed-stop metrics per route."""
        table = self.warehouse.table(
            "live/route_punctuality", ["service_date", "route_id"]
        )
        return operations.maintain_route_punctuality(
            events, self.fixed["services"], table, LATE_MINUTES
        )

    def driver_history(self, services: DataFrame) -> DataStreamWriter:
        """Maintain daily look-back features per driver."""
        table = self.warehouse.table(
            "live/driver_history", ["service_date", "driver_id"]
        )
        return operations.maintain_driver_history(
            services, self.fixed["service_assignation"], table, self.parameters
        )

    def bypassed_boardings(
        self, events: DataFrame, scans: DataFrame
    ) -> DataStreamWriter:
        """Append each boarding at a stop that was reported as bypassed."""
        folder = f"{self.warehouse.root}/{_BYPASSED_FOLDER}"
        return operations.append_bypassed_boardings(
            events, scans, self.fixed["track_stops"], folder, self.parameters
        )

    def read(self, job: str) -> DataFrame:
        """Read the current contents of a job's output table."""
        if job == "bypassed_boardings":
            return operations.read_bypassed_boardings(
                self.warehouse.spark, f"{self.warehouse.root}/{_BYPASSED_FOLDER}"
            )
        return self.warehouse.table(
            "service_assignation" if job == "assignments" else f"live/{job}"
        ).read()

    def catch_up(self, job: str, landing_dir: str) -> None:
        """Resume a job from its checkpoint, process the new files in ``<landing_dir>/<table>``, and stop."""
        spark = self.warehouse.spark
        inputs = STREAMED_INPUTS[job]
        streams = (
            runner.read_landing(spark, f"{landing_dir}/{table}", schema)
            for table, schema in inputs.items()
        )
        writer = getattr(self, job)(*streams).trigger(availableNow=True)
        runner.start(
            spark, writer, f"{self.warehouse.root}/checkpoints/{job}"
        ).awaitTermination()

    def backfill(self, job: str, export_dir: str) -> None:
        """Run a job from scratch over a full export."""
        spark = self.warehouse.spark
        inputs = STREAMED_INPUTS[job]
        tables = (
            spark.read.schema(schema).parquet(f"{export_dir}/{table}.parquet")
            for table, schema in inputs.items()
        )
        runner.backfill(getattr(self, job), *tables)
