"""Builders for small test tables. All rows are synthetic, and omitted columns default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopwise.functions.times import epoch_millis
from stopwise.runtime.session import create_small_dataframe
from stopwise.sources.changes import feed_schema
from stopwise.sources.warehouse import SPECS, Sources

at = datetime.fromisoformat

SITE = {"id": 1, "name": "Plant", "country_id": 73}
ROUTE = {"id": 1, "primary_site": 1, "circular": False}


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from ``records`` using the named table's declared schema."""
    spec = SPECS[name]
    return create_small_dataframe(
        spark,
        ([record.get(column) for column in spec.columns] for record in records),
        spec.schema.toNullable(),
    )


def sources(
    spark: SparkSession, **records_by_table: Iterable[Mapping[str, object]]
) -> Sources:
    """Build sources from the given records, defaulting to one site, one route and otherwise empty tables."""
    records_by_table = {"sites": [SITE], "routes": [ROUTE]} | records_by_table
    return Sources(lambda name: table(spark, name, records_by_table.get(name, [])))


def service(
    service_id: int, day: str = "2023-06-01", **columns: object
) -> dict[str, object]:
    """Build a record for a completed service departing at 08:00, with ``columns`` overriding the defaults."""
    timestamps = {"timestamp": at(day), "departure_timestamp": at(day).replace(hour=8)}
    return {
        "id": service_id,
        "route_id": 1,
        "status": 40,
        "provider": 1,
        **timestamps,
    } | columns


def build_change_feed(
    spark: SparkSession,
    columns: Mapping[str, str],
    changes: Iterable[tuple[int, str, str, Mapping]],
) -> DataFrame:
    """Build a change feed from (change_id, commit time, upstream table, row) tuples and each table's column DDL."""
    schema = StructType.fromDDL(feed_schema(**columns))
    records = (
        [
            change_id,
            name,
            {"source_timestamp": epoch_millis(at(commit_time))},
            *map({name: row}.get, columns),
        ]
        for change_id, commit_time, name, row in changes
    )
    return create_small_dataframe(spark, records, schema)
