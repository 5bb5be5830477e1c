"""Streaming jobs for ticket scans, stop events and finished services.

Records can arrive days late or more than once, so streams are deduplicated by id without watermarks. Each micro-batch
idempotently upserts only the result rows that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stopwise.functions.expressions import flag, named_columns, is_in
from stopwise.functions.times import at_time_of_day, whole_minutes
from stopwise.models.history import DRIVER_SERVICE_FEATURES
from stopwise.models.passengers import IS_BOARDING_SQL, boarded_at_stop_sql
from stopwise.models.service_features import IS_PLAY_PRESSED_SQL
from stopwise.models.stop_events import IS_TRACK_MODE_SQL
from stopwise.operators.joins import filter_by_key_range
from stopwise.operators.look_back import with_lookback_sums
from stopwise.parameters import ModelParameters
from stopwise.runtime.scratch import briefly_stored
from stopwise.sources.table import Table
from stopwise.streaming.runner import each_id_once, for_each_batch

SCAN_COLUMNS = (
    "id",
    "service_id",
    "timestamp",
    "error",
    "route_stop_id",
    "distance_route_stop",
)
EVENT_COLUMNS = (
    "id",
    "service_id",
    "mode",
    "stop_id",
    "arrivaltime",
    "bypassed",
    "stop_departure_hour",
)
SERVICE_COLUMNS = ("id", "timestamp", "status", "error_type")
BYPASSED_BOARDINGS = {
    "ontime_id": "BIGINT",
    "boarding_id": "BIGINT",
    "service_id": "BIGINT",
    "route_stop_id": "BIGINT",
    "arrivaltime": "TIMESTAMP_NTZ",
    "boarding_timestamp": "TIMESTAMP_NTZ",
}

# Salt each stop's scans to spread them across state partitions; the much rarer bypasses are replicated to every bucket.
SCAN_SALT_BUCKETS = 8

_BATCH_ID_KEY = "batch"


def maintain_service_boardings(
    scans: DataFrame, table: Table, parameters: ModelParameters
) -> DataStreamWriter:
    """Maintain scan counts, boarding counts, and first and last boarding times per service."""
    totals = (
        scans.filter("service_id IS NOT NULL")
        .transform(each_id_once)
        .groupBy("service_id")
        .agg(
            *named_columns(
                scan_count="count(*)",
                passengers_boarded=f"count_if({IS_BOARDING_SQL})",
                boarded_in_place=f"count_if({IS_BOARDING_SQL} AND {boarded_at_stop_sql('distance_route_stop', parameters)})",
                first_boarding=f"min(if({IS_BOARDING_SQL}, timestamp, NULL))",
                last_boarding=f"max(if({IS_BOARDING_SQL}, timestamp, NULL))",
            )
        )
    )
    table.create_if_missing(totals.schema)
    return for_each_batch(
        totals, lambda updates, _: table.merge(updates, ["service_id"])
    )


def maintain_route_punctuality(
    events: DataFrame, services: DataFrame, table: Table, late_minutes: int
) -> DataStreamWriter:
    """Maintain total, late and bypassed stop event counts and the mean delay per route and day.

    A streaming join can't split a skewed service key, so each micro-batch is joined separately and added to the
    stored totals.
    """
    key = ["route_id", "service_date"]
    service_routes = services.filter("departure_timestamp IS NOT NULL").selectExpr(
        "id AS service_id", "route_id", "date(departure_timestamp) AS service_date"
    )
    delay = whole_minutes(
        at_time_of_day("service_date", "stop_departure_hour"), "arrivaltime"
    )
    metrics = {
        "event_count": "1",
        "timed_count": flag(f"{delay} IS NOT NULL"),
        "late_count": flag(f"{delay} >= {late_minutes}"),
        "bypassed_count": flag("bypassed"),
        "total_delay_mins": delay,
    }

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*key).agg(
            *named_columns(**{name: f"sum({name})" for name in metrics})
        )
        return totals.selectExpr(
            "*", "try_divide(total_delay_mins, timed_count) AS mean_delay_mins"
        )

    def compute_totals(events_df: DataFrame, services_df: DataFrame) -> DataFrame:
        return aggregate_metrics(
            events_df.join(services_df, "service_id").select(
                *key, *named_columns(**metrics)
            )
        )

    def process_batch(new_events: DataFrame, batch_id: int) -> None:
        if _is_new_batch(batch_id, table):
            with briefly_stored(
                compute_totals(
                    new_events,
                    filter_by_key_range(
                        service_routes, new_events.select("service_id")
                    ),
                )
            ) as deltas:
                existing_totals = filter_by_key_range(
                    table.read(), deltas.select(*key)
                ).join(deltas, key, "left_semi")
                table.merge(
                    aggregate_metrics(existing_totals.unionByName(deltas)),
                    key,
                    {_BATCH_ID_KEY: batch_id},
                )

    table.create_if_missing(compute_totals(events, service_routes).schema)
    return for_each_batch(each_id_once(events), process_batch)


def maintain_driver_history(
    services: DataFrame,
    assignments: DataFrame,
    table: Table,
    parameters: ModelParameters,
) -> DataStreamWriter:
    """Maintain daily duty counts and lookback features per driver.

    A late-arriving service also updates the driver's subsequent days. Each micro-batch looks up assignments only for
    its own services and rewrites only the rows from each driver's earliest affected date onward.
    """
    key = ["driver_id", "service_date"]
    count_columns = ["duty_count", "pressed_count"]
    finished = each_id_once(
        services.filter(
            f"timestamp IS NOT NULL AND {is_in('status', parameters.past_statuses)}"
        )
    )
    finished = finished.select(
        *named_columns(
            service_id="id", service_date="date(timestamp)", pressed=IS_PLAY_PRESSED_SQL
        )
    )
    driver_assignments = assignments.filter("driver IS NOT NULL").selectExpr(
        "service_id", "driver AS driver_id"
    )

    def build_duties(services_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
        duties = services_df.join(assignments_df, "service_id")
        return duties.select(
            *key, *named_columns(duty_count="1", pressed_count="pressed")
        )

    def compute_features(duties: DataFrame) -> DataFrame:
        daily_counts = duties.groupBy(*key).agg(
            *named_columns(**{name: f"sum({name})" for name in count_columns})
        )
        sums = with_lookback_sums(
            daily_counts,
            *key,
            days=parameters.look_back_days,
            recent=count_columns,
            earlier=["duty_count"],
        )
        return sums.select(
            *key, *count_columns, *named_columns(**DRIVER_SERVICE_FEATURES)
        )

    def process_batch(new_services: DataFrame, batch_id: int) -> None:
        if _is_new_batch(batch_id, table):
            new_duties = build_duties(
                new_services,
                filter_by_key_range(
                    driver_assignments, new_services.select("service_id")
                ),
            )
            affected_drivers = new_duties.groupBy("driver_id").agg(
                *named_columns(first_new_day="min(service_date)")
            )
            existing_counts = (
                table.read()
                .select(*key, *count_columns)
                .join(affected_drivers, "driver_id", "left_semi")
            )
            features = compute_features(existing_counts.unionByName(new_duties)).join(
                affected_drivers, "driver_id"
            )
            with briefly_stored(
                features.filter("service_date >= first_new_day").drop("first_new_day")
            ) as updates:
                table.merge(updates, key, {_BATCH_ID_KEY: batch_id})

    table.create_if_missing(
        compute_features(build_duties(finished, driver_assignments)).schema
    )
    return for_each_batch(finished, process_batch)


def append_bypassed_boardings(
    events: DataFrame,
    scans: DataFrame,
    track_stops: DataFrame,
    path: str,
    parameters: ModelParameters,
) -> DataStreamWriter:
    """Join bypassed stop events to boardings at the same stop and append each match to Parquet exactly once.

    The output is append-only, so Spark's built-in file sink is sufficient. Spark readers see only committed batches.
    """
    bypasses = (
        events.filter("bypassed")
        .transform(each_id_once)
        .join(
            track_stops.selectExpr("id AS stop_id", "stop_id AS track_route_stop"),
            "stop_id",
            "left",
        )
        .select(
            "service_id",
            "arrivaltime",
            *named_columns(
                ontime_id="id",
                route_stop_id=f"if({IS_TRACK_MODE_SQL}, track_route_stop, stop_id)",
            ),
            *named_columns(salt=f"explode(sequence(0L, {SCAN_SALT_BUCKETS - 1}))"),
        )
    )
    boardings = (
        scans.filter(
            f"{IS_BOARDING_SQL} AND {boarded_at_stop_sql('distance_route_stop', parameters)}"
        )
        .transform(each_id_once)
        .select(
            "service_id",
            "route_stop_id",
            *named_columns(
                boarding_id="id",
                boarding_timestamp="timestamp",
                salt=f"pmod(xxhash64(id), {SCAN_SALT_BUCKETS})",
            ),
        )
    )
    matches = bypasses.join(boardings, ["service_id", "route_stop_id", "salt"]).select(
        *BYPASSED_BOARDINGS
    )
    return matches.writeStream.format("parquet").option("path", path)


def read_bypassed_boardings(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows committed by ``append_bypassed_boardings``. The result may be empty."""
    return spark.read.schema(
        ", ".join(map(" ".join, BYPASSED_BOARDINGS.items()))
    ).parquet(path)


def _is_new_batch(batch_id: int, table: Table) -> bool:
    """Return whether ``batch_id`` is newer than the table's last committed batch, so replays aren't double-counted."""
    return batch_id > table.latest().notes.get(_BATCH_ID_KEY, -1)
