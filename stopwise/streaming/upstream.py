"""Streaming jobs on the upstream CDC feed. Results are unaffected by out-of-order or duplicate events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stopwise.functions.aggregates import sorted_text_list
from stopwise.functions.expressions import named_columns
from stopwise.functions.times import epoch_millis
from stopwise.ingest.mapping import TableMapping, get_accepted_rows
from stopwise.models.incidents import contains_code, live
from stopwise.operators.joins import skew_lookup_join, union_all, filter_by_key_range
from stopwise.parameters import ModelParameters
from stopwise.runtime.scratch import briefly_stored
from stopwise.sources.changes import feed_schema, get_row_versions
from stopwise.sources.table import Table
from stopwise.streaming.runner import for_each_batch

ASSIGNMENT_FEED_SCHEMA = feed_schema(
    providers_services="""id BIGINT, providers_id BIGINT, vehicles_id BIGINT, drivers_id BIGINT, services_id BIGINT,
        status BIGINT, created TIMESTAMP_NTZ, modified TIMESTAMP_NTZ"""
)
INCIDENT_FEED_SCHEMA = feed_schema(
    traffic_control_incidents="""id BIGINT, service_id BIGINT, traffic_control_incident_code_id BIGINT,
        deleted_at TIMESTAMP_NTZ"""
)


def upsert_changes(
    changes: DataFrame, mapping: TableMapping, table: Table, since: datetime
) -> DataStreamWriter:
    """Upsert the changes after ``since`` into ``table``. The mapping must not use lookups or reject rows."""
    recent_df = get_row_versions(changes, mapping.upstream).filter(
        f"source_timestamp > {epoch_millis(since)}"
    )
    return for_each_batch(
        _newest(recent_df),
        lambda df, _: table.merge(
            get_accepted_rows(mapping.convert(df)), table.spec.key
        ),
    )


def maintain_live_incidents(
    changes: DataFrame,
    incidents_table: Table,
    summary_table: Table,
    parameters: ModelParameters,
) -> DataStreamWriter:
    """Upsert the latest incident versions and maintain a summary with one row per service that has live incidents.

    An incident can be reassigned, so each micro-batch recomputes both the current and the previous services of its
    incidents. ``incidents_table`` is merged last so that a retried batch can still read the previous versions.
    """

    def aggregate_by_service(df: DataFrame) -> DataFrame:
        return (
            live(df)
            .groupBy("service_id")
            .agg(
                *named_columns(
                    live_incidents="count(*)",
                    codes=sorted_text_list("traffic_control_incident_code_id"),
                )
            )
            .select(
                "*",
                *named_columns(
                    is_excluded=contains_code(
                        parameters.incidents.excluding, parameters, "codes"
                    )
                ),
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = incidents_table.read()
        affected_df = union_all(
            [
                batch_df,
                filter_by_key_range(existing_df, batch_df.select("id")).join(
                    batch_df, "id", "left_semi"
                ),
            ]
        )
        with briefly_stored(
            affected_df.select("service_id").filter("service_id IS NOT NULL").distinct()
        ) as keys_df:
            current_df = union_all(
                [
                    batch_df,
                    filter_by_key_range(existing_df, keys_df).join(
                        batch_df, "id", "left_anti"
                    ),
                ]
            )
            summary_table.replace_keys(
                keys_df,
                aggregate_by_service(
                    skew_lookup_join(current_df, keys_df, "service_id", "left_semi")
                ),
            )
        incidents_table.merge(batch_df, ["id"])

    latest_df = _newest(get_row_versions(changes, "traffic_control_incidents"))
    incidents_table.create_if_missing(latest_df.schema)
    summary_table.create_if_missing(aggregate_by_service(incidents_table.read()).schema)
    return for_each_batch(latest_df, process_batch)


def _newest(row_versions: DataFrame) -> DataFrame:
    """Return the latest version per ID. It is kept in streaming state, so late older versions can't overwrite it."""
    latest_df = row_versions.groupBy("id").agg(
        *named_columns(newest="max_by(struct(*), struct(source_timestamp, change_id))")
    )
    return latest_df.select("newest.*")
