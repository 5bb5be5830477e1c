"""Integrity checks for constraints that the warehouse declares but can't enforce."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns, quoted
from stopwise.models.stop_events import IS_TRACK_MODE_SQL
from stopwise.operators.joins import union_all
from stopwise.sources.core_tables import SOURCE_TABLES
from stopwise.sources.specs import TableSpec
from stopwise.sources.warehouse import Sources


class ForeignKey(NamedTuple):
    """A column that references the id of ``parent``, or of ``other_parent`` in rows where ``other_when`` is true."""

    child: str
    column: str
    parent: str
    other_parent: str | None = None
    other_when: str = "false"


FOREIGN_KEYS = (
    ForeignKey("routes", "primary_site", "sites"),
    ForeignKey("services", "route_id", "routes"),
    ForeignKey("route_stops", "route_id", "routes"),
    ForeignKey("track_stops", "stop_id", "route_stops"),
    ForeignKey("bookings", "route_id", "routes"),
    ForeignKey("bookings", "route_stop_id", "route_stops"),
    ForeignKey("service_assignation", "service_id", "services"),
    ForeignKey("traffic_control_incidents", "service_id", "services"),
    ForeignKey("ontime", "service_id", "services"),
    ForeignKey(
        "ontime",
        "stop_id",
        "route_stops",
        other_parent="track_stops",
        other_when=IS_TRACK_MODE_SQL,
    ),
    ForeignKey("ticket_consumptions", "service_id", "services"),
    ForeignKey("ticket_consumptions", "booking_id", "bookings"),
    ForeignKey("ticket_consumptions", "route_stop_id", "route_stops"),
)


def key_report(
    sources: Sources, specs: Iterable[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Count duplicate ids, ids with conflicting rows, and rows missing a required value for each table."""
    return union_all(_check_primary_key(sources[spec.name], spec) for spec in specs)


def check_foreign_keys(
    sources: Sources, foreign_keys: Iterable[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count null references, orphan rows and distinct orphan values for each foreign key."""
    return union_all(
        _check_foreign_key(sources, foreign_key) for foreign_key in foreign_keys
    )


def _check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    # Shuffle a row hash instead of the full row. xxhash64 skips nulls, so include a null indicator for each column.
    row_hash_sql = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quoted, spec.columns))})"
    missing_required_sql = " OR ".join(
        f"{quoted(name)} IS NULL" for name in spec.required
    )
    return (
        df.select(
            "id",
            *named_columns(fingerprint=row_hash_sql, incomplete=missing_required_sql),
        )
        .groupBy("id")
        .agg(
            *named_columns(
                copies="count(*)",
                differ="min(fingerprint) <> max(fingerprint)",
                gaps="count_if(incomplete)",
            )
        )
        .agg(
            *named_columns(
                table_name=literal(spec.name),
                row_count="nvl(sum(copies), 0)",
                distinct_ids="count(id)",
                repeated_ids="count(id) FILTER (WHERE copies > 1)",
                surplus_rows="nvl(sum(copies - 1) FILTER (WHERE id IS NOT NULL), 0)",
                conflicting_ids="count(id) FILTER (WHERE differ)",
                missing_required="nvl(sum(gaps), 0)",
            )
        )
        .selectExpr("*", "repeated_ids = 0 AND missing_required = 0 AS passed")
    )


def _check_foreign_key(sources: Sources, foreign_key: ForeignKey) -> DataFrame:
    """Count null and orphan references, aggregating before the join so that a hot key is joined only once."""
    parent_keys_df = union_all(
        sources[parent].select(
            *named_columns(value="id", in_other=literal(is_other_parent), found="true")
        )
        for parent, is_other_parent in (
            (foreign_key.parent, False),
            (foreign_key.other_parent, True),
        )
        if parent
    )
    # With two parent tables, the same value may be missing from both, so avoid counting it twice.
    count_quantifier = "DISTINCT" if foreign_key.other_parent else "ALL"
    return (
        sources[foreign_key.child]
        .groupBy(
            *named_columns(
                value=quoted(foreign_key.column),
                in_other=f"nvl({foreign_key.other_when}, false)",
            )
        )
        .agg(*named_columns(rows="count(*)"))
        .join(parent_keys_df, ["value", "in_other"], "left")
        .agg(
            *named_columns(
                child_table=literal(foreign_key.child),
                child_column=literal(foreign_key.column),
                parent_table=literal(foreign_key.parent),
                row_count="nvl(sum(rows), 0)",
                null_rows="nvl(sum(rows) FILTER (WHERE value IS NULL), 0)",
                orphan_rows="nvl(sum(rows) FILTER (WHERE value IS NOT NULL AND found IS NULL), 0)",
                orphan_keys=f"count({count_quantifier} value) FILTER (WHERE found IS NULL)",
            )
        )
    )
