"""Test the incremental load with synthetic change feeds."""

from __future__ import annotations

import json
from datetime import date

import pytest

from stopwise.errors import ConfigurationError, SchemaError
from stopwise.ingest.auxiliary_mappings import AUXILIARY_MAPPINGS
from stopwise.parameters import DEFAULT_WINDOW, LoadWindow
from stopwise.plans import incremental_load
from stopwise.plans.incremental_load import (
    MAPPINGS,
    catch_up,
    load_changes,
    read_quarantine,
    stored_watermark,
)
from stopwise.sources.changes import Snapshot
from stopwise.sources.core_tables import WEEKDAY_COLUMNS
from stopwise.sources.table import Table
from stopwise.sources.warehouse import SPECS
from tests.builders import at, build_change_feed
from tests.compare import rows

COUNTRY_FEED_COLUMNS = {"countries": "id BIGINT, name STRING, is_available BIGINT"}
PROMOTER_FEED_COLUMNS = {
    "promoters": "id BIGINT, name STRING, updated_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ"
}


def build_country_change(
    change_id: int, changed_at: str, country_id: int | None, name: str | None
):
    return change_id, changed_at, "countries", {"id": country_id, "name": name}


def test_load_window_excludes_watermark_and_includes_snapshot_time(spark):
    changes = [
        build_country_change(1, "2024-01-15", 1, "at the watermark"),
        build_country_change(2, "2024-01-15 00:00:00.001", 2, "just after it"),
        build_country_change(3, "2024-01-25", 3, "at the snapshot"),
        build_country_change(4, "2024-01-25 00:00:00.001", 3, "too late"),
        build_country_change(6, "2024-01-20", 4, "later in the log"),
        build_country_change(6, "2024-01-20", 4, "later in the log"),
        build_country_change(5, "2024-01-20", 4, "same millisecond"),
        build_country_change(7, "2024-01-19", 4, "delivered late"),
        build_country_change(8, "2024-01-20", None, "without id"),
        (9, "2024-01-20", "countries", None),
        (10, "2024-01-20", "unheard_of", None),
    ]
    snapshot = Snapshot(
        build_change_feed(spark, COUNTRY_FEED_COLUMNS, changes), DEFAULT_WINDOW
    )
    assert rows(snapshot.changed("countries"), "name") == [
        ("at the snapshot",),
        ("just after it",),
        ("later in the log",),
    ]
    assert rows(snapshot.index(), "row_id", "change_id", "is_changed") == [
        (1, 1, False),
        (2, 2, True),
        (3, 3, True),
        (4, 6, True),
    ]


def test_load_window_converts_to_utc_and_rejects_reversed_bounds():
    assert LoadWindow(at("2024-01-15 01:00+01:00"), at("2024-01-25")) == DEFAULT_WINDOW
    with pytest.raises(ConfigurationError):
        LoadWindow(at("2024-01-25"), at("2024-01-15"))


def test_load_is_idempotent_for_table_and_quarantine(spark, warehouse):
    changes = build_change_feed(
        spark,
        COUNTRY_FEED_COLUMNS,
        [
            build_country_change(1, "2024-01-20", 1, "Norland"),
            build_country_change(2, "2024-01-20", 2, None),
        ],
    )
    for _ in range(2):
        load_changes(warehouse, changes, DEFAULT_WINDOW, ["countries"])
    assert rows(warehouse.table("countries").read()) == [(1, "Norland", False)]
    [(target, row_id, reason, upstream_row, _)] = rows(read_quarantine(warehouse))
    assert (target, row_id, reason, json.loads(upstream_row)["change_id"]) == (
        "countries",
        2,
        "null_name",
        2,
    )
    with pytest.raises(ConfigurationError, match="older rows"):
        load_changes(
            warehouse,
            changes,
            LoadWindow(at("2024-01-15"), at("2024-01-19")),
            ["countries"],
        )


def test_failed_merge_keeps_earlier_tables_and_skips_remaining_tables(spark, warehouse):
    changes = [
        build_country_change(1, "2024-01-20", 1, "Norland"),
        (2, "2024-01-20", "promoters", {"id": 1}),
    ]
    changes = build_change_feed(
        spark,
        COUNTRY_FEED_COLUMNS | PROMOTER_FEED_COLUMNS | {"vehicles": "id BIGINT"},
        changes,
    )

    with pytest.raises(SchemaError, match="vehicles"):
        load_changes(
            warehouse, changes, DEFAULT_WINDOW, ["countries", "vehicles", "promoters"]
        )
    assert [
        warehouse.table(name).read().count() for name in ("countries", "promoters")
    ] == [1, 0]
    assert stored_watermark(warehouse, "promoters") is None

    load_changes(warehouse, changes, DEFAULT_WINDOW, ["countries", "promoters"])
    assert [
        warehouse.table(name).read().count() for name in ("countries", "promoters")
    ] == [1, 1]


def test_catch_up_resumes_from_watermark_after_failure(spark, warehouse, monkeypatch):
    versions = [
        ("2024-01-15 12:00", 1, "first"),
        ("2024-01-16 12:00", 2, "second"),
        ("2024-01-17 12:00", 1, "third"),
    ]
    changes = build_change_feed(
        spark,
        COUNTRY_FEED_COLUMNS,
        [
            build_country_change(change_id, *version)
            for change_id, version in enumerate(versions)
        ],
    )
    backfill_window = LoadWindow(at("2024-01-15"), at("2024-01-18"))
    original_publish = Table.publish

    def fail_on_second_day(table, version, notes=None):
        if notes == {"watermark": "2024-01-17T00:00:00"}:
            raise OSError("made-up outage")
        original_publish(table, version, notes)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "publish", fail_on_second_day)
        catch_up(warehouse, changes, "countries", backfill_window)
    assert stored_watermark(warehouse, "countries") == at("2024-01-16")
    assert rows(warehouse.table("countries").read(), "name") == [("first",)]

    assert len(catch_up(warehouse, changes, "countries", backfill_window)) == 2
    assert catch_up(warehouse, changes, "countries", backfill_window) == []
    loaded_rows = rows(
        incremental_load.with_load_dates(warehouse, "countries"), "name", "loaded_on"
    )
    assert loaded_rows == [("second", date(2024, 1, 17)), ("third", date(2024, 1, 18))]


SAMPLE_TIMESTAMP = at("2024-01-20 07:30:15.9")
SAMPLES = {
    "bigint": 1,
    "double": 1.5,
    "string": "text",
    "timestamp_ntz": SAMPLE_TIMESTAMP,
}

# Overrides for columns that differ between source and warehouse: upstream names, then expected stored values.
UPSTREAM_NAMES = {
    ("traffic_control_errors", "created"): "created_at",
    ("master_stops", "date_last_modification"): "data_last_modification",
    ("drivers", "first_name"): "firstname",
    ("route_rates", "type_rate"): "type_rate_id",
    ("companies", "lat"): "latitude",
    ("companies", "lng"): "longitude",
    ("reservations", "booking_id"): "ticket_id",
    **{("route_plannings", short): long for short, long in WEEKDAY_COLUMNS.items()},
}
STORED_VALUES = {
    ("master_stops", "date_creation"): at("2024-01-20"),
    ("master_stops", "date_last_modification"): at("2024-01-20"),
    ("companies", "site_id"): 8,
    ("reservations", "booking_id"): 9,
}
UPSTREAM_TYPES = {"boolean": "bigint", "int": "timestamp_ntz", "date": "timestamp_ntz"}
CONVERTED_SAMPLES = SAMPLES | {
    "boolean": True,
    "int": 27015,
    "date": SAMPLE_TIMESTAMP.date(),
}
LOOKUP_ROWS = {
    "sites": {"id": 8, "commuting_site_id": 1},
    "commuting_sites": {"id": 1},
    "tickets": {"id": 1, "route_rate_user_plan_id": 9},
    "routes_rates_user_plans": {"id": 9},
}


@pytest.mark.parametrize("target", [mapping.target for mapping in AUXILIARY_MAPPINGS])
def test_auxiliary_table_columns_are_mapped_by_name(spark, target):
    mapping = MAPPINGS[target]
    target_types = {
        field.name: field.type.simpleString() for field in SPECS[target].fields
    }
    source_types = {
        UPSTREAM_NAMES.get((target, name), name): UPSTREAM_TYPES.get(dtype, dtype)
        for name, dtype in reversed(target_types.items())
    }
    records = LOOKUP_ROWS | {
        target: {name: SAMPLES[dtype] for name, dtype in source_types.items()}
    }
    schemas = {
        name: ", ".join(f"{column} BIGINT" for column in row)
        for name, row in LOOKUP_ROWS.items()
    }
    schemas[target] = ", ".join(
        f"`{name}` {dtype}" for name, dtype in source_types.items()
    )
    changes = build_change_feed(
        spark,
        schemas,
        [
            (change_id, "2024-01-20", *record)
            for change_id, record in enumerate(records.items())
        ],
    )

    delta_df = mapping.delta(Snapshot(changes, DEFAULT_WINDOW))

    expected = [
        STORED_VALUES.get((target, name), CONVERTED_SAMPLES[dtype])
        for name, dtype in target_types.items()
    ]
    assert rows(delta_df) == [(*expected, None, None)]
