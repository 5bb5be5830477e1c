"""Test models, mappings and checks against their reference SQL on a fuzzed export that still meets its data contract.

Any optional value may be null, copied from another row, or out of range. Some tables contain duplicate rows, and all
rows are shuffled. The edge-case values are synthetic and deliberately corrupted.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stopwise.checks import queries as checks
from stopwise.definitions import load_definition
from stopwise.ingest.mapping import get_accepted_rows
from stopwise.models.graph import Models
from stopwise.models.incidents import INCIDENT_CODE_COLUMN
from stopwise.parameters import DEFAULT_WINDOW
from stopwise.plans.incremental_load import MAPPINGS
from stopwise.plans.model_build import SUBJECT_KEYS
from stopwise.reports import queries as reports
from stopwise.sources.changes import CHANGE_FEED, Snapshot
from stopwise.sources.core_tables import SOURCE_TABLES
from stopwise.sources.seeds import CITY_COORDINATES
from stopwise.sources.warehouse import open_tables
from tests.builders import at
from tests.compare import assert_same_rows, connect_duckdb, rows

REQUIRED_COLUMNS = {
    spec.name: spec.required for spec in (*SOURCE_TABLES, CITY_COORDINATES)
}
REQUIRED_COLUMNS[CHANGE_FEED] = ["change_id", "source_table"]
TABLES_WITH_DUPLICATES = (
    "traffic_control_incidents",
    "ontime",
    "ticket_consumptions",
    CHANGE_FEED,
)

EDGE_CASE_VALUES = {
    pa.int64(): [0, -1, 1, 2, 3, -11, 40, 73, 10**7],
    pa.int32(): [-5, 0, 86_400, 200_000],
    pa.float64(): [0.0, -0.0, 91.0, 100.0, -181.0],
    pa.string(): [
        "",
        " 7 ",
        "a,b",
        "\U0001f68c",
        "～",
        "track ",
        "01",
        "1\n",
        "25:00:00",
        "x'y\\",
        '{"tracking":true,',
    ],
    pa.timestamp("us"): [
        at(text)
        for text in (
            "1969-12-31 23:59:59.5",
            "2023-03-26 02:30",
            "2023-05-15",
            "2099-01-01",
        )
    ],
}


def inject_edge_case_values(
    records: list[dict], fields: list[pa.Field], rng: random.Random
) -> None:
    for field in fields:
        if pa.types.is_struct(field.type):
            inject_edge_case_values(
                [record[field.name] for record in records if record[field.name]],
                list(field.type),
                rng,
            )
        existing_values = [record[field.name] for record in records]
        for record in rng.sample(records, len(records) // 10):
            record[field.name] = rng.choice(
                rng.choice(
                    [
                        [None],
                        existing_values,
                        EDGE_CASE_VALUES.get(field.type, existing_values),
                    ]
                )
            )


@pytest.fixture(scope="module")
def odd_export(export, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(7)
    for name, required in REQUIRED_COLUMNS.items():
        table = pq.read_table(f"{export}/{name}.parquet")
        records = list(
            {record[required[0]]: record for record in table.to_pylist()}.values()
        )
        inject_edge_case_values(
            records,
            [field for field in table.schema if field.name not in required],
            rng,
        )
        # A single exclusion incident with a null service_id would empty the passenger list, leaving nothing to compare.
        records = [
            record
            for record in records
            if record.get(INCIDENT_CODE_COLUMN) != 11
            or record["service_id"] is not None
        ]
        if name in TABLES_WITH_DUPLICATES:
            records += rng.choices(records, k=len(records) // 10) + [
                rng.choice(records)
            ] * (len(records) // 2)
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def expected(odd_export):
    return lambda name: connect_duckdb(odd_export).sql(load_definition(name))


@pytest.fixture(scope="module")
def models(spark, odd_export):
    return Models(open_tables(spark, odd_export))


@pytest.mark.parametrize("model", SUBJECT_KEYS)
def test_model_matches_reference_sql_without_broadcasts(
    models, expected, without_broadcasts, model
):
    expected_table = expected(model).to_arrow_table()
    assert expected_table.num_rows > 0
    assert_same_rows(getattr(models, model), expected_table)


@pytest.mark.parametrize("spec", SOURCE_TABLES, ids=lambda spec: spec.name)
def test_mapping_matches_reference_sql(models, expected, spec):
    delta_df = MAPPINGS[spec.name].delta(
        Snapshot(models.sources[CHANGE_FEED], DEFAULT_WINDOW)
    )
    expected_table = expected(f"changed_{spec.name}").to_arrow_table()
    assert rows(delta_df, "id", "reason") == rows(expected_table, "id", "reason")
    assert_same_rows(
        get_accepted_rows(delta_df),
        expected_table.filter(expected_table["reason"].is_null()).select(spec.columns),
    )


@pytest.mark.parametrize(
    "query",
    [
        checks.check_references,
        checks.check_primary_keys,
        checks.coerce_ontime_positions,
        checks.incident_match_audit,
        reports.punctuality_by_country,
        reports.reconstruct_stop_schedule,
    ],
)
def test_check_or_report_matches_reference_sql(spark, odd_export, expected, query):
    assert_same_rows(
        query(spark, odd_export), expected(query.__name__).to_arrow_table()
    )
