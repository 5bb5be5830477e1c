"""Tests comparing every query expressible in SQL against its reference definition in DuckDB."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow as pa
import pytest

from stopwise.checks import queries as checks
from stopwise.definitions import (
    load_definition,
    load_post_load_definition,
    list_definition_files,
)
from stopwise.exploration import queries as exploration
from stopwise.ingest import queries as ingest
from stopwise.models import queries as models
from stopwise.models.graph import SERVICE_FEATURE_COLUMNS, Models
from stopwise.parameters import DEFAULT_WINDOW
from stopwise.reports import queries as reports
from stopwise.scoring import queries as scoring
from stopwise.scoring.entities import SERVICES
from stopwise.scoring.linear import linear_scores
from stopwise.sources.warehouse import open_tables
from stopwise.streaming import queries as streaming
from tests.compare import assert_same_rows, connect_duckdb

PACKAGES = {
    module.__package__: module
    for module in (checks, exploration, ingest, models, reports, scoring, streaming)
}


def iter_query_definitions() -> Iterator[tuple[Callable, str]]:
    yield models.refresh_service_stops, load_post_load_definition("service_stops")
    yield scoring.nightly_refresh, load_post_load_definition("score_services")
    for name, path in list_definition_files().items():
        query_module = PACKAGES.get(f"stopwise.{path.parents[1].name}")
        query_name = name.replace("merged_traffic_control_", "upsert_").replace(
            "merged_", "upsert_"
        )
        if hasattr(query_module, query_name):
            yield getattr(query_module, query_name), load_definition(name)


STATEMENTS = dict(iter_query_definitions())


@pytest.fixture(scope="module")
def results(spark, export, request):
    """Yield a future per selected query, run concurrently because none saturates the cores on such small tables."""
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, export).toArrow(), query)
        for query in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_definition(export, results, query):
    expected = connect_duckdb(export).sql(STATEMENTS[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)


def test_counted_once_features_match_standard_definition_on_cleaned_tables(
    spark, export
):
    conn = connect_duckdb(export)
    table_filters = {
        "service_assignation": """status = 1
            QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY modified DESC NULLS LAST, id DESC) = 1""",
        "traffic_control_incidents": "traffic_control_incident_code IN (2, 3, 4, 5, 6, 7, 11)",
    }
    for name, predicate in table_filters.items():
        conn.sql(f"CREATE TABLE tidy_{name} AS FROM {name} WHERE {predicate}")
        conn.sql(f"CREATE OR REPLACE VIEW {name} AS FROM tidy_{name}")
    expected = conn.sql(load_definition("features_service")).to_arrow_table()
    assert_same_rows(models.features_service_counted_once(spark, export), expected)


def test_daily_catch_up_matches_ten_sequential_upserts(spark, export):
    conn = connect_duckdb(export)
    conn.sql(
        "CREATE TABLE stored AS SELECT *, CAST(NULL AS DATE) AS loaded_on FROM services"
    )
    for window in DEFAULT_WINDOW.split(timedelta(days=1)):
        changes_sql = load_definition("changed_services").replace(
            "2024-01-25", str(window.snapshot)
        )
        changes_sql = changes_sql.replace("2024-01-15", str(window.watermark))
        loaded_on_expr = f"DATE '{window.snapshot.date()}' AS loaded_on"
        updates_sql = f"SELECT * EXCLUDE (reason), {loaded_on_expr} FROM ({changes_sql}) WHERE reason IS NULL"
        conn.sql(f"CREATE OR REPLACE TABLE fresh AS {updates_sql}")
        conn.sql(
            "DELETE FROM stored WHERE id IN (SELECT id FROM fresh); INSERT INTO stored BY NAME FROM fresh"
        )
    assert_same_rows(
        ingest.upsert_daily_catch_up(spark, export),
        conn.sql("FROM stored").to_arrow_table(),
    )


def test_stored_model_counts_are_reconciled_against_merged_sources(spark, export):
    conn = connect_duckdb(export)
    for name in ("service_enriched", "ontime_resolved"):
        conn.sql(f"CREATE TABLE stored_{name} AS {load_definition(name)}")
    for name in ("valid_services", "ontime_resolved", "service_incident_lists"):
        conn.sql(f"CREATE TABLE new_{name} AS {load_post_load_definition(name)}")
    for name in ("ontime", "routes", "sites"):
        conn.sql(f"CREATE TABLE new_{name} AS {load_definition(f'merged_{name}')}")
    expected = conn.sql(
        """WITH valid AS (SELECT DISTINCT service_id, timestamp AS day FROM new_valid_services),
        counted (model, side, day) AS (
            SELECT 'service_enriched', 'raw', day FROM valid
            UNION ALL SELECT 'service_enriched', 'expected', timestamp FROM new_valid_services
            UNION ALL SELECT 'service_enriched', 'stored', timestamp FROM stored_service_enriched AS own
                JOIN new_routes ON new_routes.id = route_id JOIN new_sites ON new_sites.id = primary_site
                LEFT JOIN new_service_incident_lists AS incidents ON service_id = own.id
                WHERE new_sites.country_id = 73 AND NOT circular
                    AND NOT contains(coalesce(incidents.traffic_control_incident_code, ''), '11')
            UNION ALL SELECT 'ontime_resolved', 'raw', day FROM valid JOIN new_ontime USING (service_id)
            UNION ALL SELECT 'ontime_resolved', 'expected', day FROM valid JOIN new_ontime_resolved USING (service_id)
            UNION ALL SELECT 'ontime_resolved', 'stored', day FROM valid JOIN stored_ontime_resolved USING (service_id))
        SELECT model, strftime(day, '%Y-%m') AS year_month, count(*) FILTER (side = 'raw') AS raw_count,
            count(*) FILTER (side = 'stored') AS stored_count, count(*) FILTER (side = 'expected') AS expected_count,
            stored_count - raw_count AS difference, stored_count <> expected_count AS is_stale
        FROM counted GROUP BY model, year_month"""
    ).to_arrow_table()
    assert set(expected["is_stale"].to_pylist()) == {False, True}
    assert_same_rows(checks.check_stored_models(spark, export), expected)


def test_as_of_report_aggregates_models_for_each_parameter_set(spark, export):
    conn, expected = connect_duckdb(export), []
    for params in reports.COMPARISON_PARAMETERS:
        model_graph = Models(open_tables(spark, export), params)
        scored_df = linear_scores(
            model_graph.features_service, SERVICES.weights, SERVICE_FEATURE_COLUMNS
        )
        conn.register("past", scored_df.toArrow())
        conn.register("coming", model_graph.features_future_service.toArrow())
        summary_sql = f"""
            SELECT TIMESTAMP '{params.now}' AS as_of, country AS country_id, count(service_id) AS past_rows,
                count(*) FILTER (recent) AS last_month_rows,
                (SELECT count(*) FROM coming WHERE coming.country_id = country) AS future_rows,
                avg(score_global) AS mean_score, avg(score_global) FILTER (recent) AS last_month_mean_score,
                avg(perc_stop_on_time_driver) AS past_driver_punctuality,
                (SELECT avg(num_past_services_driver) FROM coming WHERE coming.country_id = country)
                    AS future_driver_experience
            FROM (SELECT unnest({list(params.countries)}) AS country) LEFT JOIN (
                SELECT *, driver_id + operator_id + hour_of_day IS NOT NULL
                    AND timestamp >= '{params.now.replace(year=2023, month=12)}' AS recent
                FROM past) AS scored ON scored.country_id = country
            GROUP BY country"""
        expected.append(conn.sql(summary_sql).to_arrow_table())
    assert_same_rows(reports.report_as_of(spark, export), pa.concat_tables(expected))
