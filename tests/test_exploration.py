"""Test exploration queries and approximate reports on a full export against brute-force results and held-out data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from stopwise.exploration import queries
from stopwise.exploration.frame import (
    CATEGORICAL_FEATURES,
    KEY_COLUMN,
    CATEGORICAL_AND_TARGET_COLUMNS,
    NUMERIC_FEATURES,
    TARGET_COLUMNS,
)
from stopwise.exploration.prediction import predict_outcomes
from stopwise.exploration.study import Z_SCORE_COLUMNS, Study
from stopwise.functions.geo import EARTH_RADIUS_M
from stopwise.models.graph import Models
from stopwise.parameters import DEFAULT_PARAMETERS
from stopwise.plans.exploration_report import explore_services, report_table
from stopwise.plans.model_build import model_table
from stopwise.reports import queries as reports
from stopwise.runtime.scratch import materialize
from stopwise.scoring.entities import SERVICES
from stopwise.scoring.history import ScoreHistory
from stopwise.scoring.linear import linear_scores
from stopwise.sources.warehouse import open_tables
from tests import brute_force
from tests.compare import connect_duckdb, rows

NOW = DEFAULT_PARAMETERS.now

# Expected output columns per query; an asterisk marks a key column.
COLUMNS = {
    queries.neighbourhood_embeddings: "feature_set* assignation_id* service_id x y",
    queries.intersection_union_embeddings: "feature_set* assignation_id* service_id x y",
    queries.neighbourhood_clusters: "assignation_id* service_id x y cluster is_core",
    queries.linear_embeddings: "feature_set* assignation_id* service_id x y",
    queries.explore_services: "assignation_id* service_id x y cluster is_core score_global",
    queries.numeric_neighbours: "assignation_id* rank* neighbour_id distance",
    queries.dice_neighbours: "assignation_id* rank* neighbour_id distance",
    queries.outcome_map: "feature_set* target* cell_x* cell_y* good_count bad_count unknown_count",
    queries.feature_map: "column_name* cell_x* cell_y* category* row_count minimum mean maximum",
    queries.cluster_sizes: "cluster* row_count core_count",
    queries.cluster_score_histograms: "cluster* bin* bin_low bin_high row_count median",
    queries.cluster_numeric_profiles: "cluster* column_name* row_count minimum q1 median q3 maximum",
    queries.cluster_category_profiles: "cluster* column_name* category* row_count percent",
    queries.gower_distance_histogram: "bin* bin_low bin_high share",
    queries.gower_density_clusters: "assignation_id* service_id cluster cluster_size",
    queries.kprototypes_clusters: "assignation_id* service_id cluster cost rounds",
    queries.prediction_errors: "target* split* row_count good_share error baseline_error",
    reports.boarding_density_clusters: "id* lat lng is_core cluster",
    reports.stop_candidates: "cluster* boarding_count lat lng",
}


@pytest.fixture(scope="module")
def result_of(spark, export):
    """Run the queries concurrently, since no single query saturates the cores on tables this small."""
    pool = ThreadPoolExecutor(5)
    futures = {
        query: pool.submit(lambda query_fn: query_fn(spark, export).toArrow(), query)
        for query in COLUMNS
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def models(spark, export):
    return Models(open_tables(spark, export))


@pytest.fixture(scope="module")
def features(models):
    return materialize(models.features_service, "features")


@pytest.fixture(scope="module")
def services(features, result_of) -> pd.DataFrame:
    """Return the study DataFrame joined with its vectors, clusters and scores, sorted by key."""
    study = Study(features, NOW)
    joined_pdf = study.frame.toPandas().merge(study.vectors.toPandas())
    return joined_pdf.merge(
        result_of(queries.explore_services).to_pandas()
    ).sort_values(KEY_COLUMN, ignore_index=True)


@pytest.fixture(scope="module")
def distances(services) -> dict[str, np.ndarray]:
    numeric_distances = brute_force.euclidean(
        services[list(Z_SCORE_COLUMNS)].to_numpy()
    )
    return {
        "numeric": numeric_distances,
        "categoric": brute_force.dice(services["positions"]),
    }


def layouts_by_feature_set(table) -> dict[str, np.ndarray]:
    by_feature_set = table.to_pandas().sort_values(KEY_COLUMN).groupby("feature_set")
    return {name: points[["x", "y"]].to_numpy() for name, points in by_feature_set}


@pytest.mark.parametrize("query", COLUMNS)
def test_query_returns_expected_columns_and_unique_keys(result_of, query):
    actual = result_of(query).to_pandas()
    columns = COLUMNS[query].split()
    assert list(actual) == [name.rstrip("*") for name in columns]
    assert (
        len(actual)
        and not actual.duplicated(
            [name[:-1] for name in columns if name.endswith("*")]
        ).any()
    )


def test_numeric_and_dice_neighbours_match_brute_force(result_of, services, distances):
    cases = [
        ("numeric", queries.numeric_neighbours, 15),
        ("categoric", queries.dice_neighbours, 150),
    ]
    for name, query, k in cases:
        brute_force.assert_exact_neighbours(
            result_of(query).to_pandas(),
            KEY_COLUMN,
            services[KEY_COLUMN],
            distances[name],
            k,
        )


def test_linear_embedding_variances_match_top_eigenvalues(result_of, services):
    numeric = services[list(Z_SCORE_COLUMNS)].to_numpy()
    categorical = brute_force.indicator_matrix(services["positions"])
    layouts = layouts_by_feature_set(result_of(queries.linear_embeddings))
    for name, vectors in {
        "numeric": numeric,
        "categoric": categorical,
        "combined": np.c_[numeric, categorical],
    }.items():
        top_eigenvalues = np.linalg.eigvalsh(np.cov(vectors.T, ddof=0))[:-3:-1]
        np.testing.assert_allclose(
            layouts[name].var(axis=0), top_eigenvalues, rtol=1e-3
        )
        np.testing.assert_allclose(layouts[name].mean(axis=0), 0, atol=1e-9)


def test_outcome_map_counts_services_per_grid_cell(result_of, services):
    actual = result_of(queries.outcome_map).to_pandas()
    for name, coords in layouts_by_feature_set(
        result_of(queries.linear_embeddings)
    ).items():
        cell_indices = np.minimum(
            40 * (coords - coords.min(axis=0)) / np.ptp(coords, axis=0), 39
        ).astype(int)
        for target in TARGET_COLUMNS:
            expected = np.zeros((40, 40))
            np.add.at(expected, tuple(cell_indices.T), services[target] == "0")
            cells = actual[
                (actual["feature_set"] == name) & (actual["target"] == target)
            ]
            assert (
                cells["bad_count"].tolist()
                == expected[cells["cell_x"] - 1, cells["cell_y"] - 1].tolist()
            )
            assert cells[
                ["good_count", "bad_count", "unknown_count"]
            ].to_numpy().sum() == len(services)


def test_feature_map_aggregates_features_per_grid_cell(result_of, services):
    expected = []
    for cell, group in services.groupby([services["x"] // 2, services["y"] // 2]):
        for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "score_global"):
            if name in CATEGORICAL_FEATURES and services[name].nunique() < 20:
                counts = group[name].value_counts().items()
                expected += [
                    (name, *cell, str(value), count, None, None, None)
                    for value, count in counts
                ]
            else:
                summary = map(pytest.approx, group[name].agg(["min", "mean", "max"]))
                expected.append((name, *cell, "all", len(group), *summary))
    assert rows(result_of(queries.feature_map)) == sorted(expected)


def test_graph_layouts_preserve_nearest_neighbours(result_of, distances):
    layouts = layouts_by_feature_set(result_of(queries.neighbourhood_embeddings))
    layouts |= layouts_by_feature_set(result_of(queries.intersection_union_embeddings))
    linear_layout = layouts_by_feature_set(result_of(queries.linear_embeddings))[
        "categoric"
    ]
    recall = {
        (name, feature_set): brute_force.neighbour_recall(
            layout, distances[feature_set], k
        )
        for name, layout in (
            layouts | {"start": linear_layout / linear_layout.std(axis=0)}
        ).items()
        for feature_set, k in (("numeric", 15), ("categoric", 150))
    }
    assert (
        brute_force.neighbour_distance_ratio(layouts["numeric"], distances["numeric"])
        < 0.2
        and recall["numeric", "numeric"] > 0.9
    )
    assert (
        brute_force.neighbour_distance_ratio(
            layouts["categoric"], distances["categoric"]
        )
        < 0.7
    )
    assert recall["categoric", "categoric"] > 1.15 * recall["start", "categoric"]
    assert recall["intersection", "numeric"] > 2 * recall["categoric", "numeric"]
    assert recall["union", "numeric"] > 2 * recall["categoric", "numeric"]
    assert recall["union", "categoric"] > 1.2 * recall["numeric", "categoric"]
    assert recall["intersection", "categoric"] > 1.05 * recall["numeric", "categoric"]


def test_service_clusters_match_brute_force_dbscan(services, distances):
    coords = services[["x", "y"]].to_numpy()
    np.testing.assert_allclose(
        [coords.mean(axis=0), coords.std(axis=0)], [[0, 0], [10, 10]], atol=1e-9
    )
    layout_distances = brute_force.euclidean(coords)
    assert (layout_distances[distances["categoric"] == 0] == 0).all()
    assert (
        distances["categoric"][(layout_distances > 0) & (layout_distances <= 2)].mean()
        < distances["categoric"].mean()
    )
    actual = list(
        services[[KEY_COLUMN, "is_core", "cluster"]].itertuples(index=False, name=None)
    )
    assert actual == brute_force.dbscan(
        services[KEY_COLUMN].to_numpy(), layout_distances <= 2, 5
    )


def test_neighbourhood_clusters_match_brute_force_dbscan(result_of, services):
    actual = result_of(queries.neighbourhood_clusters)
    adjacency = (
        brute_force.euclidean(np.array(rows(actual, KEY_COLUMN, "x", "y"))[:, 1:]) <= 2
    )
    assert rows(actual, KEY_COLUMN, "is_core", "cluster") == brute_force.dbscan(
        services[KEY_COLUMN].to_numpy(), adjacency, 5
    )


def test_cluster_profiles_match_pandas(result_of, services):
    expected_quantiles = [
        (
            cluster,
            name,
            len(group),
            *map(pytest.approx, group[name].quantile([0, 0.25, 0.5, 0.75, 1])),
        )
        for cluster, group in services.groupby("cluster")
        for name in sorted(NUMERIC_FEATURES)
    ]
    assert rows(result_of(queries.cluster_numeric_profiles)) == expected_quantiles
    expected_counts = [
        (cluster, name, str(category), count, 100 * count / len(services))
        for name in CATEGORICAL_AND_TARGET_COLUMNS
        if services[name].nunique() <= 10
        for (cluster, category), count in services.groupby(["cluster", name])
        .size()
        .items()
    ]
    assert rows(result_of(queries.cluster_category_profiles)) == sorted(expected_counts)


def test_cluster_sizes_and_score_histograms_match_pandas(result_of, services):
    clusters = services.groupby("cluster")
    assert rows(result_of(queries.cluster_sizes)) == [
        (name, len(group), group["is_core"].sum()) for name, group in clusters
    ]
    histograms = (
        result_of(queries.cluster_score_histograms).to_pandas().groupby("cluster")
    )
    assert (
        set(histograms.size()) == {20}
        and histograms["row_count"].sum().tolist() == clusters.size().tolist()
    )
    np.testing.assert_allclose(
        histograms["median"].first(), clusters["score_global"].median()
    )


def test_report_is_deterministic_and_uses_latest_scores(
    warehouse, features, result_of, services
):
    model_table(warehouse, SERVICES.model).overwrite(features.repartition(3))
    history = ScoreHistory(warehouse, SERVICES)
    scores_df = linear_scores(features, SERVICES.weights, SERVICES.key)
    history.record(scores_df, NOW)
    history.record(
        scores_df.selectExpr(*SERVICES.key, "-1D AS score_global"),
        NOW.replace(year=2023),
    )

    points_df = explore_services(warehouse, NOW)

    assert rows(points_df.drop("score_global")) == rows(
        result_of(queries.explore_services).drop_columns("score_global")
    )
    assert set(rows(points_df, KEY_COLUMN, "score_global")) <= set(
        rows(scores_df, KEY_COLUMN, "score_global")
    )
    for name in ("cluster_sizes", "cluster_score_histograms"):
        report_pdf = report_table(warehouse, name).read().toPandas()
        assert (
            report_pdf.groupby("cluster")["row_count"].sum().to_dict()
            == services["cluster"].value_counts().to_dict()
        )


def test_gower_clusters_and_histogram_match_brute_force(result_of, services):
    last_month_pdf = services[services["is_last_month"]]
    gower_distances = brute_force.gower(
        last_month_pdf, CATEGORICAL_AND_TARGET_COLUMNS, NUMERIC_FEATURES
    )
    labels = brute_force.least_reachable(
        last_month_pdf[KEY_COLUMN].to_numpy(), gower_distances <= 0.25 + 1e-9
    )
    sizes = np.equal.outer(labels, labels).sum(axis=1)
    expected = list(
        zip(last_month_pdf[KEY_COLUMN], np.where(sizes > 1, labels, -1), sizes)
    )
    assert (
        rows(result_of(queries.gower_density_clusters).drop_columns("service_id"))
        == expected
    )

    counts, _ = np.histogram(
        gower_distances[np.triu_indices(len(last_month_pdf), 1)], bins=20, range=(0, 1)
    )
    shares = [row[-1] for row in rows(result_of(queries.gower_distance_histogram))]
    np.testing.assert_allclose(shares, counts / counts.sum(), atol=0.005)


def test_kprototypes_converges_to_five_clusters_for_last_month(result_of, services):
    actual = result_of(queries.kprototypes_clusters).to_pandas()
    assert set(actual[KEY_COLUMN]) == set(
        services[KEY_COLUMN][services["is_last_month"]]
    )
    assert set(actual["cluster"]) == set(range(5)) and actual["rounds"].max() < 100


def test_stop_candidates_require_five_boardings_within_25_metres(result_of):
    actual = result_of(reports.boarding_density_clusters).to_pandas().sort_values("id")
    lat, lng = np.radians(actual[["lat", "lng"]].to_numpy().T)
    coords = (
        EARTH_RADIUS_M
        * np.c_[np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
    expected = brute_force.dbscan(
        actual["id"].to_numpy(), brute_force.euclidean(coords) <= 25, 5
    )
    assert (
        list(actual[["id", "is_core", "cluster"]].itertuples(index=False, name=None))
        == expected
    )
    sizes = actual["cluster"][actual["cluster"] >= 0].value_counts()
    assert rows(
        result_of(reports.stop_candidates), "cluster", "boarding_count"
    ) == sorted(sizes.items())


def test_predictions_beat_mean_baseline_without_label_leakage(
    models, features, result_of
):
    future_df = materialize(models.features_future_service, "future")
    predictions_df = materialize(
        predict_outcomes(features, future_df, NOW), "predictions"
    )

    actual = predictions_df.toPandas()
    assert actual["probability"].between(0, 1).all()
    assert (actual["split"] == "future").sum() == len(
        TARGET_COLUMNS
    ) * future_df.count()
    errors = (
        result_of(queries.prediction_errors)
        .to_pandas()
        .set_index(["split", "target"])
        .sort_index()
    )
    assert (errors.loc["train", "error"] < errors.loc["train", "baseline_error"]).all()
    assert (
        errors.loc["test", "error"].sum() < errors.loc["test", "baseline_error"].sum()
    )
    assert (
        errors.loc["test", "error"] <= 1.02 * errors.loc["test", "baseline_error"]
    ).all()

    flipped_label_exprs = [
        f"if(timestamp >= '2023-12-15', 1 - {name}, {name}) AS {name}"
        for name in TARGET_COLUMNS
    ]
    rerun_df = predict_outcomes(
        features.selectExpr(
            f"* EXCEPT ({', '.join(TARGET_COLUMNS)})", *flipped_label_exprs
        ).repartition(3),
        future_df,
        NOW,
    )
    assert rows(rerun_df.drop("label")) == rows(predictions_df.drop("label"))


def test_approx_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, export
):
    delays = connect_duckdb(export).sql(
        """SELECT route_id, list(delay ORDER BY delay) FROM (
            SELECT route_id, departure_timestamp::DATE + to_seconds(stop_departure_hour) AS planned,
                date_sub('second', planned, arrivaltime) AS delay
            FROM ontime JOIN services ON services.id = service_id)
        WHERE delay IS NOT NULL GROUP BY route_id ORDER BY route_id"""
    )
    estimates = rows(reports.approx_delay_quantiles(spark, export))
    for actual, (route_id, values) in zip(estimates, delays.fetchall(), strict=True):
        assert (*actual[:3], actual[-1]) == (
            route_id,
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), actual[3:6]):
            assert estimate in values
            assert (
                np.mean(np.array(values) < estimate) - 0.01
                <= quantile
                <= np.mean(np.array(values) <= estimate) + 0.01
            )


def test_approx_distinct_counts_are_within_tolerance(spark, export):
    exact_counts = connect_duckdb(export).sql(
        """SELECT services.provider, strftime(timestamp, '%Y-%m'), count(*),
            count(DISTINCT driver), count(DISTINCT offer.vehicle), count(DISTINCT route_id)
        FROM service_assignation AS offer JOIN services ON services.id = service_id
        WHERE services.provider IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    for actual, expected in zip(
        rows(reports.approx_distinct_drivers(spark, export)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert all(
            abs(estimate - exact) <= max(0.05 * exact, min(exact, 1))
            for estimate, exact in zip(actual[3:], expected[3:])
        )
