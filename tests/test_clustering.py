"""Tests for connected components, DBSCAN, Gower clustering and k-prototypes against brute-force references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from stopwise.functions.geo import EARTH_RADIUS_M
from stopwise.operators.components import connected_components
from stopwise.operators.density import density_clusters
from stopwise.operators.gower import (
    MixedPoints,
    single_linkage_clusters,
    distance_histogram,
)
from stopwise.operators.prototypes import k_prototypes
from stopwise.parameters import DEFAULT_PARAMETERS
from stopwise.reports.boardings import cluster_centres, detect_unofficial_stops
from stopwise.runtime.session import create_small_dataframe
from tests import brute_force
from tests.builders import table
from tests.compare import rows

CATEGORICAL_COLUMNS = [f"c{index}" for index in range(6)]
NUMERIC_COLUMNS = ["u", "v"]


def generate_mixed_type_rows(count: int, levels: int, seed: int = 0) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {name: rng.integers(levels, size=count) for name in CATEGORICAL_COLUMNS}
    )
    pdf = pdf.assign(
        c0="same",
        c1=pdf["c1"].astype(str),
        u=rng.integers(5, size=count) / 4,
        v=rng.random(count) * 9,
    )
    pdf.iloc[: count // 10] = pdf.iloc[0]
    return pdf.assign(key=rng.permutation(count) * 3)


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_handle_long_chain_star_and_cycles(spark, edges_per_task):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (-5, -5),
        (900, 901),
        (901, 900),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "source BIGINT, target BIGINT"),
        edges_per_task,
    )
    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys([1500, *range(1000, 1200)], 1000)
        | {-5: -5, 900: 900, 901: 900}
    )
    assert rows(actual) == sorted(expected.items())


@pytest.mark.parametrize("direct_limit", [2, 128])
def test_density_clusters_match_brute_force(spark, direct_limit):
    rng = np.random.default_rng(3)
    diagonal = np.linspace([60, 0], [63, 3], 90)
    points = np.vstack(
        [
            rng.uniform(-25, 25, (500, 2)),
            rng.normal([5, 5], 1.5, (300, 2)),
            np.full((200, 2), 40.0),
            # Three parallel lines: the first gap is just over the clustering radius, the second just under it.
            diagonal,
            diagonal + np.array([1, -1]) * 2.01 / np.sqrt(2),
            diagonal + np.array([1, -1]) * 4.0 / np.sqrt(2),
        ]
    )
    keys = rng.permutation(len(points))
    points_df = spark.createDataFrame(
        pd.DataFrame({"key": keys, "x": points[:, 0], "y": points[:, 1]})
    )
    actual = density_clusters(points_df, "key", ["x", "y"], 2.0, 5, direct_limit)
    assert rows(actual, "key", "is_core", "cluster") == brute_force.dbscan(
        keys, brute_force.euclidean(points) <= 2, 5
    )


def test_clusters_boardings_across_antimeridian_and_at_pole(spark):
    rng = np.random.default_rng(4)
    lat = np.r_[
        rng.normal(10, 4e-4, 150), 90 - rng.random(60) * 5e-4, rng.normal(61, 6e-4, 150)
    ]
    lng = np.r_[
        (rng.normal(0, 4e-4, 150) % 360) - 180,
        rng.uniform(-180, 180, 60),
        rng.normal(14, 1e-3, 150),
    ]
    scans = [
        {
            "id": index,
            "lat": lat[index],
            "lng": lng[index],
            "error": False,
            "distance_route_stop": 100.5,
        }
        for index in range(len(lat))
    ]
    excluded = [
        {"error": None},
        {"distance_route_stop": 100.0},
        {"lat": 91.0},
        {"lng": None},
        {"lat": float("nan")},
    ]
    scans += scans[:40] + [
        scans[0] | {"id": 1000 + index} | override
        for index, override in enumerate(excluded)
    ]

    actual = detect_unofficial_stops(
        table(spark, "ticket_consumptions", scans), DEFAULT_PARAMETERS, 25, 5
    )

    lat, lng = np.radians(lat), np.radians(lng)
    lng_term = (
        np.outer(np.cos(lat), np.cos(lat))
        * np.sin(np.subtract.outer(lng, lng) / 2) ** 2
    )
    distances_m = (
        2
        * EARTH_RADIUS_M
        * np.arcsin(np.sqrt(np.sin(np.subtract.outer(lat, lat) / 2) ** 2 + lng_term))
    )
    assert rows(actual, "id", "is_core", "cluster") == brute_force.dbscan(
        np.arange(len(lat)), distances_m <= 25, 5
    )


def test_cluster_centre_handles_antimeridian_wraparound(spark):
    scans = create_small_dataframe(
        spark,
        [(7, 1.0, 179.0), (7, -1.0, -177.0), (-1, 0.0, 0.0)],
        "cluster INT, lat DOUBLE, lng DOUBLE",
    )
    assert rows(cluster_centres(scans)) == [
        (7, 2, pytest.approx(0), pytest.approx(-179))
    ]


@pytest.mark.parametrize(("levels", "limit"), [(4, 0.15), (9, 0.28), (25, 0.40)])
def test_gower_clusters_match_brute_force(spark, levels, limit):
    pdf = generate_mixed_type_rows(300, levels)
    points = MixedPoints.of(
        spark.createDataFrame(pdf), "key", CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    )

    labels = brute_force.least_reachable(
        pdf["key"].to_numpy(),
        brute_force.gower(pdf, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS) <= limit + 1e-9,
    )
    sizes = np.equal.outer(labels, labels).sum(axis=1)
    assert len(set(labels[sizes > 1])) > 3
    assert rows(single_linkage_clusters(points, limit)) == sorted(
        zip(pdf["key"], np.where(sizes > 1, labels, -1), sizes)
    )


@pytest.mark.parametrize(
    ("count", "allowed", "error"),
    [(2, 0.3, 0), (7, 0.3, 0), (40, 0.1, 0), (1500, 0.009, 0.005)],
)
def test_gower_histogram_is_exact_for_small_inputs_and_approximate_for_large(
    spark, count, allowed, error
):
    pdf = generate_mixed_type_rows(count, 3)
    points = MixedPoints.of(
        spark.createDataFrame(pdf), "key", CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
    )
    distances = brute_force.gower(pdf, CATEGORICAL_COLUMNS, NUMERIC_COLUMNS)[
        np.triu_indices(count, 1)
    ]
    expected = np.bincount(
        np.minimum(distances * 20, 19).astype(int), minlength=20
    ) / len(distances)
    actual = [row[-1] for row in rows(distance_histogram(points, max_error=allowed))]
    np.testing.assert_allclose(actual, expected, atol=error + 1e-12)


def assert_prototypes_converged(
    pdf: pd.DataFrame, assignments: pd.DataFrame, n_clusters: int
) -> None:
    merged = pdf.merge(assignments, on="key")
    assert sorted(merged["cluster"].unique()) == list(range(n_clusters))
    assert merged["rounds"].nunique() == 1 and merged["rounds"][0] < 100
    gamma = merged[NUMERIC_COLUMNS].std(ddof=0).mean() / 2
    costs = np.column_stack(
        [
            ((merged[NUMERIC_COLUMNS] - members[NUMERIC_COLUMNS].mean()) ** 2).sum(
                axis=1
            )
            + gamma
            * (
                merged[CATEGORICAL_COLUMNS]
                != members[CATEGORICAL_COLUMNS].mode().iloc[0]
            ).sum(axis=1)
            for _, members in merged.groupby("cluster")
        ]
    )
    np.testing.assert_allclose(
        merged["cost"], costs[merged.index, merged["cluster"]], atol=1e-9
    )
    np.testing.assert_allclose(merged["cost"], costs.min(axis=1), atol=1e-9)


def test_k_prototypes_converges_and_is_independent_of_partitioning(spark):
    pdf = generate_mixed_type_rows(120, 3)
    actual = k_prototypes(
        spark.createDataFrame(pdf).coalesce(1),
        ["key"],
        CATEGORICAL_COLUMNS,
        NUMERIC_COLUMNS,
        5,
    )
    assert_prototypes_converged(pdf, actual.toPandas(), 5)
    repartitioned_df = spark.createDataFrame(pdf[::-1]).repartition(3)
    assert rows(
        k_prototypes(repartitioned_df, ["key"], CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, 5)
    ) == rows(actual)


@pytest.mark.parametrize(("distinct", "clusters"), [(3, 3), (12, 5)])
def test_k_prototypes_uses_all_possible_clusters_with_constant_numeric_columns(
    spark, distinct, clusters
):
    pdf = pd.concat(
        [generate_mixed_type_rows(distinct, 9).assign(u=1.0, v=2.0)] * 3,
        ignore_index=True,
    )
    pdf["key"] = pdf.index
    actual = k_prototypes(
        spark.createDataFrame(pdf).coalesce(1),
        ["key"],
        CATEGORICAL_COLUMNS,
        NUMERIC_COLUMNS,
        5,
    )
    assert_prototypes_converged(pdf, actual.toPandas(), clusters)
