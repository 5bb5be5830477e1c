"""Test nearest-neighbour search, encoding, projection and graph layout against NumPy reference results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from stopwise.errors import ConvergenceError
from stopwise.operators.encoding import with_one_hot, with_standard_scores
from stopwise.operators.layout import combine_graphs, build_fuzzy_graph, lay_out
from stopwise.operators.neighbours import (
    euclidean_neighbours,
    nearest,
    explode_neighbours,
)
from stopwise.operators.principal_plane import Moments
from stopwise.operators.set_neighbours import dice_neighbours
from stopwise.operators.tiling import Tiling
from stopwise.runtime.session import create_small_dataframe
from tests import brute_force
from tests.compare import rows

NEIGHBOURS_SCHEMA = "key BIGINT, neighbours ARRAY<BIGINT>, distances ARRAY<DOUBLE>"


def generate_edge_case_points(rng: np.random.Generator) -> np.ndarray:
    collinear_points = np.column_stack([np.ones(300), rng.integers(200, size=300)])
    return np.vstack(
        [
            rng.normal(size=(600, 2)),
            np.zeros((450, 2)),
            collinear_points,
            [[1e6, -1e6]],
            rng.normal(50, 1e-6, (9, 2)),
        ]
    )


def random_sets(count: int, rng: np.random.Generator) -> list[list[int]]:
    cardinalities = np.array([2, 3, 4, 12, 40, 60])
    category_indices = (
        rng.random((count, len(cardinalities))) ** 2 * cardinalities
    ).astype(int)
    sets = [
        (np.cumsum(cardinalities) - cardinalities + row)[row > 0].tolist()
        for row in category_indices
    ]
    return sets + [[], [], *[sets[0]] * (count // 5)]


def test_block_search_matches_brute_force():
    points = generate_edge_case_points(np.random.default_rng(0))
    _, distances = nearest(points, points, 7)
    np.testing.assert_allclose(
        distances, np.sort(brute_force.euclidean(points), axis=1)[:, :7], atol=1e-12
    )


@pytest.mark.parametrize(
    ("size", "boxes_per_layer"), [(1, 99), (4, 99), (None, 99), (None, 4)]
)
def test_euclidean_neighbours_are_exact(spark, size, boxes_per_layer):
    rng = np.random.default_rng(1)
    points = generate_edge_case_points(rng)[:size]
    keys = rng.permutation(len(points)) * 7
    df = spark.createDataFrame(
        pd.DataFrame({"key": keys, "x": points[:, 0], "y": points[:, 1]})
    )
    actual = explode_neighbours(
        euclidean_neighbours(df, "key", ["x", "y"], 15, 60, boxes_per_layer), "key"
    ).toPandas()
    brute_force.assert_exact_neighbours(
        actual, "key", keys, brute_force.euclidean(points), 15
    )


def test_tile_sizes_stay_bounded_when_tree_is_at_capacity(spark):
    df = spark.createDataFrame(
        pd.DataFrame(
            np.random.default_rng(6).normal(size=(8000, 2)), columns=["x", "y"]
        )
    )
    tiling = Tiling.fit(df, ["x", "y"], 8000, tiles=40, boxes_per_layer=4)
    tile_sizes = [size for _, size in rows(tiling.assign(df).groupBy("tile").count())]
    assert tiling.boxes == 4 and len(tile_sizes) == 40 and max(tile_sizes) < 400


@pytest.mark.parametrize(
    ("size", "profile_bits", "seekers_per_block"),
    [(4, 64, 1024), (500, 64, 2), (500, 5, 1024)],
)
def test_dice_neighbours_are_exact(spark, size, profile_bits, seekers_per_block):
    sets = random_sets(size, np.random.default_rng(2))
    df = create_small_dataframe(
        spark, enumerate(sets), "key BIGINT, positions ARRAY<INT>"
    )
    actual = explode_neighbours(
        dice_neighbours(df, "key", "positions", 20, profile_bits, seekers_per_block),
        "key",
    ).toPandas()
    brute_force.assert_exact_neighbours(
        actual, "key", range(len(sets)), brute_force.dice(sets), 20
    )


@pytest.mark.parametrize(
    ("count", "profile_bits", "seekers_per_block"),
    [(5, 64, 1024), (12, 20, 1024), (3, 64, 8)],
)
def test_dice_neighbours_are_exact_when_most_candidates_are_pruned(
    spark, count, profile_bits, seekers_per_block
):
    sets = random_sets(2500, np.random.default_rng(7))
    df = create_small_dataframe(
        spark, enumerate(sets), "key BIGINT, positions ARRAY<INT>"
    )
    neighbours_df = dice_neighbours(
        df, "key", "positions", count, profile_bits, seekers_per_block
    )
    actual = explode_neighbours(neighbours_df, "key").toPandas()
    brute_force.assert_exact_neighbours(
        actual, "key", range(len(sets)), brute_force.dice(sets), count
    )


def test_one_hot_matches_pandas_for_low_and_high_cardinality(spark):
    rng = np.random.default_rng(3)
    columns = {
        "word": rng.choice(["1", "0", "na", "é"], 400),
        "same": 5,
        "many": rng.integers(-5, 150, 400),
    }
    pdf = pd.DataFrame(columns | {"few": rng.choice([2, 10, 100], 400)})
    dummies = pd.get_dummies(pdf.astype(object), drop_first=True).to_numpy()
    encoded_df = with_one_hot(
        spark.createDataFrame(pdf.reset_index()), list(pdf.columns)
    )
    expected = [
        (index, dummies.shape[1], np.flatnonzero(row).tolist())
        for index, row in enumerate(dummies)
    ]
    assert rows(encoded_df, "index", "vector_size", "positions") == expected


def test_standard_scores_use_population_stddev(spark):
    df = create_small_dataframe(
        spark, [(1.0, 0.1), (3.0, 0.1)], "varied DOUBLE, constant DOUBLE"
    )
    assert rows(with_standard_scores(df, df.columns), "z_varied", "z_constant") == [
        (-1.0, 0.0),
        (1.0, 0.0),
    ]


@pytest.mark.parametrize(("rare_positions", "dense"), [(0, True), (1700, False)])
def test_projection_maximizes_explained_variance(spark, rare_positions, dense):
    rng = np.random.default_rng(4)
    sets = random_sets(300, rng)
    for position in range(rare_positions):
        sets[1 + position % 299].append(200 + position)
    loads = [len(elements) / 2 for elements in sets]
    df = create_small_dataframe(
        spark,
        zip(range(len(sets)), loads, sets),
        "key BIGINT, load DOUBLE, positions ARRAY<INT>",
    )
    moments = Moments.of(df.coalesce(2), "key", ["load"])
    projected = np.array(rows(moments.project(dense=dense), "key", "x", "y"))[:, 1:]

    vectors = np.column_stack(
        [np.array(loads) * dense, brute_force.indicator_matrix(sets)]
    )
    vectors -= vectors.mean(axis=0)
    eigenvalues = np.linalg.eigvalsh(np.cov(vectors.T, ddof=0))[::-1]
    components = np.linalg.lstsq(vectors, projected)[0]
    np.testing.assert_allclose(vectors @ components, projected, atol=1e-6)
    np.testing.assert_allclose(components.T @ components, np.eye(2), atol=1e-6)
    assert (
        projected[:, 0].var() >= 0.99 * eigenvalues[0]
        and projected.var(axis=0).sum() >= 0.99 * eigenvalues[:2].sum()
    )
    assert projected[0].tolist() == projected[-1].tolist()


def test_projection_returns_zero_for_missing_components(spark):
    df = create_small_dataframe(
        spark, [(1, [0]), (2, [])], "key BIGINT, positions ARRAY<INT>"
    )
    actual = rows(Moments.of(df, "key").project(spread=10), "x", "y")
    assert actual == [(pytest.approx(-10), 0.0), (pytest.approx(10), 0.0)]
    assert rows(Moments.of(df.limit(1), "key").project(spread=10), "x", "y") == [
        (0.0, 0.0)
    ]
    assert Moments.of(df.limit(0), "key").project().isEmpty()


def test_projection_raises_when_not_converged(spark):
    df = create_small_dataframe(
        spark,
        enumerate(random_sets(99, np.random.default_rng(4))),
        "key BIGINT, positions ARRAY<INT>",
    )
    with pytest.raises(ConvergenceError):
        Moments.of(df, "key").project(max_looks=1)


def test_graphs_are_symmetric_and_support_fuzzy_union_and_intersection(spark):
    neighbour_lists = [(0, [1, 2], [0.5, 9.0]), (2, [3, 0], [1.0, 9.0]), (4, [], [])]
    left = build_fuzzy_graph(
        create_small_dataframe(spark, neighbour_lists, NEIGHBOURS_SCHEMA), "key"
    )
    right = build_fuzzy_graph(
        create_small_dataframe(spark, [(0, [2], [0.5])], NEIGHBOURS_SCHEMA), "key"
    )

    def get_edge_weights(graph):
        edges = {(head, tail): weight for head, tail, weight in rows(graph)}
        assert all(
            edges[tail, head] == weight for (head, tail), weight in edges.items()
        )
        return {
            edge: pytest.approx(weight)
            for edge, weight in edges.items()
            if edge[0] < edge[1]
        }

    mutual_weight = 2 / np.e - 1 / np.e**2
    assert get_edge_weights(left) == {(0, 1): 1, (0, 2): mutual_weight, (2, 3): 1}
    assert get_edge_weights(combine_graphs(left, right, "union")) == {
        (0, 1): 1,
        (0, 2): 1,
        (2, 3): 1,
    }
    assert get_edge_weights(combine_graphs(left, right, "intersection")) == {
        (0, 1): 0.02,
        (0, 2): mutual_weight,
        (2, 3): 0.02,
    }


def test_layout_recovers_clusters_from_random_initialization(spark):
    rng = np.random.default_rng(5)
    labels = np.arange(600) % 6
    distances = brute_force.euclidean(np.eye(6)[labels] * 8 + rng.normal(size=(600, 6)))
    neighbour_indices = np.argsort(distances, axis=1)[:, 1:16]
    neighbours_df = create_small_dataframe(
        spark,
        (
            (key, row.tolist(), distances[key, row].tolist())
            for key, row in enumerate(neighbour_indices)
        ),
        NEIGHBOURS_SCHEMA,
    )
    initial_df = spark.createDataFrame(
        pd.DataFrame(rng.normal(0, 3, (601, 2)), columns=["x", "y"]).reset_index(
            names="key"
        )
    )

    layout = np.array(
        rows(
            lay_out(
                build_fuzzy_graph(neighbours_df, "key"), initial_df, "key", spread=10
            )
        )
    )

    assert layout[:, 0].tolist() == list(range(601))
    assert (
        brute_force.neighbour_distance_ratio(
            layout[:600, 1:], np.not_equal.outer(labels, labels) * 1.0
        )
        < 0.1
    )
