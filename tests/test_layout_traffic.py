"""Test that graph construction and layout keep shuffle write sizes small."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest

from stopwise.operators import layout
from stopwise.runtime.scratch import materialize

NUM_POINTS = 2000


@pytest.fixture
def shuffled_bytes(spark, monkeypatch, without_broadcasts):
    """Measure a computation's shuffle bytes. File sizes are recorded after each write, before Spark cleans up."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    file_sizes = {}

    def poll_shuffle_bytes():
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            try:
                file_sizes[path] = path.stat().st_size
            except FileNotFoundError:
                continue
        return sum(file_sizes.values())

    def materialize_and_track(df, label):
        materialized_df = materialize(df, label)
        poll_shuffle_bytes()
        return materialized_df

    def measure(compute):
        bytes_before = poll_shuffle_bytes()
        materialize_and_track(compute(), "result")
        return poll_shuffle_bytes() - bytes_before

    monkeypatch.setattr(layout, "materialize", materialize_and_track)
    return measure


def build_ring_graph(spark, num_neighbours: int):
    """Build a ring graph in which each point is connected to the next ``num_neighbours`` points."""
    offsets_expr = f"sequence(1, {num_neighbours})"
    neighbours_df = spark.range(NUM_POINTS).selectExpr(
        "id",
        f"transform({offsets_expr}, step -> (id + step) % {NUM_POINTS}) AS neighbours",
        f"transform({offsets_expr}, step -> double(step div 20)) AS distances",
    )
    return layout.build_fuzzy_graph(neighbours_df, "id")


@pytest.mark.parametrize("how", ["intersection", "union"])
def test_combine_graphs_shuffles_under_8_bytes_per_edge(spark, shuffled_bytes, how):
    left_graph, right_graph = (
        materialize(build_ring_graph(spark, count), "graph") for count in (15, 150)
    )
    assert (
        0
        < shuffled_bytes(lambda: layout.combine_graphs(left_graph, right_graph, how))
        < 8 * 165 * NUM_POINTS
    )


@pytest.mark.parametrize("count", [15, 150])
def test_layout_iteration_shuffles_points_but_not_edges(spark, shuffled_bytes, count):
    graph = build_ring_graph(spark, count)
    initial_layout = spark.range(NUM_POINTS).selectExpr(
        "id", "sin(id) AS x", "cos(id * 0.7) AS y"
    )
    one_step_bytes, three_step_bytes = (
        shuffled_bytes(partial(layout.lay_out, graph, initial_layout, "id", 10, steps))
        for steps in (1, 3)
    )
    assert 0 < (three_step_bytes - one_step_bytes) / 2 < 250 * NUM_POINTS


def test_graph_symmetrization_shuffles_under_8_bytes_per_edge(spark, shuffled_bytes):
    assert (
        0 < shuffled_bytes(lambda: build_ring_graph(spark, 150)) < 8 * 150 * NUM_POINTS
    )
