"""Exact grid-based DBSCAN clustering, linear in the number of points regardless of their density."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.operators.components import connected_components
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.operators.proximity import (
    DIRECT_LIMIT,
    Space,
    find_adjacent_cells,
    find_linked_cells,
    join_points_within_radius,
    summarise_cells,
)
from stopwise.runtime.scratch import materialize

NOISE = -1


def density_clusters(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    radius: float,
    min_points: int,
    direct_limit: int = DIRECT_LIMIT,
) -> DataFrame:
    """Add ``is_core`` and ``cluster`` to points with a unique integer ``key``.

    A core point has at least ``min_points`` points, including itself, within the Euclidean ``radius``. Core points
    within that radius of each other share a cluster, labelled with its minimum core key. Every other point gets the
    minimum label among its neighbouring core points, or ``NOISE`` if it has none.

    A cell with at least ``min_points`` points is dense: all its points are core and collapse into one graph node.
    Neighbours are counted only for the few points in each sparse cell.
    """
    space = Space(tuple(axes), radius)
    points = materialize(points, "points")
    cells = materialize(summarise_cells(points, key, space), "cells")
    dense_cells = cells.filter(f"box.size >= {min_points}")
    sparse_cells = cells.filter(f"box.size < {min_points}")

    # For each point in a sparse cell, count its neighbours per graph node (a dense cell or a sparse-cell point).
    in_dense_sql = f"b.size >= {min_points}"
    neighbour_counts = materialize(
        join_points_within_radius(
            points, key, find_adjacent_cells(sparse_cells, cells, space), space
        )
        .groupBy(
            *named_columns(
                source="in_a",
                target=f"if({in_dense_sql}, b.node, in_b)",
                in_dense=in_dense_sql,
            )
        )
        .agg(*named_columns(near="count(*)")),
        "contacts",
    )
    is_core_sql = f"sum(near) >= {min_points}"
    core_points = (
        neighbour_counts.groupBy("source")
        .agg(*named_columns(is_core=is_core_sql))
        .filter("is_core")
    )
    core_edges = (
        neighbour_counts.join(core_points, "source", "left_semi")
        .join(core_points.withColumnRenamed("source", "target"), "target", "left")
        .filter("in_dense OR is_core")
    )
    edges = [
        dense_cells.selectExpr("box.node AS source", "box.node AS target"),
        find_linked_cells(points, key, dense_cells, space, direct_limit),
        core_edges.select("source", "target"),
    ]
    clusters = connected_components(union_all(edges))

    cell_labels = (
        dense_cells.select("box.*")
        .join(clusters, "node")
        .selectExpr("cell AS _cell", "component AS _of_cell")
    )
    point_labels = (
        neighbour_counts.join(
            clusters.withColumnRenamed("node", "target"), "target", "left"
        )
        .groupBy(*named_columns(**{key: "source"}))
        .agg(*named_columns(_is_core=is_core_sql, _of_point="min(component)"))
    )
    with_cells = points.select("*", *named_columns(_cell=space.cell()))
    return skew_lookup_join(
        with_cells.join(point_labels, key, "left"), cell_labels, "_cell", "left"
    ).select(
        *points.columns,
        *named_columns(
            is_core="nvl(_is_core, true)",
            cluster=f"coalesce(_of_cell, _of_point, {NOISE})",
        ),
    )
