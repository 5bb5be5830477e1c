"""Grid-based radius search that compares cells instead of all pairs of points.

Cells are sized so that all points in a cell are within the radius of each other. A dense cluster of any size therefore
reduces to a few cells, and it only remains to check whether two adjacent cells contain a pair within the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.runtime.scratch import materialize

# Two cells are compared point by point only if one of them has at most this many points.
DIRECT_LIMIT = 128
# Otherwise both are split into SPLIT_FACTOR subcells per axis, up to MAX_DEPTH times.
SPLIT_FACTOR = 4
MAX_DEPTH = 16
# Side length, in radii, of the blocks used as the join key when finding adjacent cells.
BLOCK_RADII = 8

_EDGE_COLUMNS = ["source", "target"]


@dataclass(frozen=True)
class Space:
    """Coordinate columns, search radius and distance metric. Points that differ in a ``groups`` column never match."""

    axes: tuple[str, ...]
    radius: float
    metric: Literal["euclidean", "manhattan"] = "euclidean"
    groups: tuple[str, ...] = ()

    @property
    def side(self) -> float:
        """The cell side length, chosen so that the cell diagonal is slightly shorter than the radius."""
        diagonal = (
            math.sqrt(len(self.axes)) if self.metric == "euclidean" else len(self.axes)
        )
        return self.radius / diagonal * (1 - 1e-6)

    @property
    def position(self) -> str:
        """SQL for a point's coordinates as a struct."""
        return f"struct({', '.join(self.axes)})"

    def cell(self, depth: int = 0) -> str:
        """Return SQL for a point's grid cell after ``depth`` subdivisions."""
        indexes = (
            f"floor({axis} / {literal(self.side)} * {SPLIT_FACTOR**depth}) AS {axis}"
            for axis in self.axes
        )
        return f"struct({', '.join([*self.groups, *indexes])})"

    def near(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two positions are within the radius."""
        return self._within(
            f"abs({left}.{axis} - {right}.{axis})" for axis in self.axes
        )

    def may_touch(self, low: str, high: str, box: str) -> str:
        """Return a SQL predicate for whether the box from ``low`` to ``high`` is within the radius of ``box``."""
        return self._within(
            f"greatest({low}.{axis} - {box}.high.{axis}, {box}.low.{axis} - {high}.{axis}, 0)"
            for axis in self.axes
        )

    def _within(self, gaps: Iterable[str]) -> str:
        if self.metric == "euclidean":
            return f"({' + '.join(f'{gap} * {gap}' for gap in gaps)} <= {literal(float(self.radius) ** 2)})"
        return f"({' + '.join(gaps)} <= {literal(float(self.radius))})"


def summarise_cells(
    points: DataFrame, key: str, space: Space, depth: int = 0
) -> DataFrame:
    """Aggregate points into one ``box`` struct per cell.

    It holds the point count (``size``), minimum key (``node``), that point's position (``witness``) and bounding box.
    """

    def aggregate_axes(template: str) -> str:
        return f"struct({', '.join(f'{template.format(axis)} AS {axis}' for axis in space.axes)})"

    box_sql = f"""struct(cell, count(*) AS size, min({key}) AS node, {aggregate_axes(f"min_by({{}}, {key})")} AS witness,
        {aggregate_axes("min({})")} AS low, {aggregate_axes("max({})")} AS high)"""
    group_keys = {"cell": space.cell(depth)} | (
        {"parent": space.cell(depth - 1)} if depth else {}
    )
    return (
        points.select(key, *space.axes, *named_columns(**group_keys))
        .groupBy(*group_keys)
        .agg(*named_columns(box=box_sql))
        .drop("cell")
    )


def find_adjacent_cells(
    cells: DataFrame, other_cells: DataFrame, space: Space
) -> DataFrame:
    """Return pairs of boxes, ``a`` from ``cells`` and ``b`` from ``other_cells``, within the radius of each other.

    The grid bounds the number of cells in a block, regardless of how many points they contain.
    """
    block_size = literal(float(BLOCK_RADII * space.radius))
    margin = literal(space.radius + 1.01 * space.side)
    group_keys = {name: f"box.cell.{name}" for name in space.groups}
    block_keys = {axis: f"floor(box.low.{axis} / {block_size})" for axis in space.axes}
    query_cells = cells.select(*named_columns(a="box", **group_keys))
    for axis in space.axes:
        blocks_sql = f"sequence(floor((a.low.{axis} - {margin}) / {block_size}), floor((a.low.{axis} + {margin}) / {block_size}))"
        query_cells = query_cells.selectExpr("*", f"explode({blocks_sql}) AS {axis}")
    pairs = query_cells.join(
        other_cells.select(*named_columns(b="box", **group_keys, **block_keys)),
        [*group_keys, *block_keys],
    )
    return pairs.filter(space.may_touch("a.low", "a.high", "b")).select("a", "b")


def join_points_within_radius(
    points: DataFrame, key: str, pairs: DataFrame, space: Space, depth: int = 0
) -> DataFrame:
    """Expand each cell pair to one row per point pair within the radius, with point keys ``in_a`` and ``in_b``.

    The cost is linear in the number of points as long as the ``a`` cells are small.
    """

    def select_points(side: str) -> DataFrame:
        columns = {
            f"cell_{side}": space.cell(depth),
            f"in_{side}": key,
            f"at_{side}": space.position,
        }
        return points.select(*named_columns(**columns))

    return (
        pairs.selectExpr("*", "a.cell AS cell_a", "b.cell AS cell_b")
        .join(select_points("a"), "cell_a")
        .filter(space.may_touch("at_a", "at_a", "b"))
        .join(select_points("b"), "cell_b")
        .filter(space.near("at_a", "at_b"))
    )


def find_linked_cells(
    points: DataFrame,
    key: str,
    cells: DataFrame,
    space: Space,
    direct_limit: int = DIRECT_LIMIT,
) -> DataFrame:
    """Return ``source`` to ``target`` edges between cells that have a pair of points within the radius.

    Most pairs are resolved by comparing their representative points (``witness``). Unresolved pairs of dense cells are
    subdivided and pruned by bounding box, which avoids comparing two dense cells point by point.
    """
    adjacent = find_adjacent_cells(cells, cells, space).filter("a.node < b.node")
    pairs = materialize(
        adjacent.selectExpr("a.node AS source", "b.node AS target", "a", "b"),
        "cell-pairs",
    )
    edges = []
    for depth in range(MAX_DEPTH + 1):
        confirmed_edges = pairs.filter(space.near("a.witness", "b.witness")).select(
            *_EDGE_COLUMNS
        )
        unresolved = (
            pairs.join(confirmed_edges, _EDGE_COLUMNS, "left_anti") if depth else pairs
        )
        unresolved = unresolved.filter(f"NOT {space.near('a.witness', 'b.witness')}")
        needs_split = (
            f"least(a.size, b.size) > {direct_limit} AND {depth} < {MAX_DEPTH}"
        )
        smaller_first = unresolved.filter(f"NOT ({needs_split})").selectExpr(
            *_EDGE_COLUMNS,
            "if(a.size <= b.size, a, b) AS a",
            "if(a.size <= b.size, b, a) AS b",
        )
        edges += [
            confirmed_edges,
            join_points_within_radius(points, key, smaller_first, space, depth).select(
                *_EDGE_COLUMNS
            ),
        ]
        dense_pairs = unresolved.filter(needs_split)
        if dense_pairs.isEmpty():
            break
        points, pairs = _subdivide_cells(points, key, dense_pairs, space, depth)
    return union_all(edges)


def _subdivide_cells(
    points: DataFrame, key: str, pairs: DataFrame, space: Space, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points in the paired cells, and the subcell pairs whose bounding boxes are within the radius."""
    cells = pairs.selectExpr("explode(array(a.cell, b.cell)) AS _cell").distinct()
    points_with_cell = points.select(
        key, *space.groups, *space.axes, *named_columns(_cell=space.cell(depth))
    )
    points = materialize(
        skew_lookup_join(points_with_cell, cells, "_cell", "left_semi").drop("_cell"),
        "crowded-points",
    )
    subcells = summarise_cells(points, key, space, depth + 1)
    subcell_pairs = (
        pairs.selectExpr(*_EDGE_COLUMNS, "a.cell AS whole_a", "b.cell AS whole_b")
        .join(subcells.selectExpr("parent AS whole_a", "box AS a"), "whole_a")
        .join(subcells.selectExpr("parent AS whole_b", "box AS b"), "whole_b")
        .filter(space.may_touch("a.low", "a.high", "b"))
    )
    return points, materialize(
        subcell_pairs.select(*_EDGE_COLUMNS, "a", "b"), "cell-pairs"
    )
