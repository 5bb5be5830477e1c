"""Two-dimensional force-directed layouts that keep graph neighbours close.

Graphs are fuzzy sets of edges, as in UMAP (McInnes, Healy and Melville, 2018): tables of ``head``, ``tail`` and
``weight`` that list each edge in both directions. The forces are those of t-SNE, with the all-pairs repulsion
approximated on a mesh (Linderman, Rachh, Hoskins, Steinerberger and Kluger, 2019).

Edges far outnumber points, so they are read in one direction only, serialized into compressed blocks, and never
reshuffled between iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stopwise.functions.expressions import literal, named_columns
from stopwise.operators.arrays import (
    to_matrix,
    numbers,
    parent_indices,
    to_list_array,
    element_positions,
)
from stopwise.operators.edge_blocks import (
    BlockGrid,
    symmetrize_edges,
    serialize_table,
    deserialize_tables,
    to_undirected_edges,
    aggregate_edge_weights,
)
from stopwise.operators.joins import union_all
from stopwise.runtime.scratch import materialize, release

NUM_ITERATIONS = 20
MOMENTUM = 0.75
# Standard deviation of the initial layout, in units of the distance at which pairwise forces level off.
INITIAL_SPREAD = 2.0
# Initial offset between coincident points, which repulsion could not separate otherwise.
JITTER = 0.02
MESH_CELLS = 128
# Default weight for an edge missing from one graph of an intersection, so that no point becomes isolated.
MISSING_EDGE_WEIGHT = 0.02

_CORNERS = tuple(product((0, 1), repeat=2))
_ENDPOINT_COLUMNS = ("head", "tail")
_BLOCK_SCHEMA = pa.schema(
    {
        "head_shard": "int32",
        "tail_shard": "int32",
        "size": "int64",
        "total_weight": "double",
        "edges": "binary",
    }
)
# A shard stores its points in parallel arrays, sorted by key. ``repeats`` counts the preceding points with the same key.
_SHARD_SCHEMA = "shard INT, repeats ARRAY<BIGINT>, x ARRAY<DOUBLE>, y ARRAY<DOUBLE>"


def build_fuzzy_graph(
    neighbour_lists: DataFrame, key: str, points: int | None = None
) -> DataFrame:
    """Build a symmetric weighted graph from neighbour lists. Pass their row count as ``points`` to skip counting them.

    Within a list, weights decay from 1 for the nearest neighbour to 1/e for the farthest. An edge listed by both of its
    endpoints gets the fuzzy union of the two weights.
    """
    head_columns = named_columns(
        head=key, nearest="get(distances, 0)", farthest="try_element_at(distances, -1)"
    )
    edges = neighbour_lists.select(
        *head_columns,
        F.inline(F.arrays_zip("neighbours", "distances")).alias("tail", "distance"),
    )
    weighted_edges = edges.select(
        "*",
        *named_columns(
            weight="exp(-nvl(try_divide(distance - nearest, farthest - nearest), 0))"
        ),
    )
    undirected_edges = to_undirected_edges(
        weighted_edges.selectExpr(
            "stack(2, head, tail, tail, head) AS (head, tail)", "weight"
        )
    )
    return _fuzzy_union(
        undirected_edges, neighbour_lists.count() if points is None else points
    )


def combine_graphs(
    one: DataFrame,
    other: DataFrame,
    how: Literal["union", "intersection"],
    points: int | None = None,
) -> DataFrame:
    """Return the fuzzy union or intersection of two graphs. Pass the number of ``points`` to skip counting them."""
    all_edges = to_undirected_edges(union_all([one, other]))
    points = (
        all_edges.selectExpr("explode(array(head, tail))").distinct().count()
        if points is None
        else points
    )
    if how == "union":
        return _fuzzy_union(all_edges, points)
    intersection_weight = (
        f"weight_max * if(weight_count > 1, weight_min, {MISSING_EDGE_WEIGHT})"
    )
    return symmetrize_edges(
        aggregate_edge_weights(all_edges, points).select(
            *_ENDPOINT_COLUMNS, *named_columns(weight=intersection_weight)
        )
    )


def lay_out(
    graph: DataFrame,
    start: DataFrame,
    key: str,
    spread: float,
    steps: int = NUM_ITERATIONS,
) -> DataFrame:
    """Compute a force-directed layout of ``graph`` from the initial ``x`` and ``y`` positions in ``start``.

    Each iteration joins the positions to the tiles that hold their edges and sums the attractive forces per point. Only
    the fixed-size repulsion mesh is collected to the driver. The result is centred and scaled to the standard
    deviation ``spread``.
    """
    start = materialize(start.select(*named_columns(head=key), "x", "y"), "start")
    grid, key_type = (
        BlockGrid.of(start.sparkSession, start.count()),
        dict(start.dtypes)["head"],
    )
    jitter_exprs = {
        axis: f"{axis} + xxhash64('{axis}', head) / pow(2, 63) * {JITTER}"
        for axis in "xy"
    }
    points = _rescale_positions(start, INITIAL_SPREAD).select(
        *named_columns(shard=grid.shard_of("head")),
        "head",
        *named_columns(**jitter_exprs),
    )
    initial_shards = materialize(
        grid.by_shard(points).applyInArrow(
            _init_shard, f"{_SHARD_SCHEMA}, keys ARRAY<{key_type}>"
        ),
        "layout",
    )

    # An edge attracts both of its endpoints, so halve the weight of self-loops to avoid counting them twice.
    endpoint_exprs = {
        endpoint: f"try_cast({endpoint} AS {key_type})"
        for endpoint in _ENDPOINT_COLUMNS
    }
    edges = to_undirected_edges(graph).select(
        *named_columns(**endpoint_exprs, weight="if(head <=> tail, weight / 2, weight)")
    )
    cogrouped = grid.edges_by_block(edges).cogroup(
        grid.shards_by_block(initial_shards.select("shard", "keys", "repeats"))
    )
    blocks = materialize(
        cogrouped.applyInArrow(_index_block_edges, from_arrow_schema(_BLOCK_SCHEMA)),
        "edges",
    )
    num_edges, total_weight = blocks.selectExpr(
        "nvl(sum(size), 0)", "2 * sum(total_weight)"
    ).first()
    grid = grid.for_edges(num_edges)
    # Caching preserves the partitioning, so joins don't reshuffle the tiles. Lost tiles are recomputed from the files.
    tiles = grid.blocks_in_tiles(blocks.where("size > 0")).persist(
        StorageLevel.DISK_ONLY
    )

    previous_shards = shards = initial_shards.drop("keys")
    try:
        for step in range(steps if tiles.count() else 0):
            learning_rate = min(1.0, 2.5 * (1 - step / steps))
            updated_shards = materialize(
                _update_positions(
                    grid, tiles, previous_shards, shards, total_weight, learning_rate
                ),
                "layout",
            )
            release(previous_shards)
            previous_shards, shards = shards, updated_shards
    finally:
        tiles.unpersist()
    shard_keys, final_shards = (
        df.repartitionById(grid.shards, "shard")
        for df in (initial_shards.select("shard", "keys"), shards)
    )
    layout_df = final_shards.join(shard_keys.hint("shuffle_hash"), "shard").selectExpr(
        "inline(arrays_zip(keys, x, y)) AS (head, x, y)"
    )
    layout_df = materialize(layout_df, "layout")
    release(start, initial_shards, blocks, previous_shards, shards)
    return _rescale_positions(layout_df, spread).withColumnRenamed("head", key)


def _fuzzy_union(edges: DataFrame, points: int) -> DataFrame:
    union_weight = "weight_sum - if(weight_count > 1, weight_min * weight_max, 0)"
    return symmetrize_edges(
        aggregate_edge_weights(edges, points).select(
            *_ENDPOINT_COLUMNS, *named_columns(weight=union_weight)
        )
    )


def _rescale_positions(points: DataFrame, spread: float) -> DataFrame:
    *means, variance = points.selectExpr(
        "avg(x)", "avg(y)", "(var_pop(x) + var_pop(y)) / 2"
    ).first()
    scale = literal(spread / variance**0.5 if variance else 1.0)
    return points.select(
        "head",
        *named_columns(
            **{
                axis: f"({axis} - {literal(mean)}) * {scale}"
                for axis, mean in zip("xy", means)
            }
        ),
    )


def _init_shard(points: pa.Table) -> pa.Table:
    """Pack the points of one shard into a single row of arrays, sorted by key."""
    points = points.sort_by([(name, "ascending") for name in ("head", "x", "y")])
    keys = points["head"].combine_chunks()
    repeats = np.arange(len(keys)) - numbers(pc.index_in(keys, keys))
    row = _build_shard_row(points["shard"][:1], repeats, to_matrix(points, "xy").T)
    return row.append_column("keys", pa.ListArray.from_arrays([0, len(keys)], keys))


def _build_shard_row(
    shard: pa.ChunkedArray, repeats: np.ndarray, positions: np.ndarray
) -> pa.Table:
    arrays = zip(("repeats", "x", "y"), (repeats, *positions))
    return pa.table(
        {"shard": shard}
        | {name: to_list_array(values[None]) for name, values in arrays}
    )


def _index_block_edges(pieces: pa.Table, shards: pa.Table) -> pa.Table:
    """Pack one block's edges into a row, replacing endpoint keys with indices into their shards.

    As in an inner join, an edge with an unmatched endpoint is dropped, and an edge is repeated for each duplicate key.
    """
    if not pieces.num_rows or not shards.num_rows:
        weights = [
            {"total_weight": pc.sum(deserialize_tables([chunk])["weight"]).as_py()}
            for chunk in pieces["edges"]
        ]
        return pa.Table.from_pylist(weights, _BLOCK_SCHEMA)
    edges, shards = deserialize_tables(pieces["edges"]), shards.sort_by("shard").take(
        [0, shards.num_rows - 1]
    )
    key_indices = {
        endpoint: pc.index_in(edges[endpoint], keys.values, skip_nulls=True)
        for endpoint, keys in zip(_ENDPOINT_COLUMNS, shards["keys"])
    }
    heads, tails, weights = map(
        numbers, pa.table(key_indices | {"weight": edges["weight"]}).drop_null().columns
    )
    row = {"size": len(weights), "total_weight": pc.sum(edges["weight"]).as_py()}
    if len(weights):
        head_counts, tail_counts = (
            np.bincount(_first_occurrence_indices(repeats))
            for repeats in shards["repeats"]
        )
        pair_counts = head_counts[heads] * tail_counts[tails]
        edge_indices = parent_indices(pair_counts)
        head_offsets, tail_offsets = np.divmod(
            element_positions(pair_counts), tail_counts[tails[edge_indices]]
        )
        endpoint_indices = {
            "head": np.int32(heads[edge_indices] + head_offsets),
            "tail": np.int32(tails[edge_indices] + tail_offsets),
        }
        row["head_shard"], row["tail_shard"] = shards["shard"].to_pylist()
        row["edges"] = serialize_table(
            pa.table(endpoint_indices | {"weight": weights[edge_indices]})
        )
    return pa.Table.from_pylist([row], _BLOCK_SCHEMA)


def _first_occurrence_indices(repeats: pa.ListScalar) -> np.ndarray:
    """Return, for each point in a shard, the index of the first point with the same key."""
    return np.arange(len(repeats)) - numbers(repeats.values)


def _update_positions(
    grid: BlockGrid,
    tiles: DataFrame,
    earlier: DataFrame,
    shards: DataFrame,
    total_weight: float,
    rate: float,
) -> DataFrame:
    """Run one iteration, with momentum from the previous positions in ``earlier``. Points without edges don't move."""
    field, cell_width = _build_repulsion_mesh(
        shards.selectExpr("inline(arrays_zip(x, y))")
    )

    def update_shard(shard: pa.Table, partial_sums: pa.Table) -> pa.Table:
        shard = shard.sort_by("age")
        positions, previous_positions = (
            np.array([numbers(shard[axis][age].values) for axis in "xy"])
            for age in (0, 1)
        )
        repeats = shard["repeats"][0]
        sums, first_indices = np.zeros((3, len(repeats))), _first_occurrence_indices(
            repeats
        )
        for tile_sums in partial_sums.sort_by("tile")["sums"]:
            sums += numbers(tile_sums.values).reshape(sums.shape)
        *attraction, stiffness = (
            np.bincount(first_indices, total)[first_indices] for total in sums
        )
        forces = rate * (
            np.array(attraction)
            + _interpolate_repulsion(positions, field * total_weight, cell_width)
        )
        displacements = np.divide(
            forces, stiffness, out=np.zeros_like(forces), where=stiffness != 0
        )
        displacements += MOMENTUM * (positions - previous_positions)
        return _build_shard_row(
            shard["shard"][:1], numbers(repeats.values), positions + displacements
        )

    coord_exprs = {
        f"{endpoint}_{axis}": f"shards[{endpoint}_shard].{axis}"
        for endpoint in _ENDPOINT_COLUMNS
        for axis in "xy"
    }
    attraction_df = (
        tiles.join(
            grid.shards_in_tiles(shards.select("shard", "x", "y")).hint("shuffle_hash"),
            "tile",
        )
        .select(
            "tile", "head_shard", "tail_shard", "edges", *named_columns(**coord_exprs)
        )
        .mapInArrow(_compute_attraction, "shard INT, tile INT, sums ARRAY<DOUBLE>")
    )
    shard_history = union_all(
        df.select("*", *named_columns(age=str(age)))
        for age, df in enumerate((shards, earlier))
    )
    return (
        grid.by_shard(shard_history)
        .cogroup(grid.by_shard(attraction_df))
        .applyInArrow(update_shard, _SHARD_SCHEMA)
    )


def _compute_attraction(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum, per tile and point, the x and y edge forces and the stiffness that converts force to displacement."""
    sums = {}
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        edges = deserialize_tables(block["edges"])
        indices, weights = {
            endpoint: numbers(edges[endpoint]).astype(np.intp)
            for endpoint in _ENDPOINT_COLUMNS
        }, numbers(edges["weight"])
        coords = {
            (endpoint, axis): numbers(block[f"{endpoint}_{axis}"][0].values)
            for endpoint in _ENDPOINT_COLUMNS
            for axis in "xy"
        }
        dx, dy = (
            coords["tail", axis][indices["tail"]]
            - coords["head", axis][indices["head"]]
            for axis in "xy"
        )
        spring_constants = weights / (1 + dx * dx + dy * dy)
        terms = (
            spring_constants * dx,
            spring_constants * dy,
            spring_constants + weights / 1000,
        )
        for endpoint, sign in zip(_ENDPOINT_COLUMNS, (1, -1)):
            totals = np.array(
                [
                    np.bincount(indices[endpoint], term, len(coords[endpoint, "x"]))
                    for term in terms
                ]
            )
            group_key = block[f"{endpoint}_shard"][0].as_py(), block["tile"][0].as_py()
            sums[group_key] = sums.get(group_key, 0) + totals * [[sign], [sign], [1]]
    for (shard, tile), totals in sums.items():
        row = {
            "shard": np.int32([shard]),
            "tile": np.int32([tile]),
            "sums": to_list_array(totals.reshape(1, -1)),
        }
        yield pa.record_batch(row)


def _build_repulsion_mesh(points: DataFrame) -> tuple[np.ndarray, float]:
    """Return the repulsion at each mesh node and the cell width. Points are weighted bilinearly onto cell corners."""
    cell_width = (
        2.01
        * points.selectExpr("max(greatest(abs(x), abs(y)))").first()[0]
        / MESH_CELLS
    )
    mesh_points = points.select(
        "*",
        *named_columns(
            **{
                f"at_{axis}": f"{axis} / {literal(cell_width)} + {MESH_CELLS // 2}"
                for axis in "xy"
            }
        ),
    )
    mesh_points = mesh_points.select(
        "*", *named_columns(column="int(at_x)", row="int(at_y)")
    )
    corner_weights = [
        f"abs(at_x - column - {1 - dx}) * abs(at_y - row - {1 - dy})"
        for dx, dy in _CORNERS
    ]
    sum_exprs = {
        f"share_{corner}": f"sum({weight})"
        for corner, weight in enumerate(corner_weights)
    }
    cells = (
        mesh_points.groupBy("column", "row").agg(*named_columns(**sum_exprs)).toArrow()
    )

    corners = [
        (numbers(cells["column"]) + dx, numbers(cells["row"]) + dy)
        for dx, dy in _CORNERS
    ]
    masses = np.zeros((2 * MESH_CELLS + 2,) * 2)
    for nodes, mass in zip(corners, to_matrix(cells, list(sum_exprs)).T):
        masses[nodes] += mass
    return (
        _compute_repulsion_field(masses, cell_width)[
            : MESH_CELLS + 1, : MESH_CELLS + 1
        ].copy(),
        cell_width,
    )


def _interpolate_repulsion(
    positions: np.ndarray, field: np.ndarray, cell: float
) -> np.ndarray:
    """Bilinearly interpolate each point's x and y repulsion from the corners of its mesh cell."""
    mesh_coords = positions / cell + MESH_CELLS // 2
    (columns, rows), (frac_x, frac_y) = mesh_coords.astype(int), mesh_coords % 1
    repulsion = sum(
        field[columns + dx, rows + dy]
        * np.abs(frac_x - (1 - dx))
        * np.abs(frac_y - (1 - dy))
        for dx, dy in _CORNERS
    )
    return np.array([repulsion.real, repulsion.imag])


def _compute_repulsion_field(masses: np.ndarray, cell: float) -> np.ndarray:
    """Compute the repulsion at each node as a complex number, normalised by the total pairwise affinity.

    Half of the mesh along each axis is zero padding for the FFT convolution.
    """
    axis_offsets = np.fft.fftfreq(len(masses), 1 / len(masses)) * cell
    offsets = axis_offsets[:, None] + 1j * axis_offsets
    affinity = 1 / (1 + np.abs(offsets) ** 2)
    spectrum = np.fft.fft2(masses)
    total_affinity = (
        np.fft.ifft2(spectrum * np.fft.fft2(affinity)).real * masses
    ).sum()
    return np.fft.ifft2(spectrum * np.fft.fft2(offsets * affinity**2)) / total_affinity
