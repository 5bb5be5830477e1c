"""Exact k-nearest-neighbour search for low-dimensional data.

A neighbour list is a row with the arrays ``neighbours`` (keys) and ``distances``, nearest first.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.operators.arrays import to_matrix, to_list_array, flatten_lists
from stopwise.operators.joins import skew_lookup_join
from stopwise.operators.ranking import first_per_key
from stopwise.operators.tiling import BOXES_PER_LAYER, Tiling
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import task_count

DISTINCT_POINTS_PER_TILE = 50_000
DISTANCES_PER_BLOCK = 1 << 15

_NEIGHBOUR_COLUMNS = ("neighbours", "distances")


def euclidean_neighbours(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    k: int,
    points_per_tile: int = DISTINCT_POINTS_PER_TILE,
    boxes_per_layer: int = BOXES_PER_LAYER,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours, excluding the point itself.

    Points are deduplicated by coordinates before the search. Each distinct point is first queried against its own tile,
    which gives an upper bound on its search radius, and then only against the other tiles within that radius.
    """
    distinct_points = materialize(
        group_duplicate_points(points, key, axes, k + 1), "places"
    )
    num_distinct = distinct_points.count()
    num_tasks = task_count(points.sparkSession, num_distinct, points_per_tile)
    tiling = Tiling.fit(distinct_points, axes, num_distinct, num_tasks, boxes_per_layer)
    schema = (
        ", ".join(f"{axis} DOUBLE" for axis in axes)
        + ", neighbours ARRAY<BIGINT>, distances ARRAY<DOUBLE>"
    )

    def search_tile(queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        keys, member_counts = flatten_lists(tile_points["members"])
        indices, distances = nearest(
            to_matrix(queries, axes),
            np.repeat(to_matrix(tile_points, axes), member_counts, axis=0),
            k + 1,
        )
        neighbour_lists = queries.select(axes).append_column(
            "neighbours", to_list_array(keys[indices])
        )
        return neighbour_lists.append_column("distances", to_list_array(distances))

    def search_local_tile(tile_points: pa.Table) -> pa.Table:
        tile_points = tile_points.sort_by([(axis, "ascending") for axis in axes])
        neighbour_lists = search_tile(tile_points, tile_points)
        distances, lengths = flatten_lists(neighbour_lists["distances"])
        radii = np.where(lengths > k, distances[np.cumsum(lengths) - 1], np.inf)
        local_tile = tile_points["tile"][0].as_py()
        tiles, query_indices = zip(*tiling.reached(to_matrix(tile_points, axes), radii))
        tiles, query_indices = np.repeat(
            np.int32(tiles), [len(indices) for indices in query_indices]
        ), np.concatenate(query_indices)
        tiles, query_indices = (
            tiles[tiles != local_tile],
            query_indices[tiles != local_tile],
        )
        remote_tiles = to_list_array(
            tiles[np.argsort(query_indices, kind="stable")],
            np.bincount(query_indices, minlength=len(radii)),
        )
        return neighbour_lists.append_column("visits", remote_tiles)

    local_results = tiling.group(tiling.assign(distinct_points)).applyInArrow(
        search_local_tile, f"{schema}, visits ARRAY<INT>"
    )
    local_results = materialize(local_results, "neighbours")
    remote_queries = tiling.group(
        local_results.selectExpr(*axes, "explode(visits) AS tile")
    )
    remote_results = remote_queries.cogroup(
        tiling.group(tiling.assign(distinct_points))
    ).applyInArrow(search_tile, schema)
    neighbour_lists = merge_neighbour_lists(
        local_results.drop("visits").unionByName(remote_results), axes, k + 1
    )
    return drop_self_matches(
        skew_lookup_join(points.select(key, *axes), neighbour_lists, axes), key, k
    )


def nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of and distances to each query's ``k`` nearest candidates, nearest first.

    Queries are bisected until each block is small enough for a brute-force search. By the triangle inequality, a block
    needs only the candidates within its centre's search radius plus the block's diameter.
    """
    k = min(k, len(candidates))
    indices = np.zeros((len(queries), k), dtype=int)
    distances = np.zeros((len(queries), k))
    stack = (
        [(np.arange(len(queries)), np.arange(len(candidates)))] if indices.size else []
    )
    while stack:
        block, candidate_indices = stack.pop()
        low = queries[block].min(axis=0)
        high = queries[block].max(axis=0)
        centre_distances = np.linalg.norm(
            candidates[candidate_indices] - (low + high) / 2, axis=1
        )
        radius = np.partition(centre_distances, k - 1)[k - 1] + np.linalg.norm(
            high - low
        )
        candidate_indices = candidate_indices[centre_distances <= radius * (1 + 1e-9)]
        if len(block) > 1 and len(block) * len(candidate_indices) > DISTANCES_PER_BLOCK:
            block = block[
                np.argsort(queries[block, np.argmax(high - low)], kind="stable")
            ]
            stack += [(half, candidate_indices) for half in np.array_split(block, 2)]
        else:
            squared_distances = sum(
                np.subtract.outer(*pair) ** 2
                for pair in zip(queries[block].T, candidates[candidate_indices].T)
            )
            top_k = smallest_k_indices(squared_distances, k)
            indices[block], distances[block] = candidate_indices[top_k], np.sqrt(
                np.take_along_axis(squared_distances, top_k, axis=1)
            )
    return indices, distances


def smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values (or all, if there are fewer), smallest first."""
    if values.shape[1] <= k:
        return np.argsort(values, axis=1)
    top_k = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_k, np.argsort(np.take_along_axis(values, top_k, axis=1), axis=1), axis=1
    )


def group_duplicate_points(
    points: DataFrame, key: str, columns: Sequence[str], k: int
) -> DataFrame:
    """Deduplicate points by ``columns``, collecting the first ``k`` keys of each group as ``members``.

    Duplicates are equidistant from any other point, so a list of ``k`` neighbours never needs more than ``k`` of them.
    """
    limited_df = first_per_key(points.select(key, *columns), columns, key, k)
    return limited_df.groupBy(*columns).agg(
        *named_columns(members=f"sort_array(collect_list({key}))")
    )


def merge_neighbour_lists(
    neighbour_lists: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Merge each group's lists into its ``k`` nearest distinct neighbours, keeping the minimum distance to each.

    Assumes only a few lists per group.
    """
    entries_sql = "sort_array(flatten(collect_list(arrays_zip(distances, neighbours))))"
    merged_df = neighbour_lists.groupBy(*group_cols).agg(
        *named_columns(entries=entries_sql)
    )
    # A neighbour's first entry has its minimum distance. The one-element array binds ``keys`` so it is evaluated once.
    top_k_sql = f"transform(slice(array_distinct(keys), 1, {k}), key -> entries[int(array_position(keys, key)) - 1])"
    top_k_df = merged_df.selectExpr(
        *group_cols,
        f"explode(transform(array(entries.neighbours), keys -> {top_k_sql})) AS kept",
    )
    return top_k_df.select(*group_cols, "kept.neighbours", "kept.distances")


def drop_self_matches(neighbour_lists: DataFrame, key: str, k: int) -> DataFrame:
    """Remove each point from its own list of ``k + 1`` neighbours, or drop the last entry if duplicates displaced it."""
    trim_exprs = {
        name: f"concat(slice({name}, 1, _own - 1), slice({name}, _own + 1, {k}))"
        for name in _NEIGHBOUR_COLUMNS
    }
    drop_position = f"int(nvl(nullifzero(array_position(neighbours, {key})), {k + 1}))"
    return neighbour_lists.select("*", *named_columns(_own=drop_position)).select(
        key, *named_columns(**trim_exprs)
    )


def explode_neighbours(neighbour_lists: DataFrame, key: str) -> DataFrame:
    """Return one row per point and neighbour, with a 1-based ``rank``, ``neighbour_id`` and ``distance``."""
    exploded_df = neighbour_lists.selectExpr(
        key, "distances", "posexplode(neighbours) AS (place, neighbour_id)"
    )
    return exploded_df.selectExpr(
        key, "place + 1 AS rank", "neighbour_id", "distances[place] AS distance"
    )
