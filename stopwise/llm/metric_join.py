"""Exact set similarity self-join on Jaccard distance, using pivot-based Voronoi partitioning.

Sets are replicated to every region that may contain a match, so a pair can occur more than once. To avoid duplicates,
each replica carries ``tags``, and replicas that share a tag are not compared because that pair is handled elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.errors import ConfigurationError
from stopwise.functions.expressions import literal, named_columns
from stopwise.llm.shingles import find_candidate_pivots
from stopwise.operators.arrays import numbers, parent_indices, flatten_lists
from stopwise.operators.components import label_components
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.operators.ranking import first_per_key
from stopwise.runtime.scratch import materialize

# Widens the distance bounds so that rounding errors can only cause extra replication, never a missed pair.
_EPSILON = 1e-9
# Region tags are non-negative pivot ids. The other tag types are offset from these negative base values.
_SLAB_TAG = -1
_VISIT_TAG = -2
_BALL_TAG = -(1 << 20)
_MEMBER_COLUMNS = ("region", "set_id", "size", "ball", "tags")
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and partitioning settings for the join.

    Two sets are linked if their Jaccard similarity is at least ``similarity_percent``. The other settings only affect
    partitioning. A region with more than ``leaf_sets`` sets is split using ``pivots`` sampled pivots. Each task compares
    two slabs (blocks of sets), each limited to about ``slab_sets`` sets or ``slab_shingles`` shingles, whichever is
    reached first.
    """

    similarity_percent: int = 80
    leaf_sets: int = 64
    pivots: int = 8
    slab_sets: int = 768
    slab_shingles: int = 1 << 19

    def __post_init__(self):
        if not 0 < self.similarity_percent <= 100:
            raise ConfigurationError("similarity_percent must be from 1 to 100")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.similarity_percent / 100


def metric_join(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find similarity links among distinct sets, given their ``set_id``, ``size``, ``shingles`` and ``copies`` count.

    The output does not enumerate pairs. Each row places ``set_id`` in the same connected component as ``reaches``.
    Summing ``links`` for a set gives the total ``copies`` of all other sets it is linked to.

    1. Assign initial regions through an inverted index, with a data-dependent number of pivots. Nearly all sets are at
       distance 1 from any given pivot, so a fixed sample of pivots would not separate them.
    2. Group sets within half the radius of a pivot into a ball. The triangle inequality links them without comparison.
    3. Recursively split oversized regions into Voronoi regions, as long as that reduces the work.
    4. Compare the remaining candidates exactly, in tiles of bounded size.
    """
    regions = _assign_initial_regions(
        find_candidate_pivots(sets, settings.similarity_percent)
    )
    assignments = materialize(_assign_balls(regions, sets, settings), "balls")
    ball_sizes = assignments.groupBy("ball").agg(
        *named_columns(all_copies="sum(copies)")
    )
    ball_links = skew_lookup_join(assignments, ball_sizes, "ball").select(
        "set_id", *named_columns(reaches="ball", links="all_copies - copies")
    )

    members = _explode_region_members(assignments, settings)
    candidate_sets = materialize(
        sets.join(members.select("set_id"), "set_id", "semi"), "unsettled-sets"
    )
    tiles = _assign_tiles(
        _split_recursively(members, candidate_sets, settings), settings
    ).join(candidate_sets, "set_id")
    tile_links = tiles.groupBy("region", "tile").applyInArrow(
        lambda tile: _join_tile(tile, settings.similarity_percent),
        "set_id BIGINT, reaches BIGINT, links BIGINT",
    )
    return materialize(ball_links.filter("links > 0").union(tile_links), "links")


def _assign_initial_regions(candidate_pivots: DataFrame) -> DataFrame:
    """Assign each set its ``regions``, remapping every pivot to its own smallest pivot to avoid most replication."""
    pivot_mapping = (
        candidate_pivots.groupBy("set_id")
        .agg(*named_columns(heir="min(pivot)"))
        .withColumnRenamed("set_id", "pivot")
    )
    merged = skew_lookup_join(candidate_pivots, pivot_mapping, "pivot", "left")
    return merged.groupBy("set_id").agg(
        *named_columns(regions="array_sort(collect_set(nvl(heir, pivot)))")
    )


def _assign_balls(
    regions: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign each set a ``ball`` id: its first pivot if that is within half the radius, otherwise its own id."""
    centres = sets.select(*named_columns(pivot="set_id", centre="shingles"))
    with_centres = (
        regions.join(sets, "set_id")
        .select("*", *named_columns(pivot="regions[0]"))
        .join(centres, "pivot")
    )
    with_centres = with_centres.select(
        "*", *named_columns(shared="size(array_intersect(shingles, centre))")
    )
    within_half_radius = f"200L * shared >= {100 + settings.similarity_percent} * (size + size(centre) - shared)"
    return with_centres.select(
        "set_id",
        "size",
        "copies",
        "regions",
        *named_columns(ball=f"if({within_half_radius}, pivot, set_id)"),
    )


def _explode_region_members(
    assignments: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per set and region, where the region has a set of compatible size from a different ball."""
    band_ratio = literal(100.1 / settings.similarity_percent)
    members = assignments.selectExpr(
        "*", "posexplode(regions) AS (place, pivot)"
    ).select(
        "set_id",
        "size",
        "ball",
        *named_columns(region="string(pivot)", band=f"floor(log({band_ratio}, size))"),
        *named_columns(
            tags=f"array_append(slice(regions, 1, place), {_BALL_TAG} - ball)"
        ),
    )
    bands = members.groupBy("region", "band").agg(
        *named_columns(first="min(ball)", last="max(ball)")
    )
    band_window = "OVER (PARTITION BY region ORDER BY band RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    mixed_bands = bands.select(
        "region",
        "band",
        *named_columns(mixed=f"min(first) {band_window} < max(last) {band_window}"),
    ).filter("mixed")
    return materialize(
        members.join(mixed_bands, ["region", "band"]).select(*_MEMBER_COLUMNS),
        "members",
    )


def _split_recursively(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Split regions until they fit in ``leaf_sets`` or splitting no longer halves the number of candidate pairs."""
    leaves = []
    for depth in count(1):
        oversized = (
            members.groupBy("region")
            .agg(*named_columns(crowd="count(*)"))
            .filter(f"crowd > {settings.leaf_sets}")
        )
        oversized = materialize(oversized, "crowded")
        if oversized.isEmpty():
            return materialize(union_all([*leaves, members]), "leaves")
        subregions = materialize(
            _voronoi(members.join(oversized, "region", "semi"), sets, settings, depth),
            "parts",
        )
        pair_counts = (
            subregions.groupBy("region", "part")
            .count()
            .groupBy("region")
            .agg(*named_columns(pairs="sum(pow(count, 2))"))
        )
        to_split = materialize(
            pair_counts.join(oversized, "region")
            .filter("pairs <= pow(crowd, 2) / 2")
            .select("region"),
            "split",
        )
        leaves.append(members.join(to_split, "region", "anti"))
        members = subregions.join(to_split, "region").select(
            *named_columns(region="concat(region, '/', part)"), *_MEMBER_COLUMNS[1:]
        )


def _voronoi(
    members: DataFrame, sets: DataFrame, settings: JoinSettings, depth: int
) -> DataFrame:
    """Assign each member to its nearest pivot's cell (``part``), and replicate it to nearby lower-numbered cells.

    The nearest pivot of a matching set is at most two radii farther from a set than the set's own nearest pivot. Sets
    beyond ``outlier_distance`` from all pivots go to a final outlier cell; otherwise they would lie on every boundary.
    """
    padded_radius = settings.radius + _EPSILON
    outlier_distance = max(1 - 2 * settings.radius, settings.similarity_percent / 200)
    sampled = first_per_key(
        members.select("region", "set_id"),
        ["region"],
        f"xxhash64({depth}, set_id)",
        settings.pivots,
    )
    shingles = sets.select("set_id", "shingles")
    pivots = (
        sampled.join(shingles, "set_id")
        .groupBy("region")
        .agg(*named_columns(centres="array_sort(collect_list(shingles))"))
    )
    distance = "2 - (size + size(centre)) / size(array_union(shingles, centre))"
    with_distances = materialize(
        members.join(shingles, "set_id")
        .join(materialize(pivots, "centres"), "region")
        .select(
            *_MEMBER_COLUMNS,
            *named_columns(distances=f"transform(centres, centre -> {distance})"),
        ),
        "distances",
    )
    min_distance = "array_min(distances)"
    primary_cell = f"if({min_distance} <= {literal(outlier_distance)}, array_position(distances, {min_distance}) - 1, size(distances))"
    replication_bound = f"least({min_distance} + {literal(2 * padded_radius)}, {literal(outlier_distance + padded_radius)})"
    return (
        with_distances.select(
            "*", *named_columns(home=primary_cell, reach=replication_bound)
        )
        .select("*", *named_columns(part="explode(sequence(0, int(home)))"))
        .filter("part = home OR get(distances, part) <= reach")
        .select(
            *_MEMBER_COLUMNS[:-1],
            "part",
            *named_columns(
                tags=f"if(part = home, tags, array_append(tags, {_VISIT_TAG - depth}L))"
            ),
        )
    )


def _assign_tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split each region into slabs, and replicate each member to every ``tile`` (slab pair) that includes its slab.

    A large ball gets dedicated slabs that are not compared with each other, so its near-duplicates add only linear cost.
    """
    load = f"sum(greatest(1 / {settings.slab_sets}, size / {settings.slab_shingles}))"
    ball_loads = members.groupBy("region", "ball").agg(*named_columns(load=load))
    ball_loads = materialize(
        ball_loads.select("*", *named_columns(pile="if(load >= 1, ball, -1)")),
        "ball-loads",
    )
    slab_counts = materialize(
        ball_loads.groupBy("region", "pile").agg(
            *named_columns(slabs="ceil(sum(load))")
        ),
        "piles",
    )
    other_slabs = slab_counts.select(
        "region", "pile", *named_columns(salt="explode(sequence(0L, slabs - 1))")
    )
    other_slabs = other_slabs.select(
        "region", *named_columns(other="struct(pile, salt)")
    )
    side_tag = f"{_SLAB_TAG} - bigint(own < other)"
    return (
        members.join(ball_loads.filter("pile >= 0"), ["region", "ball"], "left")
        .fillna({"pile": -1})
        .join(slab_counts, ["region", "pile"])
        .select(
            "*",
            *named_columns(
                own="named_struct('pile', pile, 'salt', pmod(xxhash64(set_id), slabs))"
            ),
        )
        .join(other_slabs, "region")
        .filter("own.pile < 0 OR own.pile <> other.pile")
        .select(
            "region",
            "set_id",
            *named_columns(
                tile="string(array(least(own, other), greatest(own, other)))"
            ),
            *named_columns(
                tags=f"if(own = other, tags, array_append(tags, {side_tag}))"
            ),
        )
    )


def _join_tile(tile: pa.Table, similarity_percent: int) -> pa.Table:
    shingles, sizes = flatten_lists(tile["shingles"])
    intersections = _count_intersections(shingles, sizes)
    is_similar = (
        100 + similarity_percent
    ) * intersections >= similarity_percent * np.add.outer(sizes, sizes)
    pairs = np.array(
        np.nonzero(
            np.triu(
                is_similar & (_count_intersections(*flatten_lists(tile["tags"])) == 0),
                1,
            )
        )
    )
    ids = numbers(tile["set_id"])
    copies = numbers(tile["copies"])
    link_counts = np.bincount(
        pairs.ravel(), copies[pairs[::-1].ravel()], len(ids)
    ).astype(np.int64)
    return pa.table(
        {
            "set_id": ids,
            "reaches": ids[label_components(pairs, len(ids))],
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _count_intersections(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes above the diagonal. Frequent elements are counted by matrix multiplication."""
    order = np.argsort(elements, kind="stable")
    set_indices = parent_indices(sizes)[order]
    element_ids = _assign_run_ids(elements[order])
    is_frequent = np.bincount(element_ids)[element_ids] > max(len(sizes) // 32, 2)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)

    positions = np.flatnonzero(~is_frequent)
    offset = 1
    padded_ids = np.r_[element_ids, -1]
    while (
        positions := positions[padded_ids[positions + offset] == element_ids[positions]]
    ).size:
        np.add.at(
            intersections.reshape(-1),
            set_indices[positions] * len(sizes) + set_indices[positions + offset],
            1,
        )
        offset += 1

    rows = set_indices[is_frequent]
    columns = _assign_run_ids(element_ids[is_frequent])
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _assign_run_ids(sorted_values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.diff(sorted_values, prepend=sorted_values[:1]) != 0)
