"""Exact nearest neighbours by Dice distance among small sets, such as one-hot encoded rows.

The most frequent elements (months, hours, outcomes, and any hot route) are encoded as a bitmask, or *profile*. The
number of distinct profiles doesn't grow with the number of points. The other elements (drivers, routes) are rare, and a
point has only a few. It is assigned to one *blocking group* (the ``circle`` column) for each subset of them, including
the empty subset.

Within a group, points are compared by profile, as if the group's rare elements were the only ones they shared. This
never underestimates a distance, and it is exact in the group keyed by precisely the rare elements that two points share.
Merging a point's results from all its groups therefore yields its exact neighbours and distances.

Similar query profiles are searched as a *batch*. The bits set in all or none of them give a lower bound on their
distance to any candidate, and a query is only compared with candidates whose lower bound is below its search radius.
With more data, batches become more homogeneous and radii shrink, so a larger fraction of the profiles is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns, is_in
from stopwise.operators.arrays import (
    numbers,
    to_list_array,
    element_positions,
    starts,
    flatten_lists,
)
from stopwise.operators.distributions import most_frequent
from stopwise.operators.joins import skew_lookup_join
from stopwise.operators.neighbours import (
    merge_neighbour_lists,
    group_duplicate_points,
    smallest_k_indices,
    drop_self_matches,
)
from stopwise.operators.ranking import with_row_numbers
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import task_count

PROFILE_BITS = 64
# A large group is split into blocks of QUERIES_PER_BLOCK query profiles and CANDIDATE_FACTOR times as many candidates.
QUERIES_PER_BLOCK = 1024
CANDIDATE_FACTOR = 64
POINTS_PER_TASK = 8192
QUERIES_PER_BATCH = 32
# Candidates probed per requested neighbour to set a query's search radius, chosen by their lower bound for its batch.
TRIAL_FACTOR = 3

_PROFILE_COLUMNS = ["circle", "bits", "size"]
_BLOCK_COLUMNS = ["circle", "seeking_part", "candidate_part"]


def dice_neighbours(
    points: DataFrame,
    key: str,
    elements_col: str,
    k: int,
    profile_bits: int = PROFILE_BITS,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each point's ``k`` nearest other points. ``elements_col`` must be a sorted array of distinct integers.

    The distance is ``1 - 2 * len(a & b) / (len(a) + len(b))``, and 0 between two empty sets.
    """
    num_tasks = task_count(points.sparkSession, points.count(), POINTS_PER_TASK)
    frequent_elements = [
        element for element, _ in most_frequent(points, elements_col, profile_bits)
    ]
    memberships = materialize(
        _assign_blocking_groups(
            points.repartition(num_tasks, key), key, elements_col, frequent_elements
        ),
        "circles",
    )
    profiles = materialize(
        group_duplicate_points(memberships, key, _PROFILE_COLUMNS, k + 1), "profiles"
    )

    def search(blocks: pa.Table) -> pa.Table:
        return _search_blocks(blocks, k + 1)

    neighbour_lists = (
        _assign_blocks(profiles, queries_per_block)
        .select(
            "*",
            *named_columns(
                task=f"int(pmod(xxhash64(circle) + seeking_part + candidate_part, {num_tasks}))"
            ),
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            search,
            "circle STRING, bits BIGINT, size INT, neighbours ARRAY<BIGINT>, distances ARRAY<DOUBLE>",
        )
    )
    point_neighbours = (
        memberships.join(neighbour_lists, _PROFILE_COLUMNS)
        .select(key, "neighbours", "distances")
        .repartition(num_tasks, key)
    )
    return drop_self_matches(
        merge_neighbour_lists(point_neighbours, [key], k + 1), key, k
    )


def _assign_blocking_groups(
    points: DataFrame, key: str, elements_col: str, frequent_elements: list[int]
) -> DataFrame:
    """Return one row per point and blocking group. The group key lists its rare elements, each followed by a comma."""
    is_frequent = is_in("element", frequent_elements)
    bit_sql = f"shiftleft(1L, 64 - int(array_position(array({', '.join(map(str, frequent_elements)) or 0}), element)))"
    subsets_sql = """aggregate(rare, array(''), (circles, element) ->
        concat(circles, transform(circles, circle -> concat(circle, element, ','))))"""
    return points.select(
        key,
        *named_columns(
            bits=f"aggregate({elements_col}, 0L, (bits, element) -> if({is_frequent}, bits | {bit_sql}, bits))",
            size=f"size({elements_col})",
            rare=f"filter({elements_col}, element -> NOT {is_frequent})",
        ),
    ).select(key, "bits", "size", *named_columns(circle=f"explode({subsets_sql})"))


def _assign_blocks(profiles: DataFrame, queries_per_block: int) -> DataFrame:
    """Split each blocking group into a grid of blocks. A profile is a query in its row and a candidate in its column.

    Grid rows are contiguous ranges of the sorted profiles, so profiles in a row agree on the most frequent elements.
    """
    profiles = with_row_numbers(profiles, _PROFILE_COLUMNS, "seat")
    grids = (
        profiles.groupBy("circle")
        .agg(
            *named_columns(
                rows=f"ceil(count(*) / {queries_per_block})",
                first_seat="min(seat)",
                points="sum(size(members))",
            )
        )
        .filter("points > 1")
        .select(
            "circle",
            "rows",
            "first_seat",
            *named_columns(columns=f"ceil(rows / {CANDIDATE_FACTOR})"),
        )
    )
    grid_position_cols = named_columns(
        own_row=f"(seat - first_seat) div {queries_per_block}",
        own_column="pmod(hash(seat), columns)",
    )
    row_blocks_sql = "transform(sequence(0L, columns - 1), part -> struct(own_row AS seeking_part, part AS candidate_part))"
    column_blocks_sql = "transform(sequence(0L, rows - 1), part -> struct(part AS seeking_part, own_column AS candidate_part))"
    return (
        skew_lookup_join(profiles, grids, "circle")
        .select("*", *grid_position_cols)
        .selectExpr("*", f"inline(array_union({row_blocks_sql}, {column_blocks_sql}))")
        .select(
            *_PROFILE_COLUMNS,
            "members",
            "seeking_part",
            "candidate_part",
            *named_columns(
                seeks="seeking_part = own_row",
                is_candidate="candidate_part = own_column",
            ),
        )
    )


@dataclass(frozen=True)
class _BlockingGroup:
    """A task's profiles, compared as sharing ``rare_shared`` rare elements. Methods take and return row indexes."""

    bits: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rare_shared: int

    def comparisons(
        self, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query once, in batches, with a pruned candidate set that contains the batch's nearest points."""
        num_probes = TRIAL_FACTOR * k
        if len(candidates) <= 2 * num_probes:
            yield queries, candidates
            return
        for batch in self._parties(queries):
            lower_bounds = self._floors(batch, candidates)
            probes = np.argpartition(lower_bounds, num_probes)[:num_probes]
            _, distances, cumulative_counts = self.nearest(batch, candidates[probes], k)
            radii = distances[
                np.arange(len(batch)), (cumulative_counts < k).sum(axis=1)
            ]
            lower_bounds[probes] = -1
            for radius in np.unique(radii):
                yield batch[radii == radius], candidates[lower_bounds < radius]

    def nearest(
        self, queries: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's nearest profiles, their distances, and their cumulative point counts capped at ``k``."""
        overlap = np.bitwise_count(
            self.bits[queries, None] & self.bits[candidates]
        ) + np.int32(self.rare_shared)
        distances = _dice_distance(
            overlap, self.sizes[queries, None] + self.sizes[candidates]
        )
        top_k = smallest_k_indices(distances, k)
        cumulative_counts = np.minimum(
            np.cumsum(self.copies[candidates[top_k]], axis=1), k
        )
        return (
            candidates[top_k],
            np.take_along_axis(distances, top_k, axis=1),
            cumulative_counts,
        )

    def _parties(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Split queries on the most evenly balanced bit until each batch is small or has identical bitmasks."""
        stack = [queries]
        while stack:
            batch = stack.pop()
            bit_matrix = np.unpackbits(
                self.bits[batch, None].view(np.uint8), axis=1
            ).astype(bool)
            split_mask = bit_matrix[:, np.argmin(np.abs(bit_matrix.mean(axis=0) - 0.5))]
            if len(batch) > QUERIES_PER_BATCH and 0 < split_mask.sum() < len(batch):
                stack += [batch[split_mask], batch[~split_mask]]
            else:
                yield batch

    def _floors(self, batch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a lower bound on each candidate's distance to any query, from the batch's bitmasks and set sizes."""
        query_bits = self.bits[batch]
        query_sizes = self.sizes[batch]
        candidate_bits = self.bits[candidates]
        max_overlap = np.bitwise_count(
            candidate_bits & np.bitwise_or.reduce(query_bits)
        ) + np.int32(self.rare_shared)
        min_rare_unshared = (
            query_sizes - np.bitwise_count(query_bits)
        ).min() - self.rare_shared
        min_unshared = (
            np.bitwise_count(~candidate_bits & np.bitwise_and.reduce(query_bits))
            + min_rare_unshared
        )
        best_size = np.clip(
            max_overlap + min_unshared, query_sizes.min(), query_sizes.max()
        )
        return _dice_distance(
            np.minimum(max_overlap, best_size - min_unshared),
            best_size + self.sizes[candidates],
        )


def _dice_distance(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
    return (total_size - 2 * overlap) / np.maximum(total_size, 1)


def _search_blocks(table: pa.Table, k: int) -> pa.Table:
    """Return one neighbour list per block and query profile, with up to ``k`` members of its nearest profiles."""
    table = table.sort_by(
        [(name, "ascending") for name in (*_BLOCK_COLUMNS, "bits", "size")]
    )
    bits = numbers(table["bits"]).view(np.uint64)
    sizes = numbers(table["size"])
    members, member_counts = flatten_lists(table["members"])

    query_rows, lengths, matched_rows, take_counts, distances = (
        [np.zeros(0, dtype=int)] for _ in range(5)
    )
    for rare_shared, block_queries, block_candidates in _iter_block_rows(table):
        group = _BlockingGroup(bits, sizes, member_counts, rare_shared)
        for queries, candidates in group.comparisons(
            block_queries, block_candidates, k
        ):
            nearest_rows, nearest_distances, cumulative_counts = group.nearest(
                queries, candidates, k
            )
            query_rows.append(queries)
            lengths.append(cumulative_counts[:, -1])
            matched_rows.append(nearest_rows.ravel())
            take_counts.append(np.diff(cumulative_counts, axis=1, prepend=0).ravel())
            distances.append(nearest_distances.ravel())

    # Each matched profile contributes its first ``take_counts`` members, all at that profile's distance.
    query_rows, lengths, matched_rows, take_counts, distances = map(
        np.concatenate, (query_rows, lengths, matched_rows, take_counts, distances)
    )
    neighbours = members[
        np.repeat(starts(member_counts)[matched_rows], take_counts)
        + element_positions(take_counts)
    ]
    neighbour_lists = (
        table.select(_PROFILE_COLUMNS)
        .take(query_rows)
        .append_column("neighbours", to_list_array(neighbours, lengths))
    )
    return neighbour_lists.append_column(
        "distances",
        to_list_array(np.repeat(distances.astype(float), take_counts), lengths),
    )


def _iter_block_rows(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's rare element count, query rows and candidate rows. The table must be sorted by block."""
    is_query = numbers(table["seeks"])
    is_candidate = numbers(table["is_candidate"])
    indexed = table.select(_BLOCK_COLUMNS).append_column(
        "row", pa.array(np.arange(table.num_rows))
    )
    for block in (
        indexed.group_by(_BLOCK_COLUMNS)
        .aggregate([("row", "min"), ("row", "max")])
        .to_pylist()
    ):
        indexes = np.arange(block["row_min"], block["row_max"] + 1)
        if is_query[indexes].any() and is_candidate[indexes].any():
            yield block["circle"].count(","), indexes[is_query[indexes]], indexes[
                is_candidate[indexes]
            ]
