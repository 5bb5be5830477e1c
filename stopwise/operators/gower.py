"""Gower distance over mixed features: pairwise distance histograms and single-linkage clustering.

The distance is the mean of one term per column: 1 for a categorical mismatch, and for a numeric column the absolute
difference divided by the column's range.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns
from stopwise.operators.components import connected_components
from stopwise.operators.density import NOISE
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.operators.proximity import Space, find_linked_cells, summarise_cells
from stopwise.operators.ranking import with_row_numbers
from stopwise.runtime.scratch import materialize, release
from stopwise.runtime.session import task_count

CONSTANT_RANGE_TOLERANCE = 1e-12
# Floating-point tolerance: a distance that exceeds a threshold by less than this is treated as within it.
TOLERANCE = 1e-9
# Upper bound on the probability that any histogram bin's share is off by more than the allowed error.
FAILURE_PROBABILITY = 1e-9
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class MixedPoints:
    """Points with a unique integer key and their non-constant features.

    Categorical columns are ordered by descending cardinality, and numeric columns are min-max scaled to [0, 1].
    """

    frame: DataFrame
    key: str
    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    terms: int
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, categorical: Sequence[str], numeric: Sequence[str]
    ) -> MixedPoints:
        """Profile and scale the features of ``df``, which must have no nulls and should be cheap to read again."""
        stats_template = "struct(min({0}) AS low, max({0}) AS high, approx_count_distinct({0}, 0.2) AS levels)"
        stats_exprs = {
            name: stats_template.format(name) for name in (*categorical, *numeric)
        }
        stats = df.agg(*named_columns(_count="count(*)", **stats_exprs)).first()
        non_constant = (
            name for name in categorical if stats[name].low != stats[name].high
        )
        categories = tuple(sorted(non_constant, key=lambda name: -stats[name].levels))
        scaled = {
            name: f"({name} - {literal(stats[name].low)}) / {literal(stats[name].high - stats[name].low)}"
            for name in numeric
            if stats["_count"]
            and stats[name].high - stats[name].low >= CONSTANT_RANGE_TOLERANCE
        } or {"_constant": "0D"}
        projected = df.select(key, *categories, *named_columns(**scaled))
        return cls(
            projected, key, categories, tuple(scaled), len(stats_exprs), stats["_count"]
        )


def distance_histogram(
    points: MixedPoints, bins: int = 20, max_error: float = 0.005
) -> DataFrame:
    """Estimate the ``share`` of all point pairs in each of ``bins`` equal-width distance bins from 0 to 1.

    Pairs are sampled by arranging the points in a ring in random order and pairing each with its next few successors.
    This uses every point equally and is linear in the number of points. The sample size is derived by Hoeffding's
    inequality from ``max_error``, the absolute error allowed in any bin.
    """
    sample_size = math.log(2 * bins / FAILURE_PROBABILITY) / (2 * max_error**2)
    num_points = max(points.count, 1)
    max_offset = max(min(math.ceil(sample_size / num_points), num_points // 2), 1)
    features_sql = f"struct({', '.join(points.categories + points.numbers)})"
    hashed = points.frame.select(
        points.key, *named_columns(lot=f"xxhash64({points.key})", own=features_sql)
    )
    ring = with_row_numbers(hashed, ["lot", points.key], "seat", start=0)
    terms = [f"int(own.{name} <> other.{name})" for name in points.categories]
    terms += [f"abs(own.{name} - other.{name})" for name in points.numbers]
    bin_counts = (
        ring.repartition(
            task_count(ring.sparkSession, num_points * max_offset, ROWS_PER_TASK),
            "seat",
        )
        .selectExpr("seat", "own", f"explode(sequence(1, {max_offset})) AS step")
        # Avoid double-counting pairs that are exactly half the ring apart.
        .filter(f"2 * step < {num_points} OR 2 * (seat + 1) <= {num_points}")
        .selectExpr(f"(seat + step) % {num_points} AS seat", "own")
        .join(ring.selectExpr("seat", "own AS other"), "seat")
        .groupBy(
            *named_columns(
                bin=f"int(least(floor(({' + '.join(terms)}) / {points.terms} * {bins}) + 1, {bins}))"
            )
        )
        .count()
    )
    share_exprs = (
        f"nvl(sum(if(bin = {index}, count, 0)) / sum(count), 0)"
        for index in range(1, bins + 1)
    )
    return (
        bin_counts.selectExpr(f"array({', '.join(share_exprs)}) AS shares")
        .selectExpr("posexplode(shares) AS (place, share)")
        .selectExpr(
            "place + 1 AS bin",
            f"place / {bins} AS bin_low",
            f"(place + 1) / {bins} AS bin_high",
            "share",
        )
    )


def single_linkage_clusters(points: MixedPoints, max_distance: float) -> DataFrame:
    """Link points within ``max_distance`` and return each key's ``cluster`` (its minimum key) and ``cluster_size``.

    Unlinked points are labelled ``NOISE``. The result is exact without enumerating pairs. Linked points differ in only
    a few categorical columns, so they share a blocking group once those columns are masked, and their numeric distance
    fits within the remaining distance budget. Each mask therefore reduces to a grid-based proximity search. Identical
    points are deduplicated before masking.
    """
    key = points.key
    space = Space(points.numbers, 1.0, "manhattan", groups=("_group", "_check"))
    features = [*points.categories, *points.numbers]
    distinct_points = materialize(
        points.frame.groupBy(*features).agg(*named_columns(**{key: f"min({key})"})),
        "distinct-points",
    )
    representatives = distinct_points.withColumnRenamed(key, "target")
    duplicate_point_edges = points.frame.join(representatives, features).select(
        *named_columns(source=key), "target"
    )
    candidates = _build_blocking_groups(
        replace(points, frame=distinct_points),
        (max_distance + TOLERANCE) * points.terms,
    )
    cells = materialize(summarise_cells(candidates, key, space), "masked-cells")
    multi_point_cells = cells.filter("box.size > 1").selectExpr(
        "box.cell AS cell", "box.node AS target"
    )
    intra_cell_edges = (
        candidates.select(*named_columns(source=key, cell=space.cell()))
        .join(multi_point_cells, "cell")
        .drop("cell")
    )
    edges = union_all(
        [
            duplicate_point_edges,
            intra_cell_edges,
            find_linked_cells(candidates, key, cells, space),
        ]
    )

    clusters = connected_components(edges.filter("source <> target")).toDF(
        key, "cluster"
    )
    with_sizes = skew_lookup_join(
        clusters,
        clusters.groupBy("cluster").agg(*named_columns(cluster_size="count(*)")),
        "cluster",
    )
    return (
        points.frame.select(key)
        .join(with_sizes, key, "left")
        .fillna({"cluster": NOISE, "cluster_size": 1})
    )


def _build_blocking_groups(points: MixedPoints, distance_budget: float) -> DataFrame:
    """Return one row per point and mask, excluding singleton groups, with numeric features divided by the budget left.

    Masking runs in two passes, starting with the higher-cardinality half of the categorical columns. Rows that are
    already singletons after the first pass are pruned before the masks of the other half are expanded.
    """
    max_masked = min(math.ceil(distance_budget) - 1, len(points.categories))
    # Once the numeric distance can't exceed the remaining budget, masking fewer columns finds no new links.
    min_masked = min(
        max(math.floor(distance_budget) - len(points.numbers), 0), max_masked
    )
    midpoint = math.ceil(len(points.categories) / 2)
    high_cardinality = points.categories[:midpoint]
    low_cardinality = points.categories[midpoint:]
    num_masks = sum(
        math.comb(len(points.categories), size)
        for size in range(min_masked, max_masked + 1)
    )
    num_tasks = task_count(
        points.frame.sparkSession, points.count * num_masks, ROWS_PER_TASK
    )

    unmasked = points.frame.select(
        "*", *named_columns(_spent="0", _group="1L", _check="2L")
    )
    half_masked = materialize(
        _drop_singleton_groups(
            _expand_category_masks(
                unmasked.repartition(num_tasks, points.key),
                high_cardinality,
                max_masked,
            )
        ),
        "half-masked-points",
    )
    masked = _expand_category_masks(
        half_masked.repartition(num_tasks, points.key), low_cardinality, max_masked
    ).filter(f"_spent >= {min_masked}")
    scaled = named_columns(
        **{
            name: f"{name} / ({literal(distance_budget)} - _spent)"
            for name in points.numbers
        }
    )
    candidates = materialize(
        _drop_singleton_groups(masked.select(points.key, "_group", "_check", *scaled)),
        "masked-points",
    )
    release(half_masked)
    return candidates


def _expand_category_masks(
    df: DataFrame, categories: Sequence[str], max_masked: int
) -> DataFrame:
    """Explode each row into one row per mask of ``categories``, up to ``max_masked`` masked columns in total.

    ``_spent`` counts the masked columns. Unmasked values are combined into a 128-bit hash in ``_group`` and ``_check``.
    """
    masks = [
        sum(1 << index for index in masked_indices)
        for size in range(max_masked + 1)
        for masked_indices in combinations(range(len(categories)), size)
    ]
    # Hash the mask too: xxhash64 skips nulls, so the values alone don't identify which columns are masked.
    value_exprs = (
        f"if(getbit(_hidden, {index}) = 0, {name}, NULL)"
        for index, name in enumerate(categories)
    )
    hash_args = ", ".join(["_hidden", *value_exprs])
    updates = {name: f"xxhash64({name}, {hash_args})" for name in ("_group", "_check")}
    updates["_spent"] = "_spent + bit_count(_hidden)"
    return (
        df.selectExpr(
            "*",
            f"explode(from_json('{json.dumps(masks)}', 'ARRAY<BIGINT>')) AS _hidden",
        )
        .select(
            *(name for name in df.columns if name not in (*categories, *updates)),
            *named_columns(**updates),
        )
        .filter(f"_spent <= {max_masked}")
    )


def _drop_singleton_groups(masked: DataFrame) -> DataFrame:
    multi_point_groups = (
        masked.groupBy("_group").count().filter("count > 1").select("_group")
    )
    return skew_lookup_join(masked, multi_point_groups, "_group", "left_semi")
