"""Exploratory analysis steps: distributions, encodings, nearest neighbours, embeddings and clusters."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from stopwise.exploration.frame import (
    CATEGORICAL_FEATURES,
    ID_COLUMNS,
    KEY_COLUMN,
    CATEGORICAL_AND_TARGET_COLUMNS,
    NUMERIC_FEATURES,
    TARGET_COLUMNS,
    UNKNOWN_CATEGORY,
    clean_features,
)
from stopwise.functions.expressions import literal, named_columns
from stopwise.functions.times import weekday_name
from stopwise.operators.density import density_clusters
from stopwise.operators.distributions import (
    histogram,
    quantiles,
    stack_columns,
    value_shares,
)
from stopwise.operators.edge_blocks import to_undirected_edges
from stopwise.operators.encoding import with_one_hot, with_standard_scores
from stopwise.operators.gower import MixedPoints
from stopwise.operators.joins import skew_lookup_join, union_all
from stopwise.operators.layout import combine_graphs, build_fuzzy_graph, lay_out
from stopwise.operators.neighbours import euclidean_neighbours
from stopwise.operators.principal_plane import Moments
from stopwise.operators.set_neighbours import dice_neighbours
from stopwise.runtime.scratch import materialize, release
from stopwise.runtime.session import run_concurrently

Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in NUMERIC_FEATURES)
NUMERIC_NEIGHBOURS = 15
CATEGORICAL_NEIGHBOURS = 150
# The categorical graph has ten times as many edges as the numeric one. This weight balances the two in their union.
CATEGORICAL_WEIGHT = 1 / 3

# Vector components used by each feature set, as (use z-scores, use one-hot positions).
FEATURE_SETS = {
    "numeric": (True, False),
    "categoric": (False, True),
    "combined": (True, True),
}

# Standard deviation of each axis of the embedding used for clustering.
EMBEDDING_SPREAD = 10.0
CLUSTER_RADIUS = 2.0
CLUSTER_MIN_POINTS = 5
PROFILED_LEVELS = 10
MAP_CELLS = 40
# The feature map's cell width, and the cardinality below which it breaks a column down by value.
FEATURE_CELL = 2
MAPPED_LEVELS = 20


class Study:
    """Exploratory analysis of a service feature table. Steps are lazy and compute only their own dependencies."""

    def __init__(self, features: DataFrame, now: datetime):
        self.frame = clean_features(features, now)

    @cached_property
    def size(self) -> int:
        """The row count of the cleaned features."""
        return self.frame.count()

    @cached_property
    def category_shares(self) -> DataFrame:
        """The value distribution of each categorical column, with weekdays shown by name."""
        columns = _identity_mapping(CATEGORICAL_FEATURES) | {
            "day_of_week": weekday_name("day_of_week")
        }
        return value_shares(self.frame, columns, self.size)

    @cached_property
    def target_counts(self) -> DataFrame:
        """Counts of good, bad and unknown outcomes for each target."""
        return value_shares(self.frame, _identity_mapping(TARGET_COLUMNS), self.size)

    @cached_property
    def numeric_histograms(self) -> DataFrame:
        """The histogram and median of each numeric column."""
        return histogram(
            stack_columns(self.frame, _identity_mapping(NUMERIC_FEATURES), "value"),
            "value",
            ["column_name"],
        )

    @cached_property
    def standardized(self) -> DataFrame:
        """The cleaned features with z-scores added for the numeric columns."""
        return with_standard_scores(self.frame, NUMERIC_FEATURES)

    @cached_property
    def vectors(self) -> DataFrame:
        """Each service's z-scores and one-hot vector."""
        encoded = with_one_hot(self.standardized, CATEGORICAL_AND_TARGET_COLUMNS)
        return materialize(
            encoded.select(*ID_COLUMNS, *Z_SCORE_COLUMNS, "vector_size", "positions"),
            "vectors",
        )

    @cached_property
    def moments(self) -> Moments:
        """The covariance of the feature vectors."""
        return Moments.of(self.vectors, KEY_COLUMN, Z_SCORE_COLUMNS)

    @cached_property
    def last_month(self) -> DataFrame:
        """The services from the month before ``now``."""
        return self.frame.filter("is_last_month")

    @cached_property
    def last_month_points(self) -> MixedPoints:
        """Last month's services, prepared for computing Gower distances."""
        return MixedPoints.of(
            self.last_month,
            KEY_COLUMN,
            CATEGORICAL_AND_TARGET_COLUMNS,
            NUMERIC_FEATURES,
        )

    @cached_property
    def clusters(self) -> DataFrame:
        """Each service's coordinates and density-based cluster in the categorical embedding.

        Uses the PCA projection, which is deterministic and maps identical services to the same point.
        """
        return _assign_clusters(self._linear_map("categoric"))

    def neighbourhood_clusters(self) -> DataFrame:
        """Cluster the categorical neighbour graph's embedding, which also captures shared routes and drivers."""
        return _assign_clusters(
            self._layouts({"categoric": self._linear_map("categoric")}, self._graph)
        )

    def numeric_neighbours(self) -> DataFrame:
        """List each service's nearest neighbours by Euclidean distance between z-scores."""
        return euclidean_neighbours(
            self.standardized, KEY_COLUMN, Z_SCORE_COLUMNS, NUMERIC_NEIGHBOURS
        )

    def categoric_neighbours(self) -> DataFrame:
        """List each service's nearest neighbours by Dice distance between one-hot vectors."""
        return dice_neighbours(
            self.vectors, KEY_COLUMN, "positions", CATEGORICAL_NEIGHBOURS
        )

    def linear_embeddings(self) -> DataFrame:
        """Project the services onto the first two principal components of each feature set."""
        return _union_layouts(
            {name: self.moments.project(*flags) for name, flags in FEATURE_SETS.items()}
        )

    def neighbourhood_embeddings(self) -> DataFrame:
        """Compute separate embeddings of the numeric and categorical neighbour graphs."""
        initial_layouts = {
            name: self._linear_map(name) for name in ("numeric", "categoric")
        }
        return self._layouts(initial_layouts, self._graph)

    def combined_embeddings(self) -> DataFrame:
        """Compute embeddings of the intersection and the union of the two neighbour graphs."""
        initial_layouts = dict.fromkeys(
            ["intersection", "union"], self._linear_map("combined")
        )
        numeric_graph, categorical_graph = run_concurrently(
            self.frame.sparkSession,
            lambda name: materialize(to_undirected_edges(self._graph(name)), "graph"),
            ("numeric", "categoric"),
        )
        downweighted_graph = categorical_graph.withColumn(
            "weight", categorical_graph["weight"] * CATEGORICAL_WEIGHT
        )
        categorical_graphs = {
            "intersection": categorical_graph,
            "union": downweighted_graph,
        }
        layouts = self._layouts(
            initial_layouts,
            lambda how: combine_graphs(
                numeric_graph, categorical_graphs[how], how, self.size
            ),
        )
        release(numeric_graph, categorical_graph)
        return layouts

    def outcome_map(
        self, embeddings: DataFrame, num_bins: int = MAP_CELLS
    ) -> DataFrame:
        """Count good, bad and unknown outcomes per embedding, target and grid cell."""
        points = materialize(embeddings, "embeddings")
        bounds = points.groupBy("feature_set").agg(
            *named_columns(
                **{
                    f"{axis}_{func}": f"{func}({axis})"
                    for axis in "xy"
                    for func in ("min", "max")
                }
            )
        )
        cell_exprs = {
            f"cell_{axis}": f"int(least(nvl(width_bucket({axis}, {axis}_min, {axis}_max, {num_bins}), 1), {num_bins}))"
            for axis in "xy"
        }
        binned = (
            skew_lookup_join(points, bounds, "feature_set")
            .select(KEY_COLUMN, "feature_set", *named_columns(**cell_exprs))
            .join(self.frame, KEY_COLUMN)
        )
        outcomes = {
            "good_count": "1",
            "bad_count": "0",
            "unknown_count": UNKNOWN_CATEGORY,
        }
        return (
            stack_columns(
                binned,
                _identity_mapping(TARGET_COLUMNS),
                "outcome",
                keep=["feature_set", *cell_exprs],
            )
            .groupBy("feature_set", *named_columns(target="column_name"), *cell_exprs)
            .agg(
                *named_columns(
                    **{
                        name: f"count_if(outcome = '{outcome}')"
                        for name, outcome in outcomes.items()
                    }
                )
            )
        )

    def feature_map(self, scores: DataFrame) -> DataFrame:
        """Aggregate per embedding cell: value counts for low-cardinality categories, min/mean/max for other columns."""
        low_cardinality_columns = self._with_few_levels(
            CATEGORICAL_FEATURES, MAPPED_LEVELS - 1
        )
        stack_rows = [
            (
                f"'{name}', string({name}), NULL"
                if name in low_cardinality_columns
                else f"'{name}', 'all', try_cast({name} AS DOUBLE)"
            )
            for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "score_global")
        ]
        cell_exprs = {
            f"cell_{axis}": f"floor({axis} / {FEATURE_CELL})" for axis in "xy"
        }
        binned = (
            self._linear_map("categoric")
            .select(KEY_COLUMN, *named_columns(**cell_exprs))
            .join(self.frame, KEY_COLUMN)
            .join(scores, KEY_COLUMN)
        )
        aggregates = {"minimum": "min", "mean": "avg", "maximum": "max"}
        return (
            binned.selectExpr(
                *cell_exprs,
                f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, category, number)",
            )
            .groupBy("column_name", *cell_exprs, "category")
            .agg(
                *named_columns(
                    row_count="count(*)",
                    **{name: f"{func}(number)" for name, func in aggregates.items()},
                )
            )
        )

    def numeric_profiles(self, clusters: DataFrame) -> DataFrame:
        """Compute box plot statistics of each numeric column per cluster."""
        values = stack_columns(
            self._with_cluster(clusters),
            _identity_mapping(NUMERIC_FEATURES),
            "value",
            keep=["cluster"],
        )
        return quantiles(values, "value", ["cluster", "column_name"])

    def category_profiles(self, clusters: DataFrame) -> DataFrame:
        """Compute value counts of the low-cardinality categorical and target columns per cluster."""
        profiled_columns = _identity_mapping(
            self._with_few_levels(CATEGORICAL_AND_TARGET_COLUMNS, PROFILED_LEVELS)
        )
        return value_shares(
            self._with_cluster(clusters), profiled_columns, self.size, by=["cluster"]
        )

    def _with_few_levels(self, columns: Iterable[str], max_levels: int) -> list[str]:
        levels = stack_columns(
            self.frame, {name: f"string({name})" for name in columns}, "category"
        ).distinct()
        return [
            row.column_name
            for row in levels.groupBy("column_name")
            .count()
            .filter(f"count <= {max_levels}")
            .collect()
        ]

    def _with_cluster(self, clusters: DataFrame) -> DataFrame:
        return self.frame.join(clusters.select(KEY_COLUMN, "cluster"), KEY_COLUMN)

    def _linear_map(self, feature_set: str) -> DataFrame:
        return self.moments.project(*FEATURE_SETS[feature_set], spread=EMBEDDING_SPREAD)

    def _graph(self, feature_set: str) -> DataFrame:
        neighbours = (
            self.numeric_neighbours()
            if feature_set == "numeric"
            else self.categoric_neighbours()
        )
        return build_fuzzy_graph(neighbours, KEY_COLUMN, self.size)

    def _layouts(
        self,
        initial_layouts: dict[str, DataFrame],
        build_graph: Callable[[str], DataFrame],
    ) -> DataFrame:
        def compute_layout(name: str) -> DataFrame:
            return lay_out(
                build_graph(name), initial_layouts[name], KEY_COLUMN, EMBEDDING_SPREAD
            ).join(self.frame.select(*ID_COLUMNS), KEY_COLUMN)

        return _union_layouts(
            dict(
                zip(
                    initial_layouts,
                    run_concurrently(
                        self.frame.sparkSession, compute_layout, initial_layouts
                    ),
                    strict=True,
                )
            )
        )


def _identity_mapping(columns: Iterable[str]) -> dict[str, str]:
    return {name: name for name in columns}


def _assign_clusters(embedding: DataFrame) -> DataFrame:
    points = embedding.select(*ID_COLUMNS, "x", "y")
    clustered = density_clusters(
        points, KEY_COLUMN, ["x", "y"], CLUSTER_RADIUS, CLUSTER_MIN_POINTS
    )
    return clustered.select(*points.columns, "cluster", "is_core")


def _union_layouts(layouts: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        points.select(*named_columns(feature_set=literal(name)), *ID_COLUMNS, "x", "y")
        for name, points in layouts.items()
    )
