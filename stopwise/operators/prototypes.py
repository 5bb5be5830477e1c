"""k-prototypes clustering of mixed features (Huang, 1998): k-means for numeric features, modes for categorical ones."""

from __future__ import annotations

import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stopwise.functions.aggregates import exact_sum, repeatable_mean
from stopwise.functions.expressions import literal, named_columns
from stopwise.operators.distributions import stack_columns
from stopwise.runtime.scratch import materialize

# Initialisation aggregates all rows into a grid of this many cells over the numeric features.
SEED_CELLS = 4096
SEED_STEPS = 100


class Prototype(NamedTuple):
    """A cluster centre: the means of the numeric features and the modes of the categorical ones."""

    means: tuple[float, ...]
    modes: tuple[str, ...]


Prototypes = dict[int, Prototype]


def k_prototypes(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    num_clusters: int,
    max_iterations: int = 100,
) -> DataFrame:
    """Cluster null-free rows, returning ``passthrough_cols``, ``cluster``, ``cost`` and the iteration count ``rounds``.

    A row's cost is its squared Euclidean distance from its prototype plus gamma per categorical mismatch; gamma is half
    the mean standard deviation of the numeric features. Each iteration reassigns all rows in one aggregation that
    collects only the prototypes. All sums are exact, so the result is deterministic. Empty clusters are reseeded as long
    as there are enough distinct rows.
    """
    features = {name: f"string({name})" for name in categorical_cols} | {
        name: f"double({name})" for name in numeric_cols
    }
    features_df = materialize(
        df.select(*passthrough_cols, *named_columns(**features)), "prototype-rows"
    )
    solver = _KPrototypesSolver(
        features_df, tuple(categorical_cols), tuple(numeric_cols)
    )
    prototypes = solver.seeds(num_clusters)
    if not prototypes:
        return features_df.select(
            *passthrough_cols, *named_columns(cluster="0", cost="0D", rounds="0")
        )

    iterations, centres = 1, solver.recentred(prototypes)
    while centres != prototypes and iterations < max_iterations:
        prototypes = solver.with_empty_restarted(centres, len(prototypes))
        iterations, centres = iterations + 1, solver.recentred(prototypes)

    cost_cases = " ".join(
        f"WHEN {cluster} THEN {solver.cost(centre)}"
        for cluster, centre in centres.items()
    )
    return solver.assigned(prototypes).select(
        *passthrough_cols,
        "cluster",
        *named_columns(cost=f"CASE cluster {cost_cases} END", rounds=str(iterations)),
    )


@dataclass(frozen=True)
class _KPrototypesSolver:
    """The k-prototypes steps, run on materialized rows with string categorical and double numeric features."""

    rows: DataFrame
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @cached_property
    def gamma(self) -> float:
        """The cost of one categorical mismatch."""
        stat_exprs = (
            f"struct({repeatable_mean(name)}, max({name}) - min({name}))"
            for name in self.numeric
        )
        stddev_exprs = []
        for name, (mean, value_range) in zip(
            self.numeric, self.rows.selectExpr(*stat_exprs).first(), strict=True
        ):
            # Scale by the column's range so that the squares don't overflow the exact sum.
            squared_deviation = (
                f"pow(({name} - {literal(mean)}) / {literal(value_range or 1.0)}, 2)"
            )
            stddev_exprs.append(
                f"{literal(value_range)} * sqrt({repeatable_mean(squared_deviation)})"
            )
        return statistics.fmean(self.rows.selectExpr(*stddev_exprs).first()) / 2

    def cost(self, prototype: Prototype) -> str:
        """Return SQL for the cost of assigning a row to ``prototype``."""
        squared_distance = " + ".join(
            f"pow({name} - {literal(mean)}, 2)"
            for name, mean in zip(self.numeric, prototype.means)
        )
        return f"({squared_distance} + {literal(self.gamma)} * ({self._mismatches(prototype)}))"

    def assigned(self, prototypes: Prototypes) -> DataFrame:
        """Assign each row to the ``cluster`` of its lowest-cost prototype."""
        return self.rows.select(
            "*", *named_columns(cluster=f"{self._best(prototypes)}.cluster")
        )

    def recentred(self, prototypes: Prototypes) -> Prototypes:
        """Recompute each prototype's means and modes from its assigned rows, omitting empty clusters."""
        categories = {name: name for name in self.categorical}
        summaries = (
            stack_columns(
                self.assigned(prototypes),
                categories,
                "category",
                keep=["cluster", *self.numeric],
            )
            .groupBy("cluster", "column_name", "category")
            .agg(
                *named_columns(
                    size="count(*)", **{name: exact_sum(name) for name in self.numeric}
                )
            )
            .groupBy("cluster", "column_name")
            .agg(
                *named_columns(mode="min_by(category, struct(-size, category))"),
                *named_columns(
                    **{
                        name: f"double(sum({name})) / sum(size)"
                        for name in self.numeric
                    }
                ),
            )
            .collect()
        )
        centres: dict[int, dict] = {}
        for summary in summaries:
            centres.setdefault(summary.cluster, summary.asDict())[
                summary.column_name
            ] = summary.mode
        return {
            cluster: self._as_prototype(centre)
            for cluster, centre in sorted(centres.items())
        }

    def with_empty_restarted(
        self, centres: Prototypes, num_clusters: int
    ) -> Prototypes:
        """Reseed each empty cluster with the row that is farthest from its nearest prototype."""
        prototypes = dict(centres)
        for cluster in sorted(set(range(num_clusters)) - set(centres)):
            sort_keys = [
                F.expr(self._best(prototypes)).desc(),
                *self.numeric,
                *self.categorical,
            ]
            prototypes[cluster] = self._as_prototype(
                self.rows.orderBy(*sort_keys).first()
            )
        return prototypes

    def seeds(self, num_clusters: int) -> Prototypes:
        """Choose initial prototypes by weighted k-means on the grid cells, which saves many passes over the rows.

        The k-means starts from cells spread along the numeric feature with the highest variance.
        """
        num_clusters = min(
            num_clusters,
            self.rows.select(*self.numeric, *self.categorical).distinct().count(),
        )
        if not num_clusters:
            return {}
        cells = self._cells()
        cell_means = np.array([cell.means for cell in cells])
        cell_sizes = np.array([cell.size for cell in cells])
        sorted_indices = np.argsort(
            cell_means[:, np.argmax(cell_means.std(axis=0))], kind="stable"
        )
        seed_indices = [
            chunk[len(chunk) // 2]
            for chunk in np.array_split(sorted_indices, min(num_clusters, len(cells)))
        ]
        centroids = cell_means[seed_indices]
        for _ in range(SEED_STEPS):
            labels = np.argmin(
                ((cell_means[:, None] - centroids) ** 2).sum(axis=2), axis=1
            )
            for cluster in np.unique(labels):
                centroids[cluster] = np.average(
                    cell_means[labels == cluster],
                    axis=0,
                    weights=cell_sizes[labels == cluster],
                )
        seeds = {
            label: Prototype(tuple(centroids[label]), tuple(cells[cell_index].modes))
            for label, cell_index in enumerate(seed_indices)
        }
        return self.with_empty_restarted(seeds, num_clusters)

    def _cells(self) -> list[Row]:
        """Return each non-empty grid cell's ``size`` and ``means``, with the categories of one of its rows as ``modes``."""
        num_bins = int(SEED_CELLS ** (1 / len(self.numeric)))
        bounds = self.rows.selectExpr(
            *(f"struct(min({name}), max({name}))" for name in self.numeric)
        ).first()
        bin_exprs = (
            f"least(width_bucket({name}, {literal(low)}, {literal(high)}, {num_bins}), {num_bins})"
            for name, (low, high) in zip(self.numeric, bounds, strict=True)
        )
        means_sql = ", ".join(map(repeatable_mean, self.numeric))
        modes_sql = ", ".join(self.categorical)
        agg_exprs = named_columns(
            size="count(*)",
            means=f"array({means_sql})",
            modes=f"min(array({modes_sql}))",
        )
        return sorted(
            self.rows.groupBy(*named_columns(cell=f"array({', '.join(bin_exprs)})"))
            .agg(*agg_exprs)
            .collect()
        )

    def _mismatches(self, prototype: Prototype) -> str:
        return " + ".join(
            f"int({name} <> {literal(mode)})"
            for name, mode in zip(self.categorical, prototype.modes)
        )

    def _best(self, prototypes: Prototypes) -> str:
        """Return SQL for a row's lowest-cost prototype.

        If all numeric features are constant, gamma is 0 and all costs tie, so the mismatch count is used instead.
        """
        cost_fn = self.cost if self.gamma else self._mismatches
        candidates = (
            f"struct({cost_fn(prototype)} AS price, {cluster} AS cluster)"
            for cluster, prototype in prototypes.items()
        )
        return f"array_min(array({', '.join(candidates)}))"

    def _as_prototype(self, row: Row | dict) -> Prototype:
        return Prototype(
            tuple(row[name] for name in self.numeric),
            tuple(row[name] for name in self.categorical),
        )
