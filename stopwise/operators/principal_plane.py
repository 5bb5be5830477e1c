"""Projection onto the first two principal components (PCA), for vectors with a dense part and a wide, sparse binary part.

The sparse part grows with the data, so neither its covariance matrix nor a direction vector fits on one machine. Both
are stored as DataFrames. One pass over the rows sums the products of co-occurring entries; subspace iteration then runs
on that much smaller table, and collects only matrices sized by ``BLOCK_COLUMNS``. All sums are exact, so the result is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from stopwise.errors import ConvergenceError
from stopwise.functions.aggregates import exact_sum
from stopwise.functions.expressions import literal, named_columns
from stopwise.operators.joins import union_all
from stopwise.runtime.scratch import materialize, release

# Subspace iteration refines one direction per block column, with this many multiplications between convergence checks.
BLOCK_COLUMNS = tuple(f"v{index}" for index in range(10))
MULTIPLIES_PER_ITERATION = 5
# Multiply fewer times if the first direction would outgrow the second by more than this factor, which loses precision.
MAX_LEAD = 1000
# A direction has converged once the covariance matrix rotates it by less than this angle, in radians.
CONVERGENCE_TOLERANCE = 0.02
MAX_ITERATIONS = 60
ZERO_VARIANCE_TOLERANCE = 1e-11

# Sentinel position that stores a direction's dot product with the mean vector. Dense columns use -1, -2 and so on.
_MEAN_POSITION = -(1 << 30)


@dataclass(frozen=True)
class Moments:
    """Sparse second moments: the mean product (``value``) of co-occurring entries at ``position`` and ``other``."""

    frame: DataFrame
    key: str
    dense: tuple[str, ...]
    products: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, dense: Sequence[str] = ()) -> Moments:
        """Compute the moments of ``df``, which must have ``positions`` and a unique ``key``, and be cheap to re-read."""
        augmented_entries = (
            f"array_append(entries, struct({_MEAN_POSITION} AS position, 1D AS value))"
        )
        pairs = (
            df.select(*named_columns(entries=_vector_entries_sql(dense)))
            .selectExpr("entries", "inline(entries) AS (position, own)")
            .selectExpr(
                "position", "own", f"inline({augmented_entries}) AS (other, value)"
            )
        )
        # Most products are 1, and counting them is much cheaper than a fixed-point sum.
        sum_sql = f"count_if(own * value = 1) + nvl(double({exact_sum('nullif(own * value, 1)')}), 0)"
        mean_products = pairs.groupBy("position", "other").agg(
            *named_columns(value=f"({sum_sql}) / {df.count()}")
        )
        return cls(df, key, tuple(dense), materialize(mean_products, "products"))

    def project(
        self,
        dense: bool = True,
        sparse: bool = True,
        spread: float | None = None,
        max_looks: int = MAX_ITERATIONS,
    ) -> DataFrame:
        """Add the centred principal component scores ``x`` and ``y``, computed from the selected parts of the vectors.

        If ``spread`` is given, both axes are scaled to that standard deviation. A component with no variance yields 0.
        Raises ``ConvergenceError`` if the directions haven't converged after ``max_looks`` iterations.
        """
        feature_filter = f"if(position < 0, {dense}, {sparse}) AND (other = {_MEAN_POSITION} OR if(other < 0, {dense}, {sparse}))"
        directions, coefficients, projected_mean = _find_principal_directions(
            self.products.filter(feature_filter), spread, max_looks
        )
        loadings = directions.select(
            "position",
            *named_columns(**dict(zip("xy", _linear_combinations_sql(coefficients)))),
        )
        scores = (
            self.frame.selectExpr(
                self.key, f"inline({_vector_entries_sql(self.dense)})"
            )
            .join(loadings, "position")
            .groupBy(self.key)
            .agg(
                *named_columns(
                    **{axis: f"double({exact_sum(f'value * {axis}')})" for axis in "xy"}
                )
            )
        )
        centred_exprs = {
            axis: f"nvl({axis}, 0) - {literal(offset)}"
            for axis, offset in zip("xy", projected_mean @ coefficients)
        }
        return self.frame.join(scores, self.key, "left").select(
            *self.frame.columns, *named_columns(**centred_exprs)
        )


def _vector_entries_sql(dense: Sequence[str]) -> str:
    dense_entries = [
        f"array(struct({~index} AS position, double({name}) AS value))"
        for index, name in enumerate(dense)
    ]
    return f"concat({', '.join(['transform(positions, position -> struct(position, 1D AS value))', *dense_entries])})"


def _build_covariance_operator(products: DataFrame) -> DataFrame:
    """Build a sparse matrix that applies the covariance to directions and keeps their ``_MEAN_POSITION`` entry valid."""
    feature_rows = products.selectExpr(
        "position", "other", f"if(other = {_MEAN_POSITION}, -value, value) AS value"
    )
    means = products.filter(f"other = {_MEAN_POSITION}").selectExpr(
        "position", "value AS mean"
    )
    mean_row = (
        feature_rows.join(means, "position")
        .groupBy("other")
        .agg(*named_columns(value=f"double({exact_sum('mean * value')})"))
    )
    return materialize(
        union_all(
            [
                feature_rows,
                mean_row.select("*", *named_columns(position=str(_MEAN_POSITION))),
            ]
        ),
        "covariance",
    )


def _find_principal_directions(
    products: DataFrame, spread: float | None, max_looks: int
):
    """Find the top two principal components by subspace iteration.

    Returns the block of directions, the coefficients that combine them into the two components, and the projection of
    the mean vector onto the block.
    """
    covariance = _build_covariance_operator(products)
    # Initialise with random directions, weighted toward high-variance features.
    weight = "(value * if(position < 0, 1, 1 - value) + 0.001D)"
    random_columns = named_columns(
        **{
            name: f"xxhash64('{name}', position) / pow(2, 63) * {weight}"
            for name in BLOCK_COLUMNS
        }
    )
    initial_directions = products.filter("position = other").select(
        "position", *random_columns
    )
    means = products.filter(f"other = {_MEAN_POSITION}").selectExpr(
        "other AS position", "position AS other", "value"
    )
    directions = materialize(
        union_all([initial_directions, _multiply_matrix(means, initial_directions)]),
        "basis",
    )
    for _ in range(max_looks):
        (gram, projected_covariance, image_gram), projected_mean = _inner_products(
            directions, _multiply_matrix(covariance, directions)
        )
        basis = _orthonormalisation_matrix(gram)
        variances, eigenvectors = np.linalg.eigh(basis.T @ projected_covariance @ basis)
        variances = variances[::-1]
        coefficients = (basis @ eigenvectors)[:, ::-1]
        # Eigenvalues outside the block are below its smallest. Shifting to centre them on 0 makes them decay fastest.
        shift = variances[-1] / 2
        has_variance = variances > ZERO_VARIANCE_TOLERANCE
        variances = np.where(has_variance, variances, 1)
        coefficients = coefficients * has_variance
        if (
            np.diag(coefficients.T @ image_gram @ coefficients)
            <= variances**2 * (1 + CONVERGENCE_TOLERANCE**2) + ZERO_VARIANCE_TOLERANCE
        )[:2].all():
            release(covariance)
            return (
                directions,
                (
                    coefficients
                    if spread is None
                    else coefficients * spread / np.sqrt(variances)
                )[:, :2],
                projected_mean,
            )
        shifted_value = f"(value - if(position = other, {literal(shift)}, 0)) / {literal(variances[1] - shift)}"
        next_directions = directions.select(
            "position",
            *named_columns(
                **dict(zip(BLOCK_COLUMNS, _linear_combinations_sql(coefficients)))
            ),
        )
        eigenvalue_ratio = (variances[0] - shift) / (variances[1] - shift)
        for _ in range(
            1
            + sum(
                eigenvalue_ratio**power <= MAX_LEAD
                for power in range(2, MULTIPLIES_PER_ITERATION + 1)
            )
        ):
            next_directions = _multiply_matrix(
                covariance.select(
                    "position", "other", *named_columns(value=shifted_value)
                ),
                next_directions,
            )
        previous_directions = directions
        directions = materialize(next_directions, "basis")
        release(previous_directions)
    raise ConvergenceError(
        f"the main directions haven't settled after {max_looks} looks"
    )


def _multiply_matrix(matrix: DataFrame, directions: DataFrame) -> DataFrame:
    sum_exprs = named_columns(
        **{name: _deterministic_sum_sql(f"value * {name}") for name in BLOCK_COLUMNS}
    )
    return (
        matrix.join(directions.withColumnRenamed("position", "other"), "other")
        .groupBy("position")
        .agg(*sum_exprs)
    )


def _deterministic_sum_sql(expr: str) -> str:
    """Return SQL for an order-independent sum that is far cheaper than a decimal sum.

    Each value is split into multiples of 2^-14 and 2^-44. Doubles sum both parts exactly, up to a total of 2^39.
    """
    coarse = f"rint(({expr}) * {2**14}D)"
    fine = f"rint((({expr}) * {2**14}D - {coarse}) * {2**30}D)"
    return f"sum({coarse}) / {2**14}D + sum({fine}) / {2**44}D"


def _inner_products(
    directions: DataFrame, images: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return V'V, V'W and W'W for directions V and their images W, plus the directions' ``_MEAN_POSITION`` entries."""
    block_sql = f"array({', '.join(BLOCK_COLUMNS)})"
    block_size = len(BLOCK_COLUMNS)
    joined_df = directions.select("position", *named_columns(v=block_sql)).join(
        images.select("position", *named_columns(w=block_sql)), "position"
    )
    outer_products = [
        f"flatten(transform({a}, left -> transform({b}, right -> left * right)))"
        for a, b in ("vv", "vw", "ww")
    ]
    entries_sql = (
        f"if(position = {_MEAN_POSITION}, v, concat({', '.join(outer_products)}))"
    )
    terms = joined_df.selectExpr(
        f"position = {_MEAN_POSITION} AS is_mean", f"posexplode({entries_sql})"
    )
    totals = np.zeros((2, 3 * block_size * block_size))
    for is_mean, index, total in (
        terms.groupBy("is_mean", "pos")
        .agg(*named_columns(total=_deterministic_sum_sql("col")))
        .collect()
    ):
        totals[int(is_mean), index] = total
    return totals[0].reshape(3, block_size, block_size), totals[1, :block_size]


def _orthonormalisation_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalises directions with this Gram matrix and zeroes linearly dependent ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-10 * max(eigenvalues.max(), 1), eigenvalues, np.inf)
    )


def _linear_combinations_sql(weights: np.ndarray) -> list[str]:
    """Return a SQL expression for each column of ``BLOCK_COLUMNS @ weights``."""
    return [
        " + ".join(
            f"{name} * {literal(weight)}" for name, weight in zip(BLOCK_COLUMNS, column)
        )
        for column in weights.T
    ]
