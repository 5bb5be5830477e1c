"""Aggregate expressions. All support partial (map-side) aggregation before the shuffle."""

from __future__ import annotations


def ratio(numerator: str, denominator: str, weight: str = "1") -> str:
    """Divide the weighted sum of ``numerator`` by that of ``denominator``; null if the latter is zero or null."""
    return f"try_divide(sum(double({numerator}) * {weight}), sum(double({denominator}) * {weight}))"


def weighted_mean(value: str, weight: str) -> str:
    """Compute the mean of ``value`` weighted by ``weight``, ignoring nulls."""
    return ratio(value, f"{value} IS NOT NULL", weight)


def exact_sum(value: str) -> str:
    """Sum as decimals, so the result doesn't depend on task completion order. Values must be below 1e13."""
    return f"sum(CAST({value} AS DECIMAL(28, 15)))"


def repeatable_mean(value: str) -> str:
    """Compute a bitwise-reproducible mean, clamped to [min, max] so it is exact when all values are equal."""
    return f"least(greatest(try_divide(double({exact_sum(value)}), count({value})), min({value})), max({value}))"


def sorted_text_list(value: str) -> str:
    """Collect the distinct non-null values into a comma-separated string, sorted lexicographically."""
    return f"array_join(sort_array(collect_set(string({value}))), ',')"
