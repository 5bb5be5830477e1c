"""Exact quantiles, histograms and value frequencies, computed without collecting a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns
from stopwise.operators.joins import skew_lookup_join
from stopwise.operators.ranking import with_exclusive_prefix_sum

BOX_QUANTILES = {"minimum": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "maximum": 1.0}

# Floating-point tolerance, in bin widths: a value this close below a bin edge is treated as on the edge.
EDGE_TOLERANCE = 1e-9


def stack_columns(
    df: DataFrame, columns: Mapping[str, str], value_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per input row and entry: its name in ``column_name``, its value in ``value_col``."""
    stack_args = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in columns.items()
    )
    return df.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) AS (column_name, {value_col})"
    )


def value_shares(
    df: DataFrame, columns: Mapping[str, str], total: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per group, column and non-null value, and give each count as a percentage of ``total``."""
    labels = {
        name: f"string({expression})" for name, expression in columns.items()
    } or {"": "string(NULL)"}
    return (
        stack_columns(df, labels, "category", keep=by)
        .filter("category IS NOT NULL")
        .groupBy(*by, "column_name", "category")
        .agg(*named_columns(row_count="count(*)", percent=f"100 * count(*) / {total}"))
    )


def most_frequent(
    df: DataFrame, array_col: str, top_n: int
) -> list[tuple[object, int]]:
    """Return the ``top_n`` most frequent elements of an array column with their counts, most frequent first."""
    frequencies = (
        df.selectExpr(f"explode({array_col}) AS element").groupBy("element").count()
    )
    return [
        tuple(row)
        for row in frequencies.orderBy(["count", "element"], ascending=False).take(
            top_n
        )
    ]


def quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = BOX_QUANTILES,
) -> DataFrame:
    """Compute ``row_count`` and the exact, linearly interpolated quantiles of each group's non-null values."""
    quantile_exprs = {
        name: _quantile_sql(probability) for name, probability in probabilities.items()
    }
    summary = (
        _rank_values(df, value_col, by)
        .groupBy("_group", "_size")
        .agg(*named_columns(**quantile_exprs))
    )
    return summary.selectExpr(
        *(f"_group.{column}" for column in by), "_size AS row_count", *probabilities
    )


def histogram(
    df: DataFrame, value_col: str, by: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compute each group's exact median and an equal-width histogram over its range, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. If a group has only one distinct
    value, its range is widened by 0.5 on each side.
    """
    margin_sql = "if(_least = _greatest, 0.5D, 0D)"
    bin_index_sql = (
        f"least(floor((_value - _low) / _width + {EDGE_TOLERANCE}), {bins - 1})"
    )
    bin_counts_sql = ", ".join(
        f"sum(if(_bin = {index}, _count, 0))" for index in range(bins)
    )
    return (
        _rank_values(df, value_col, by)
        .select(
            "*",
            *named_columns(
                _low=f"_least - {margin_sql}", _high=f"_greatest + {margin_sql}"
            ),
        )
        .select("*", *named_columns(_width=f"(_high - _low) / {bins}"))
        .select("*", *named_columns(_bin=bin_index_sql))
        .groupBy("_group", "_size", "_low", "_high", "_width")
        .agg(
            *named_columns(
                _counts=f"array({bin_counts_sql})", median=_quantile_sql(0.5)
            )
        )
        .selectExpr("*", "posexplode(_counts) AS (_bin, row_count)")
        .select(
            *(f"_group.{column}" for column in by),
            *named_columns(bin="_bin + 1", bin_low="_low + _bin * _width"),
            *named_columns(
                bin_high=f"if(_bin = {bins - 1}, _high, _low + (_bin + 1) * _width)"
            ),
            "row_count",
            "median",
        )
    )


def _rank_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their counts and zero-based ranks, plus the group's size, min and max."""
    value_counts = (
        df.select(
            *named_columns(
                _group=f"struct({', '.join(by) or '0'})", _value=f"double({value_col})"
            )
        )
        .filter("_value IS NOT NULL")
        .groupBy("_group", "_value")
        .agg(*named_columns(_count="count(*)"))
    )
    ranked = with_exclusive_prefix_sum(
        value_counts, ["_group", "_value"], "_count", "_before"
    )
    group_stats = ranked.groupBy("_group").agg(
        *named_columns(
            _start="min(_before)",
            _size="sum(_count)",
            _least="min(_value)",
            _greatest="max(_value)",
        )
    )
    return skew_lookup_join(ranked, group_stats, "_group").select(
        "*", *named_columns(_rank="_before - _start")
    )


def _quantile_sql(probability: float) -> str:
    position = f"({literal(probability)} * (_size - 1))"
    lower, upper = (
        f"max(if(_rank <= {round_fn}({position}), _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
