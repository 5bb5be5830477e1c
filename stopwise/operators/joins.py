"""Skew-aware joins for data in which one key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.expressions import literal, named_columns, quoted
from stopwise.functions.times import epoch_day
from stopwise.runtime.scratch import materialize
from stopwise.runtime.session import fits_broadcast, input_bytes, task_count

HOT_KEY_ROWS = 10_000
HOT_KEY_SAMPLE_HITS = 10

ROWS_PER_CELL = 1024
INTERVAL_BYTES_PER_TASK = 32 << 20


def skew_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` that was just aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, but the join
    would reuse the aggregate's partitioning. Wrapping the key in a no-op expression forces a reshuffle of the small side.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    rekeyed_df = lookup_df.withColumns(
        {key: F.expr(f"greatest({quoted(key)}, {quoted(key)})") for key in join_keys}
    )
    return df.join(rekeyed_df, join_keys, how)


def skew_left_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Perform a one-to-many left join in which ``right_df`` may be skewed on the join key.

    Spark can't split skewed partitions on the nullable side of an outer join. If there is a hot key, the result is
    therefore the union of an inner join, which can be split, and an anti join against the distinct keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_df = right_df.dropna(subset=join_keys)
    if fits_broadcast(right_df) or not _has_hot_key(right_df, join_keys):
        return left_df.join(right_df, join_keys, "left")
    unmatched_df = left_df.join(
        right_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return left_df.join(right_df, join_keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def filter_by_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows within the min/max range of every column of ``keys_df``.

    Use this before joining to a small batch of keys: the predicate is pushed down to the scan, which skips sorted files
    outside the range.
    """
    columns = list(map(quoted, keys_df.columns))
    bounds = keys_df.selectExpr(
        *(f"struct(min({name}), max({name}))" for name in columns)
    ).first()
    predicates = (
        f"{name} BETWEEN {literal(low)} AND {literal(high)}"
        for name, (low, high) in zip(columns, bounds)
    )
    return df.filter(" AND ".join(predicates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: str,
    time_col: str,
    start_col: str,
    end_col: str,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Join each point to every interval with the same key that contains its time, bounds inclusive.

    Low-volume keys are joined directly. Hot keys are split into cells of about ``rows_per_cell`` points and intervals:
    first into day buckets, so that an interval is only compared with points near its own period, and then by salting
    either side where that isn't enough. Each matching pair occurs in exactly one cell.
    """
    points = points.filter(f"{on} IS NOT NULL AND {time_col} IS NOT NULL")
    intervals = intervals.filter(f"{on} IS NOT NULL AND {start_col} <= {end_col}")
    in_interval = f"{time_col} BETWEEN {start_col} AND {end_col}"
    hot_key_splits = materialize(
        _plan_hot_key_splits(points, intervals, on, time_col, rows_per_cell),
        "busy-keys",
    )

    join_keys = [on, "_run", "_point_salt", "_interval_salt"]
    first_day = f"greatest({epoch_day(start_col)}, _first_day)"
    last_day = f"least({epoch_day(end_col)}, _last_day)"
    salted_points = (
        points.join(hot_key_splits, on, "left")
        .select(
            "*",
            *named_columns(
                _run=_day_bucket_sql(epoch_day(time_col)),
                _point_salt=_row_salt_sql(points, "_point_salts"),
            ),
        )
        .select(
            *points.columns,
            "_run",
            "_point_salt",
            *named_columns(_interval_salt=_explode_salts_sql("_interval_salts")),
        )
    )
    salted_intervals = (
        intervals.join(hot_key_splits, on, "left")
        .filter(f"{first_day} <= {last_day}")
        .select(
            "*",
            *named_columns(
                _run=f"explode(sequence({_day_bucket_sql(first_day)}, {_day_bucket_sql(last_day)}))"
            ),
        )
        .select(
            "*",
            *named_columns(_interval_salt=_row_salt_sql(intervals, "_interval_salts")),
        )
        .select(
            *intervals.columns,
            "_run",
            "_interval_salt",
            *named_columns(_point_salt=_explode_salts_sql("_point_salts")),
        )
    )
    # The join multiplies rows, so set the partition count explicitly instead of letting Spark coalesce by input size.
    num_partitions = task_count(
        points.sparkSession,
        input_bytes(points) + input_bytes(intervals),
        INTERVAL_BYTES_PER_TASK,
    )
    joined_df = salted_points.repartition(num_partitions, *join_keys).join(
        salted_intervals.repartition(num_partitions, *join_keys), join_keys
    )
    return joined_df.filter(in_interval).drop(*join_keys[1:])


def _has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key reaches ``HOT_KEY_ROWS`` rows. Affects only the plan, never the result."""
    sample_df = df.select(*keys).sample(HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS, seed=0)
    return (
        not sample_df.groupBy(*keys)
        .count()
        .filter(f"count >= {HOT_KEY_SAMPLE_HITS}")
        .isEmpty()
    )


def _plan_hot_key_splits(
    points: DataFrame, intervals: DataFrame, on: str, time_col: str, rows_per_cell: int
) -> DataFrame:
    """Return the day range, bucket width and salt counts for each key that needs splitting."""
    combined_df = union_all(
        [
            points.select(on, *named_columns(_day=epoch_day(time_col))),
            intervals.select(on),
        ]
    )
    return (
        combined_df.groupBy(on, "_day")
        .agg(*named_columns(points="count(_day)", intervals="count_if(_day IS NULL)"))
        .groupBy(on)
        .agg(
            *named_columns(
                points="sum(points)", intervals="sum(intervals)", peak="max(points)"
            ),
            *named_columns(_first_day="min(_day)", _last_day="max(_day)"),
        )
        .filter(
            f"least(points, intervals) > 0 AND greatest(points, intervals) > {rows_per_cell}"
        )
        .select(
            on,
            "_first_day",
            "_last_day",
            *named_columns(
                _run_days=f"greatest({rows_per_cell} div peak, 1)",
                _point_salts=f"ceil(peak / {rows_per_cell})",
                _interval_salts=f"ceil(intervals / {rows_per_cell})",
            ),
        )
    )


def _day_bucket_sql(day_expr: str) -> str:
    return f"coalesce(({day_expr} - _first_day) div _run_days, 0)"


def _row_salt_sql(df: DataFrame, salt_count_col: str) -> str:
    return f"if({salt_count_col} > 1, pmod(xxhash64({', '.join(map(quoted, df.columns))}), {salt_count_col}), 0)"


def _explode_salts_sql(salt_count_col: str) -> str:
    return f"explode(sequence(0L, coalesce({salt_count_col}, 1) - 1))"
