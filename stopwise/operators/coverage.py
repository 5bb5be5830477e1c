"""Counts of the intervals that contain a timestamp, computed without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.operators.joins import union_all
from stopwise.runtime.scratch import materialize

HOT_KEY_ROWS = 4096


def with_interval_counts(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    output_col: str,
    busy_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the number of intervals with the same key that contain each point's timestamp, bounds inclusive.

    Points with a null timestamp are dropped, and key matching is null-safe. The count is a running sum over interval
    starts and ends. To limit skew, hot keys (more than ``busy_key_rows`` points and intervals) are also partitioned by
    day, with an opening balance carried over from earlier days. Other keys are not split, since they would need about
    one balance per row.
    """
    key_sql = ", ".join(on)
    # At equal timestamps, starts sort before points, and points before ends.
    deltas = (
        intervals.filter(f"{start_col} <= {end_col}")
        .selectExpr(
            *on, f"stack(2, {start_col}, -1, {end_col}, 1) AS ({time_col}, _turn)"
        )
        .groupBy(*on, time_col, "_turn")
        .agg(*named_columns(_change="-_turn * count(*)"))
    )
    timeline = union_all(
        [
            points.filter(f"{time_col} IS NOT NULL").select(
                "*", *named_columns(_turn="0", _change="0L")
            ),
            deltas,
        ]
    )
    key_counts = (
        union_all(df.select(*on) for df in (points, intervals))
        .groupBy(*on)
        .agg(*named_columns(_rows="count(*)"))
    )
    hot_keys = key_counts.filter(f"_rows > {busy_key_rows}").select(
        *named_columns(_key=f"struct({key_sql})", _is_busy="true")
    )
    timeline = (
        timeline.select("*", *named_columns(_key=f"struct({key_sql})"))
        .join(materialize(hot_keys, "busy-keys"), "_key", "left")
        .select("*", *named_columns(_day=f"if(_is_busy, date({time_col}), NULL)"))
    )
    opening_balances = (
        timeline.filter("_is_busy")
        .groupBy(*on, "_day")
        .agg(*named_columns(_net="sum(_change)"))
        .select(
            *on,
            "_day",
            *named_columns(
                _change=f"sum(_net) OVER (PARTITION BY {key_sql} ORDER BY _day) - _net"
            ),
        )
    )
    running_sum_sql = f"sum(_change) OVER (PARTITION BY {key_sql}, _day ORDER BY {time_col} NULLS FIRST, _turn ROWS UNBOUNDED PRECEDING)"
    with_counts = union_all([timeline, opening_balances]).select(
        "*", *named_columns(**{output_col: running_sum_sql})
    )
    return with_counts.filter("_turn = 0").select(*points.columns, output_col)
