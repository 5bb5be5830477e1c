"""Rolling and cumulative sums over each key's preceding days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.functions.times import epoch_day
from stopwise.operators.joins import union_all


def compute_lookback_sums(
    spine_df: DataFrame,
    facts_df: DataFrame,
    key: str,
    date_col: str,
    *,
    days: int = 1,
    recent: Sequence[str] = (),
    earlier: Sequence[str] = (),
) -> DataFrame:
    """For every key and date in ``spine_df`` or ``facts_df``, sum that key's facts before that date.

    Both inputs need the columns ``key`` and ``date_col``; null keys and dates are dropped. See ``with_lookback_sums``
    for the output columns. Facts are pre-aggregated to one row per key and day, so the number of days bounds the window
    partition of even the hottest key.
    """
    measures = dict.fromkeys([*recent, *earlier])
    daily_df = (
        union_all(
            [facts_df.select(key, date_col, *measures), spine_df.select(key, date_col)]
        )
        .filter(f"{key} IS NOT NULL AND {date_col} IS NOT NULL")
        .groupBy(key, date_col)
        .agg(*named_columns(**{measure: f"sum({measure})" for measure in measures}))
    )
    return with_lookback_sums(
        daily_df, key, date_col, days=days, recent=recent, earlier=earlier
    ).drop(*measures)


def with_lookback_sums(
    daily_df: DataFrame,
    key: str,
    date_col: str,
    *,
    days: int = 1,
    recent: Sequence[str] = (),
    earlier: Sequence[str] = (),
) -> DataFrame:
    """Add rolling and cumulative sums to a DataFrame that has one row per key and day.

    Each measure in ``recent`` is summed over the preceding ``days`` days as ``recent_<measure>``, and each in ``earlier``
    over all preceding days as ``earlier_<measure>``. The current day is excluded, and an empty window yields null.
    """

    def window_sum_sql(measure: str, lookback: int | str) -> str:
        window_frame = f"RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        return f"sum({measure}) OVER (PARTITION BY {key} ORDER BY _day_number {window_frame})"

    sum_exprs = {
        f"recent_{measure}": window_sum_sql(measure, days) for measure in recent
    }
    sum_exprs |= {
        f"earlier_{measure}": window_sum_sql(measure, "UNBOUNDED")
        for measure in earlier
    }
    return (
        daily_df.select("*", *named_columns(_day_number=epoch_day(date_col)))
        .select("*", *named_columns(**sum_exprs))
        .drop("_day_number")
    )
