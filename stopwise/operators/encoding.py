"""Feature encoding: z-scores for numeric columns and sparse one-hot vectors for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from stopwise.functions.expressions import literal, named_columns, is_in, translate
from stopwise.operators.ranking import with_row_numbers

CONSTANT_STDDEV_TOLERANCE = 1e-12
ZERO_SCORE_TOLERANCE = 1e-9

# Columns with at most this many levels are encoded with an inline expression; the rest use a join.
LOW_CARDINALITY_LIMIT = 64


def with_standard_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each column's z-score as ``z_<column>``, using the population standard deviation. Constant columns get 0."""
    statistics = df.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in columns)
    ).first()
    scores = {}
    for name, (mean, stddev) in zip(columns, statistics, strict=True):
        score = (
            f"({name} - {literal(mean)}) / {literal(stddev)}"
            if (stddev or 0) >= CONSTANT_STDDEV_TOLERANCE
            else "0D"
        )
        scores[f"z_{name}"] = f"if(abs({score}) <= {ZERO_SCORE_TOLERANCE}, 0D, {score})"
    return df.select("*", *named_columns(**scores))


def with_one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-hot encode non-null columns into a sparse vector, added as ``vector_size`` and ascending ``positions``.

    Levels are indexed column by column, with integers sorted numerically and all other types as strings. The first
    level of each column is dropped. High-cardinality levels are never collected, since columns such as driver or route
    ids grow with the data.
    """
    value_types = [
        "number" if isinstance(df.schema[name].dataType, IntegralType) else "text"
        for name in columns
    ]
    value_exprs = [
        f"bigint({name})" if value_type == "number" else f"string({name})"
        for name, value_type in zip(columns, value_types)
    ]
    stack_args = ", ".join(
        (
            f"{index}, {value_sql}, string(NULL)"
            if value_type == "number"
            else f"{index}, bigint(NULL), {value_sql}"
        )
        for index, (value_sql, value_type) in enumerate(zip(value_exprs, value_types))
    )
    levels = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (place, number, text)"
    ).distinct()
    levels = with_row_numbers(levels, levels.columns, "ordinal", start=0).selectExpr(
        "*", "int(ordinal - place - 1) AS position"
    )
    column_stats = (
        levels.groupBy("place")
        .agg(*named_columns(levels="count(*)", dropped="min(position)"))
        .collect()
    )
    low_cardinality_indices = [
        stats.place for stats in column_stats if stats.levels <= LOW_CARDINALITY_LIMIT
    ]
    collected_levels = levels.filter(is_in("place", low_cardinality_indices)).collect()

    encoded, positions = df, []
    for index, _, dropped_position in sorted(column_stats):
        value_sql, value_type = value_exprs[index], value_types[index]
        if index in low_cardinality_indices:
            lookup = {
                level[value_type]: level.position
                for level in collected_levels
                if level.place == index and level.position > dropped_position
            }
            positions.append(translate(value_sql, lookup, "INT"))
        else:
            lookup = levels.filter(f"place = {index} AND position > {dropped_position}")
            lookup = lookup.selectExpr(
                f"{value_type} AS _level", f"position AS _position_{index}"
            )
            encoded = (
                encoded.selectExpr("*", f"{value_sql} AS _level")
                .join(lookup, "_level", "left")
                .drop("_level")
            )
            positions.append(f"_position_{index}")
    vector_size = sum(stats.levels - 1 for stats in column_stats)
    vector_sql = f"CAST(array_compact(array({', '.join(positions)})) AS ARRAY<INT>)"
    return encoded.select(
        *df.columns,
        *named_columns(vector_size=f"int({vector_size})", positions=vector_sql),
    )
