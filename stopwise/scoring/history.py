"""Persisted history of scoring runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from stopwise.functions.expressions import literal, named_columns, quoted
from stopwise.operators.joins import skew_lookup_join
from stopwise.scoring.entities import Entity
from stopwise.sources.warehouse import Warehouse

CALCULATED_AT = "calculated_at_utc"


class ScoreHistory:
    """The score history table for one entity type, with a run timestamp on each row."""

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self.entity = entity
        self.table = warehouse.table(f"scores/{entity.name}")

    def record(self, scores_df: DataFrame, calculated_at: datetime) -> DataFrame:
        """Append a run's scores and read them back. Reusing a timestamp overwrites only that run."""
        timestamped_df = scores_df.select(
            "*", *named_columns(**{CALCULATED_AT: literal(calculated_at)})
        )
        self.table.append(timestamped_df, calculated_at.isoformat())
        return self.table.read_batch(calculated_at.isoformat()).selectExpr(
            *map(quoted, scores_df.columns)
        )

    def attach_latest(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Left join the latest scores, their run timestamp and the ``history_rows`` count on ``join_keys``.

        If ``join_keys`` is only part of the entity key, break ties within a run by the other ids, ascending with
        nulls first.
        """
        history_df = self.table.read()
        score_cols = [
            quoted(name)
            for name in history_df.columns
            if name not in (*self.entity.key, CALCULATED_AT)
        ]
        tiebreak_cols = [name for name in self.entity.key if name not in join_keys]
        # Bitwise NOT reverses the sort order of ids without risking overflow.
        sort_exprs = [
            CALCULATED_AT,
            *(f"{name} IS NULL, ~{name}" for name in tiebreak_cols),
        ]
        latest_expr = f"max(struct({', '.join(sort_exprs + score_cols)}))"
        latest_df = history_df.groupBy(*join_keys).agg(
            *named_columns(newest=latest_expr, held="count(*)")
        )
        return skew_lookup_join(df, latest_df, join_keys, "left").selectExpr(
            *map(quoted, df.columns),
            *(f"newest.{name}" for name in (CALCULATED_AT, *score_cols)),
            "nvl(held, 0) AS history_rows",
        )
