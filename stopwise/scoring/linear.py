"""Linear scores, computed as ``sum(weight * feature) / sum(weight)``. Missing feature values are treated as 0."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stopwise.errors import WeightsError
from stopwise.functions.expressions import (
    literal,
    named_columns,
    is_in,
    quoted,
    translate,
)
from stopwise.scoring.weights import GLOBAL_TAG, Weights

# Scores within this tolerance are reported as 0, since terms that cancel out can leave floating-point error.
ZERO_SCORE_TOLERANCE = 1e-9


def linear_scores(
    features_df: DataFrame,
    weights: Weights,
    key_cols: Sequence[str],
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Return the key columns and one ``score_<tag>`` column per tag, without a shuffle.

    ``tags`` defaults to all tags, including ``global``.
    """
    weights.check(features_df.columns)
    raw_exprs = {
        f"score_{tag}": _score_sql(weights, tag) for tag in tags or weights.tags
    }
    score_exprs = {
        name: f"if(abs({quoted(name)}) <= {ZERO_SCORE_TOLERANCE}, 0D, {quoted(name)})"
        for name in raw_exprs
    }
    return features_df.select(*key_cols, *named_columns(**raw_exprs)).select(
        *key_cols, *named_columns(**score_exprs)
    )


def score_long_format(
    features_df: DataFrame, weights: Weights, key_cols: Sequence[str]
) -> DataFrame:
    """Score long-format input consisting of the key columns, ``feature`` and ``value``.

    Return one row per key and tag, with its score and non-null feature count. The weights are inlined as literals,
    so this needs a single aggregation and no join.
    """
    weights.check()

    def tag_sql(tag: str) -> str:
        tag_weights = {row.feature: float(row.weight) for row in weights.of(tag)}
        return f"""named_struct(
            'tag', {literal(tag)},
            'score', nvl(sum({translate("feature", tag_weights, "DOUBLE")} * value), 0) / {literal(weights.total(tag))},
            'features_present', count_if({is_in("feature", tag_weights)} AND value IS NOT NULL))"""

    scores_df = features_df.groupBy(*key_cols).agg(
        *named_columns(scores=f"array({', '.join(map(tag_sql, weights.tags))})")
    )
    return scores_df.selectExpr(*key_cols, "inline(scores)")


def compare_weight_sets(
    features_df: DataFrame, candidates: Mapping[str, Weights]
) -> DataFrame:
    """Compute the mean score for each candidate weight set and tag in a single pass.

    Valid sets have status ``ok``. Each invalid set gets one row with its validation failure reason as the status.
    """
    results = []
    for name, weights in candidates.items():
        try:
            weights.check(features_df.columns)
        except WeightsError as error:
            results.append((name, GLOBAL_TAG, error.reason, "NULL"))
        else:
            results += [
                (name, tag, "ok", _score_sql(weights, tag)) for tag in weights.tags
            ]
    struct_exprs = (
        f"""named_struct(
            'weight_set', {literal(name)}, 'tag', {literal(tag)}, 'status', '{status}', 'mean_score', avg({score}))"""
        for name, tag, status, score in results
    )
    return features_df.selectExpr(
        f"array({', '.join(struct_exprs)}) AS verdicts"
    ).selectExpr("inline(verdicts)")


def _score_sql(weights: Weights, tag: str) -> str:
    """Build the SQL expression for a tag's score. It evaluates to null if the tag's weights sum to zero."""
    terms = (
        f"{literal(float(weight))} * nanvl(nvl(double({quoted(feature)}), 0), 0D)"
        for feature, _, weight in weights.of(tag)
    )
    return f"({' + '.join(terms)}) / {literal(weights.total(tag))}"
