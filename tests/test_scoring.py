"""Test weights, linear scores and score history using hand-built features."""

from __future__ import annotations

import pytest

from stopwise.errors import WeightsError
from stopwise.runtime.session import create_small_dataframe
from stopwise.scoring.entities import SERVICES
from stopwise.scoring.history import ScoreHistory
from stopwise.scoring.linear import (
    compare_weight_sets,
    linear_scores,
    score_long_format,
)
from stopwise.scoring.weights import Weights
from tests.builders import at
from tests.compare import rows

WEIGHTS = Weights([("a", "app", 3), ("b", "app", -1), ("c", "crew", 2)])


@pytest.fixture
def features(spark):
    return create_small_dataframe(
        spark,
        [(1, 1, 0.5, 1.0), (2, None, 1.0, float("nan"))],
        "key INT, a INT, b DOUBLE, c DOUBLE",
    )


def test_missing_feature_counts_as_zero_and_keeps_its_weight(features):
    scores_df = linear_scores(features, WEIGHTS, ["key"])
    assert scores_df.columns == ["key", "score_global", "score_app", "score_crew"]
    assert rows(scores_df) == [(1, 1.125, 1.25, 1.0), (2, -0.25, -0.5, 0.0)]


def test_weights_load_from_dataframe_and_are_scale_invariant(spark, features):
    scaled_rows = [(feature, tag, weight * 8) for feature, tag, weight in WEIGHTS.rows]
    loaded_weights = Weights.from_frame(
        create_small_dataframe(
            spark, scaled_rows, "feature STRING, tag STRING, weight INT"
        )
    )
    assert rows(linear_scores(features, loaded_weights, ["key"])) == rows(
        linear_scores(features, WEIGHTS, ["key"])
    )


def test_tag_score_is_null_when_weights_sum_to_zero(features):
    weights = Weights([("a", "app", 1), ("b", "app", -1), ("c", "crew", 2)])
    assert rows(linear_scores(features, weights, ["key"], tags=["app"])) == [
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("weights", "tags", "reason"),
    [
        ([], None, "zero_weights"),
        ([("a", "app", 1), ("missing", "app", -1)], None, "zero_weights"),
        ([("A", "app", 1), ("A", "app", 1)], None, "unknown_feature"),
        ([("a", "app", 1), ("a", "crew", 1)], None, "repeated_feature"),
        ([("a", "app", 1)], ["crew"], "unknown_tag"),
        ([("a", "global", 1)], None, "bad_weight"),
        ([("a", "app", float("nan"))], None, "bad_weight"),
    ],
)
def test_invalid_weights_are_rejected(features, weights, tags, reason):
    with pytest.raises(WeightsError) as exc_info:
        linear_scores(features, Weights(weights), ["key"], tags)
    assert exc_info.value.reason == reason


def test_long_format_scores_match_wide_format(spark):
    records = [
        (1, "a", 1.0),
        (1, "b", 0.5),
        (1, "c", 1.0),
        (2, "b", 1.0),
        (2, "a", None),
        (2, "C", 9.0),
    ]
    scores_df = score_long_format(
        create_small_dataframe(spark, records, "key INT, feature STRING, value DOUBLE"),
        WEIGHTS,
        ["key"],
    )
    assert rows(scores_df) == [
        *[(1, "app", 1.25, 2), (1, "crew", 1.0, 1), (1, "global", 1.125, 3)],
        *[(2, "app", -0.5, 1), (2, "crew", 0.0, 0), (2, "global", -0.25, 1)],
    ]


def test_candidate_weights_are_validated_even_on_empty_input(features):
    candidates = {
        "good": Weights([("b", "app", 2)]),
        "stale": Weights([("gone", "app", 1)]),
    }
    expected = [
        ("good", "app", "ok", 0.75),
        ("good", "global", "ok", 0.75),
        ("stale", "global", "unknown_feature", None),
    ]
    assert rows(compare_weight_sets(features, candidates)) == expected
    assert rows(compare_weight_sets(features.filter("false"), candidates)) == [
        (*row[:3], None) for row in expected
    ]


def test_history_records_runs_idempotently_and_attaches_latest_score(spark, warehouse):
    history = ScoreHistory(warehouse, SERVICES)
    schema = "service_id BIGINT, assignation_id BIGINT, score_global DOUBLE"
    may, june = at("2023-05-01"), at("2023-06-01")
    for scored_at, records in [(june, [(1, 8, 0.9), (1, 7, 0.2)])] * 2 + [
        (may, [(1, 3, 0.5), (2, None, 0.4)])
    ]:
        assert rows(
            history.record(create_small_dataframe(spark, records, schema), scored_at)
        ) == sorted(records)

    latest_df = history.attach_latest(
        spark.range(1, 4).toDF("service_id"), ["service_id"]
    )

    assert rows(latest_df) == [(1, june, 0.2, 3), (2, may, 0.4, 1), (3, None, None, 0)]
