"""Test row numbering, lookback sums, quantiles, histograms and type coercion against NumPy and plain Python."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest

from stopwise.errors import SchemaError
from stopwise.operators.coercion import coerce_types
from stopwise.operators.distributions import histogram, quantiles, value_shares
from stopwise.operators.look_back import compute_lookback_sums
from stopwise.operators.ranking import first_per_key, sort_by_range, with_row_numbers
from stopwise.runtime.session import create_small_dataframe, temporary_settings
from tests.compare import rows


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def samples():
    rng = np.random.default_rng(1)
    return {
        "wide": rng.normal(size=501),
        "tied": rng.integers(0, 4, 200) / 3,
        "pair": [1.0, 2.0],
        None: [7.0] * 3,
    }


@pytest.fixture
def sample_frame(spark, samples):
    records = [
        (group, float(value)) for group, values in samples.items() for value in values
    ]
    return create_small_dataframe(
        spark, [*records, ("wide", None), ("void", None)], "kind STRING, value DOUBLE"
    )


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    rng = random.Random(2)
    records = [
        (
            rng.choice([0, 0, rng.randrange(50)]),
            rng.choice([None, 1, rng.randrange(99)]),
        )
        for _ in range(900)
    ]
    df = create_small_dataframe(spark, records, "major INT, minor INT").repartition(5)
    numbered_df = with_row_numbers(df, ["major", "minor"], "number")
    assert [tuple(row) for row in numbered_df.collect()] == [
        (index + 1, *row) for index, row in enumerate(rows(df))
    ]
    assert with_row_numbers(df.where("false"), ["major"], "number").count() == 0


def test_range_sort_spreads_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 4001) AS value"
    )
    sorted_pdf = (
        sort_by_range(skewed_df, ["value"])
        .selectExpr("value", "spark_partition_id() AS part")
        .toPandas()
    )
    assert len(sorted_pdf) == 8000 and sorted_pdf["value"].is_monotonic_increasing
    assert sorted_pdf["part"].value_counts(normalize=True).max() < 0.3


def test_first_per_key_applies_limit_before_shuffle(spark, capsys):
    top_rows_df = first_per_key(
        spark.range(100).selectExpr("id", "id % 2 AS side"),
        ["side"],
        "id DESC",
        count=2,
    )
    top_rows_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert rows(top_rows_df, "id") == [(96,), (97,), (98,), (99,)]


def test_lookback_sums_exclude_current_day_and_null_keys(spark):
    day = date(2023, 6, 1)
    facts = [
        (1, day - timedelta(days_ago), 10**index)
        for index, days_ago in enumerate([0, 1, 30, 31])
    ]
    facts += [(1, None, 5), (None, day - timedelta(1), 5)]
    sums_df = compute_lookback_sums(
        create_small_dataframe(
            spark, [(1, day), (2, day), (None, day)], "who INT, day DATE"
        ),
        create_small_dataframe(spark, facts, "who INT, day DATE, amount INT"),
        *("who", "day"),
        days=30,
        recent=["amount"],
        earlier=["amount"],
    )
    assert rows(sums_df.where("day = '2023-06-01'")) == [
        (1, day, 110, 1110),
        (2, day, None, None),
    ]


def test_quantiles_match_numpy(samples, sample_frame):
    actual = {
        group: values
        for group, *values in rows(quantiles(sample_frame, "value", ["kind"]))
    }
    assert actual.keys() == samples.keys()
    for group, values in samples.items():
        assert actual[group] == pytest.approx(
            [len(values), *np.quantile(values, [0, 0.25, 0.5, 0.75, 1])]
        )


def test_histograms_match_numpy(samples, sample_frame):
    actual = rows(histogram(sample_frame, "value", ["kind"]))
    assert len(actual) == 20 * len(samples)
    for group, values in samples.items():
        counts, edges = np.histogram(values, bins=20)
        expected = np.column_stack(
            [
                np.arange(1, 21),
                edges[:-1],
                edges[1:],
                counts,
                np.full(20, np.median(values)),
            ]
        )
        np.testing.assert_allclose(
            [row[1:] for row in actual if row[0] == group], expected, atol=1e-12
        )


def test_histogram_tolerates_floating_point_error_at_bin_edges(spark):
    df = create_small_dataframe(
        spark, [(0.0,), (0.35 - 1e-13,), (1.0,)], "value DOUBLE"
    )
    assert rows(histogram(df, "value").where("row_count > 0"), "bin") == [
        (1,),
        (8,),
        (20,),
    ]
    assert histogram(df.where("false"), "value").count() == 0


def test_value_shares_skip_nulls(spark):
    df = create_small_dataframe(
        spark, [("a",), ("a",), ("b",), (None,)], "letter STRING"
    )
    assert rows(value_shares(df, {"letter": "letter"}, 4)) == [
        ("letter", "a", 2, 50.0),
        ("letter", "b", 1, 25.0),
    ]
    assert value_shares(df, {}, 4).count() == 0


def test_coercion_counts_failed_casts_and_preserves_other_columns(spark):
    df = create_small_dataframe(
        spark,
        [("1.5", "7", "x"), ("1,5", "seven", "y"), (None, None, "z")],
        "a STRING, b STRING, c STRING",
    )
    coerced_df = coerce_types(df, {"a": "double", "b": "int"}, count_as="bad")
    assert rows(coerced_df) == [
        (None, None, "y", 2),
        (None, None, "z", 0),
        (1.5, 7, "x", 0),
    ]
    with pytest.raises(SchemaError, match="lacks"):
        coerce_types(df, {"d": "int"})
