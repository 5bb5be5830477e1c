"""Test that the join operators match their naive equivalents and distribute skewed keys across partitions."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from stopwise.models.passengers import count_passengers_per_stop
from stopwise.operators.coverage import with_interval_counts
from stopwise.operators.joins import interval_join, skew_lookup_join, skew_left_join
from stopwise.parameters import DEFAULT_PARAMETERS
from stopwise.runtime.session import create_small_dataframe, temporary_settings
from tests.builders import at, table
from tests.compare import assert_same_rows, rows


@pytest.fixture
def tiny_partitions(spark, without_broadcasts):
    """Lower the AQE partition size thresholds from megabytes to kilobytes so small inputs trigger skew handling."""
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    }
    with temporary_settings(spark, aqe_settings):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS item", "if(id % 2 = 0, 0, id % 999) AS owner"
    )


def max_partition_fraction(df) -> float:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


def test_skew_lookup_join_splits_hot_key_unlike_plain_join(skewed, tiny_partitions):
    totals_df = skewed.groupBy("owner").count()
    assert max_partition_fraction(skewed.join(totals_df, "owner")) > 0.5
    assert max_partition_fraction(skew_lookup_join(skewed, totals_df, "owner")) < 0.15


def test_skew_left_join_splits_hot_key_on_right_side(spark, skewed, tiny_partitions):
    owners_df = spark.range(-1, 1100).selectExpr("nullif(id, -1) AS owner")
    joined_df = skew_left_join(owners_df, skewed, "owner")
    assert max_partition_fraction(joined_df) < 0.15
    assert_same_rows(joined_df, owners_df.join(skewed, "owner", "left"))


@pytest.mark.parametrize("rows_per_cell", [3, 20, 10_000])
def test_interval_join_matches_brute_force(spark, rows_per_cell):
    rng = random.Random(1)

    def sample_timestamp():
        return at("2023-01-01") + timedelta(
            days=rng.choice([5, rng.randrange(40)]), hours=rng.choice([0, 0, 9])
        )

    points = [
        (index, rng.choice([1, 1, 2, 3, None]), sample_timestamp())
        for index in range(150)
    ] + [(150, 1, None)]
    intervals = [
        (index, rng.choice([1, 1, 2, 4, None]), sample_timestamp(), sample_timestamp())
        for index in range(120)
    ]
    intervals += [
        (120, 1, None, sample_timestamp()),
        (121, 1, sample_timestamp(), None),
        (122, 1, at("1960-01-01"), at("2099-12-31")),
        intervals[0],
    ]

    joined_df = interval_join(
        create_small_dataframe(
            spark, points, "point INT, line INT, time TIMESTAMP_NTZ"
        ),
        create_small_dataframe(
            spark,
            intervals,
            "span INT, line INT, opens TIMESTAMP_NTZ, closes TIMESTAMP_NTZ",
        ),
        *("line", "time", "opens", "closes"),
        rows_per_cell=rows_per_cell,
    )

    assert rows(joined_df, "point", "span") == sorted(
        (point_id, interval_id)
        for point_id, point_key, timestamp in points
        for interval_id, interval_key, start, end in intervals
        if None not in (point_key, timestamp, start, end)
        and point_key == interval_key
        and start <= timestamp <= end
    )


def test_interval_join_splits_hot_key_with_identical_timestamps(
    spark, without_broadcasts
):
    day = "TIMESTAMP_NTZ '2023-01-01'"
    points_df = spark.range(400).selectExpr(
        "id AS point", "id div 400 AS line", f"{day} AS time"
    )
    intervals_df = spark.range(400).selectExpr(
        "id AS span", "id div 400 AS line", f"{day} AS opens", f"{day} AS closes"
    )
    assert (
        max_partition_fraction(
            interval_join(
                points_df,
                intervals_df,
                "line",
                "time",
                "opens",
                "closes",
                rows_per_cell=16,
            )
        )
        < 0.6
    )


def test_passenger_counts_avoid_join_explosion_on_hot_route(spark, without_broadcasts):
    def build_day_expr(offset_expr):
        return f"TIMESTAMP_NTZ '2023-01-01' + make_dt_interval(int({offset_expr}))"

    num_rows = 100_000
    services_df = spark.range(num_rows).selectExpr(
        "id AS service_id",
        "1L AS route_id",
        f"{build_day_expr('id % 100')} AS timestamp",
    )
    period_exprs = (
        f"{build_day_expr('id % 100')} AS start_timestamp",
        f"{build_day_expr('id % 100 + 49')} AS end_timestamp",
    )
    bookings_df = spark.range(num_rows).selectExpr(
        "id", "1L AS route_id", "7L AS route_stop_id", *period_exprs
    )
    scan = {
        "booking_id": 0,
        "service_id": 0,
        "route_stop_id": 7,
        "error": False,
        "distance_route_stop": 1.0,
    }
    scans_df = table(
        spark, "ticket_consumptions", [scan, scan, scan | {"booking_id": 1}]
    )

    counts_df = count_passengers_per_stop(
        services_df, bookings_df, scans_df, DEFAULT_PARAMETERS
    )

    expected = [
        (service_id, 7, 1000 * min(service_id % 100 + 1, 50), None, None)
        for service_id in range(1, num_rows)
    ]
    assert rows(counts_df) == [(0, 7, 1001, 2, 1.0), *expected]


def test_interval_counts_are_exact_for_skewed_and_non_skewed_keys(spark):
    rng = random.Random(3)

    def sample_timestamp():
        return at("2023-01-01") + timedelta(hours=12 * rng.randrange(20))

    join_keys = [None] * 30 + [1] * 30 + [2] * 8 + [3]
    points = [
        (point_id, key, sample_timestamp())
        for point_id, key in enumerate([*join_keys, 4])
    ]
    intervals = [(key, sample_timestamp(), sample_timestamp()) for key in join_keys]
    input_dfs = (
        create_small_dataframe(
            spark, points, "point INT, line INT, time TIMESTAMP_NTZ"
        ),
        create_small_dataframe(
            spark, intervals, "line INT, opens TIMESTAMP_NTZ, closes TIMESTAMP_NTZ"
        ),
    )

    counts_df = with_interval_counts(
        *input_dfs, ["line"], "time", "opens", "closes", "spans", busy_key_rows=20
    )

    expected = [
        sum(
            point_key == interval_key and start <= timestamp <= end
            for interval_key, start, end in intervals
        )
        for _, point_key, timestamp in points
    ]
    assert rows(counts_df, "point", "spans") == list(enumerate(expected))
