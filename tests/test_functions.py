"""Test edge cases of the scalar SQL expressions."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from stopwise.functions import conversions, geo, times
from stopwise.functions.expressions import (
    first_matching_label,
    literal,
    is_in,
    translate,
)
from stopwise.runtime.session import create_small_dataframe
from tests.builders import at


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(*expressions: str) -> list:
        result = (
            spark.range(1)
            .selectExpr(
                *(f"{sql} AS v{index}" for index, sql in enumerate(expressions))
            )
            .toArrow()
        )
        return [column[0].as_py() for column in result.columns]

    return evaluate_expressions


def timestamp_literal(text: str) -> str:
    return literal(at(text))


def test_literals_round_trip(evaluate):
    values = [
        None,
        True,
        -7,
        2**62,
        0.1,
        1e-300,
        "it's a \\ \n",
        date(2024, 2, 29),
        at("2023-03-26 02:30:00.000001"),
    ]
    assert evaluate(*map(literal, values)) == values


def test_empty_lists_and_mappings_match_nothing(evaluate):
    assert evaluate(
        is_in("1", []), translate("1", {}, "INT"), first_matching_label({})
    ) == [False, None, None]


def test_clock_minutes_counts_boundaries_and_whole_minutes_truncates(evaluate):
    start = timestamp_literal("2023-06-01 00:00:50")
    end = timestamp_literal("2023-06-01 00:01:10")
    assert evaluate(
        times.clock_minutes(start, end), times.whole_minutes(start, end)
    ) == [1, 0]
    assert evaluate(
        times.clock_minutes(end, start), times.whole_minutes(end, start)
    ) == [-1, 0]


def test_wall_clock_arithmetic_ignores_daylight_saving(evaluate):
    in_dst_gap = timestamp_literal("2023-03-26 02:30")
    after_dst_gap = timestamp_literal("2023-03-26 03:31")
    assert evaluate(
        times.whole_minutes(in_dst_gap, after_dst_gap),
        times.clock_minutes(in_dst_gap, after_dst_gap),
    ) == [61, 61]
    assert evaluate(
        times.at_time_of_day(after_dst_gap, "9000"), times.seconds_of_day(in_dst_gap)
    ) == [at("2023-03-26 02:30"), 9000]
    assert evaluate(times.to_utc_ntz("TIMESTAMP '2023-10-29 01:30:00.5Z'")) == [
        at("2023-10-29 01:30:00.5")
    ]


def test_calendar_labels(evaluate):
    seasons = evaluate(
        *(times.season(literal(date(2023, month, 1))) for month in range(1, 13))
    )
    assert seasons == ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + [
        "autumn"
    ] * 3 + ["winter"]
    sunday = timestamp_literal("2023-07-02 23:59")
    assert evaluate(
        times.year_month(sunday), times.weekday_name(f"dayofweek({sunday})")
    ) == ["2023-07", "Sunday"]


def test_finite_number_parses_only_finite_decimal_strings(evaluate):
    # Synthetic, deliberately malformed inputs.
    invalid_inputs = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "12 m",
        "1,5",
        "1d",
        "0x10",
        "1\n",
        "\t1",
        "٣",
        "1e",
        "--1",
    ]
    valid_cases = {" 1.5 ": 1.5, "+.5": 0.5, "-5.": -5.0, "1E1": 10.0, "2e-2": 0.02}
    actual = evaluate(
        *(
            conversions.finite_number(literal(text))
            for text in [*invalid_inputs, *valid_cases]
        )
    )
    assert actual == [None] * len(invalid_inputs) + list(valid_cases.values())


def test_clock_time_seconds_requires_valid_hh_mm_ss(evaluate):
    cases = {
        "00:00:00": 0,
        "23:59:59": 86399,
        "24:00:00": None,
        "7:05:00": None,
        "07:05": None,
        "07:05:00\n": None,
    }
    assert evaluate(
        *(conversions.clock_time_seconds(literal(text)) for text in cases)
    ) == list(cases.values())


def test_flags_are_true_only_for_one(evaluate):
    assert evaluate(
        *(conversions.is_one(number) for number in ("1", "0", "2", "NULL"))
    ) == [True, False, False, False]
    cases = {
        "'1'": True,
        "'001'": True,
        "'10'": False,
        f"'{'9' * 30}'": False,
        "string(NULL)": False,
    }
    assert evaluate(*map(conversions.digits_are_one, cases)) == list(cases.values())


def test_json_flags_extracts_only_top_level_keys(evaluate):
    cases = {
        '{"on": true}': "true",
        '{ "on" : "true" }': "true",
        '{"on": "TRUE"}': "TRUE",
        '{"ON": true}': None,
        '{"old": {"on": true}}': None,
        '[{"on": true}]': None,
        "{'on': true}": None,
        '{"on": true': None,
        '{"on": true} and more': None,
        '{"on": true, "next": }': None,
        "true": None,
    }
    actual = evaluate(
        *(f"{conversions.json_flags(literal(text), 'on')}.on" for text in cases)
    )
    assert actual == list(cases.values())


def unit_vectors(lat, lng):
    lat, lng = np.radians(lat), np.radians(lng)
    return np.stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1
    )


@pytest.mark.parametrize(
    ("box", "inside"),
    [
        (("plain", 1.0, 3.0, 42.0, 41.0), (41.5, 2.0)),
        (("over the date line", 178.0, -178.0, -10.0, -12.0), (-11.0, 180.0)),
        (("up to the pole", -20.0, 20.0, 90.0, 80.0), (89.0, 0.0)),
        (("a line", 5.0, 5.0, 11.0, 10.0), (10.5, 5.0)),
        (("a point", 5.0, 5.0, 10.0, 10.0), (10.0, 5.0)),
    ],
)
def test_box_distance_matches_densely_sampled_boundary(spark, box, inside):
    _, west, east, north, south = box
    corners = unit_vectors([south, south, north, north], [west, east, east, west])
    boundary = np.linspace(corners, np.roll(corners, -1, axis=0), 20_000).reshape(-1, 3)
    boundary /= np.linalg.norm(boundary, axis=1, keepdims=True)
    outside = [
        (south - 1, inside[1]),
        (inside[0] - 0.1, west - 2),
        (south - 3, east + 1),
        (-south, inside[1] - 170),
    ]
    points_df = create_small_dataframe(
        spark, [inside, *outside], "lat DOUBLE, lng DOUBLE"
    )

    vectors_df = points_df.selectExpr(f"{geo.unit_vector('lat', 'lng')} AS place")
    actual = [
        row[0]
        for row in vectors_df.selectExpr(
            f"{geo.nearest_box('place', [box])}.distance_m"
        ).collect()
    ]

    chord_lengths = np.linalg.norm(
        unit_vectors(*np.array(outside).T)[:, None] - boundary, axis=2
    ).min(axis=1)
    assert actual == pytest.approx(
        [0, *(2 * np.arcsin(chord_lengths / 2) * geo.EARTH_RADIUS_M)],
        rel=1e-4,
        abs=1e-6,
    )
