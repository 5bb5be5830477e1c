"""Nearest-city lookup for routes and local holiday lookup for services."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.functions.geo import (
    BoundingBox,
    is_valid_coordinate,
    nearest_box,
    unit_vector,
)
from stopwise.operators.joins import skew_lookup_join
from stopwise.runtime.scratch import materialize
from stopwise.sources.core_tables import CITY_BOXES

CITIES_PER_BATCH = 1000


def route_places(
    route_stops_df: DataFrame,
    city_boxes_df: DataFrame,
    batch_size: int = CITIES_PER_BATCH,
) -> DataFrame:
    """Compute the centroid of each route's stops, the nearest city by bounding box, and the distance in metres.

    The manually maintained bounding boxes are inlined in the SQL expression to avoid joining routes to cities. Lists too
    large for one expression are processed in batches, carrying forward the nearest city found so far.
    """
    lat_column = "service_approx_lat"
    lng_column = "service_approx_lng"
    routes_df = (
        route_stops_df.filter("route_id IS NOT NULL")
        .groupBy("route_id")
        .agg(*named_columns(**{lat_column: "avg(lat)", lng_column: "avg(lng)"}))
        .select(
            "*",
            *named_columns(
                centre=f"if({is_valid_coordinate(lat_column, lng_column)}, {unit_vector(lat_column, lng_column)}, NULL)"
            ),
            *named_columns(
                best="CAST(NULL AS STRUCT<rank: DOUBLE, name: STRING, distance_m: DOUBLE>)"
            ),
        )
    )
    for batch_index, boxes in enumerate(
        _iter_batches(city_boxes_df.select(*CITY_BOXES.columns), batch_size)
    ):
        routes_df = materialize(routes_df, "route-places") if batch_index else routes_df
        nearest_city_expr = (
            f"if(centre IS NULL, NULL, least(best, {nearest_box('centre', boxes)}))"
        )
        routes_df = routes_df.select(
            "route_id",
            lat_column,
            lng_column,
            "centre",
            *named_columns(best=nearest_city_expr),
        )
    return routes_df.select(
        "route_id",
        lat_column,
        lng_column,
        *named_columns(nearest_city="best.name", distance_m="best.distance_m"),
    )


def with_place_and_holiday(
    services_df: DataFrame, route_places_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Add each service's location and local ``holiday_description``, taking the first alphabetically if several match."""
    grouped_holidays = holidays_df.groupBy(
        *named_columns(nearest_city="city", _day="date")
    )
    holiday_lookup_df = grouped_holidays.agg(
        *named_columns(holiday_description="min(description)")
    )
    with_location_df = skew_lookup_join(
        services_df, route_places_df.drop("distance_m"), "route_id", "left"
    ).select("*", *named_columns(_day="date(timestamp)"))
    return skew_lookup_join(
        with_location_df, holiday_lookup_df, ["nearest_city", "_day"], "left"
    ).drop("_day")


def _iter_batches(boxes_df: DataFrame, batch_size: int) -> Iterator[list[BoundingBox]]:
    head_rows = boxes_df.take(batch_size + 1)
    rows = (
        iter(head_rows) if len(head_rows) <= batch_size else boxes_df.toLocalIterator()
    )
    while batch := [tuple(row) for row in islice(rows, batch_size)]:
        yield batch
