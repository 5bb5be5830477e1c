"""Detect unofficial stops by clustering boarding locations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopwise.functions.expressions import named_columns
from stopwise.functions.geo import chord_length, is_valid_coordinate, unit_vector
from stopwise.models.passengers import IS_BOARDING_SQL, boarded_at_stop_sql
from stopwise.operators.density import NOISE, density_clusters
from stopwise.parameters import ModelParameters


def detect_unofficial_stops(
    scans: DataFrame, parameters: ModelParameters, radius_m: float, min_scans: int
) -> DataFrame:
    """Cluster the distinct boardings made away from their stop. Each cluster is a candidate for a new stop.

    Euclidean distance between points on the unit sphere is monotonic in great-circle distance, so clustering those
    points is exact everywhere, including at the poles and the antimeridian.
    """
    at_stop_sql = boarded_at_stop_sql("distance_route_stop", parameters)
    off_stop_sql = f"{IS_BOARDING_SQL} AND NOT {at_stop_sql} AND {is_valid_coordinate('lat', 'lng')}"
    points = (
        scans.filter(off_stop_sql)
        .select("id", "lat", "lng")
        .distinct()
        .select("*", *named_columns(place=unit_vector("lat", "lng")))
        .select("id", "lat", "lng", "place.*")
    )
    clustered_points = density_clusters(
        points, "id", ["x", "y", "z"], chord_length(radius_m), min_scans
    )
    return clustered_points.select("id", "lat", "lng", "is_core", "cluster")


def cluster_centres(clustered_points: DataFrame) -> DataFrame:
    """Return the boarding count and spherical centroid of each cluster, excluding noise."""
    return (
        clustered_points.filter(f"cluster <> {NOISE}")
        .select("cluster", *named_columns(place=unit_vector("lat", "lng")))
        .groupBy("cluster")
        .agg(
            *named_columns(
                boarding_count="count(*)",
                lat="degrees(atan2(sum(place.z), hypot(sum(place.x), sum(place.y))))",
                lng="degrees(atan2(sum(place.y), sum(place.x)))",
            )
        )
    )
