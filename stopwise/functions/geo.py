"""Coordinate and distance expressions on a spherical Earth."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

import numpy as np

from stopwise.functions.expressions import literal

EARTH_RADIUS_M = 6371008.8

# Angular tolerance for floating-point error, equivalent to tens of nanometres on the ground.
_EPSILON = 1e-14

_VECTOR_SCHEMA = "STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE>"
_EDGE_SCHEMA = f"STRUCT<inward: {_VECTOR_SCHEMA}, from_start: {_VECTOR_SCHEMA}, from_end: {_VECTOR_SCHEMA}>"
_POLYGON_SCHEMA = f"STRUCT<name: STRING, centre: {_VECTOR_SCHEMA}, radius: DOUBLE, corners: ARRAY<{_VECTOR_SCHEMA}>, edges: ARRAY<{_EDGE_SCHEMA}>>"

BoundingBox = tuple[str, float, float, float, float]


def is_valid_coordinate(lat: str, lng: str) -> str:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return f"({lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180)"


def unit_vector(lat: str, lng: str) -> str:
    """Convert a coordinate to a struct of x, y and z on the unit sphere."""
    lat, lng = f"radians({lat})", f"radians({lng})"
    return f"named_struct('x', cos({lat}) * cos({lng}), 'y', cos({lat}) * sin({lng}), 'z', sin({lat}))"


def great_circle_metres(lat: str, lng: str, other_lat: str, other_lng: str) -> str:
    """Compute the haversine distance in metres between two coordinates given in degrees."""
    lat_term, lng_term = (
        f"pow(sin(radians({a} - {b}) / 2), 2)"
        for a, b in ((lat, other_lat), (lng, other_lng))
    )
    haversine = (
        f"({lat_term} + cos(radians({lat})) * cos(radians({other_lat})) * {lng_term})"
    )
    return f"({literal(2 * EARTH_RADIUS_M)} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(distance_m / EARTH_RADIUS_M / 2)


def nearest_box(point: str, boxes: Iterable[BoundingBox]) -> str:
    """Find the bounding box nearest to a unit vector, as a struct of ``rank``, ``name`` and ``distance_m``.

    A box is (name, west, east, north, south) and represents the polygon with great-circle edges between its corners.
    The distance is 0 inside and on the boundary. Structs sort by distance, rounded to the micrometre, then by name.
    """
    polygons = f"from_json({literal(json.dumps([_build_polygon(*box) for box in boxes]))}, 'ARRAY<{_POLYGON_SCHEMA}>')"

    def dot_product(vector: str) -> str:
        return (
            "("
            + " + ".join(f"{point}.{axis} * {vector}.{axis}" for axis in "xyz")
            + ")"
        )

    def chord_distance(vector: str) -> str:
        return (
            "sqrt("
            + " + ".join(f"pow({point}.{axis} - {vector}.{axis}, 2)" for axis in "xyz")
            + ")"
        )

    # A box's distance lies in [centre distance - radius, centre distance]. Prune on this so few need an exact distance.
    min_centre_distance = (
        f"array_min(transform({polygons}, box -> {chord_distance('box.centre')}))"
    )
    candidates = f"""transform(array({min_centre_distance}), bound ->
        filter({polygons}, box -> {chord_distance("box.centre")} - box.radius <= bound + {_EPSILON}))[0]"""

    corner_distance = f"array_min(transform(box.corners, corner -> 2 * asin(least({chord_distance('corner')} / 2, 1))))"
    projects_onto_edge = (
        f"{dot_product('edge.from_start')} > 0 AND {dot_product('edge.from_end')} > 0"
    )
    edge_distance = f"array_min(transform(box.edges, edge -> if({projects_onto_edge}, abs(asin({dot_product('edge.inward')})), NULL)))"
    is_inside = f"size(box.edges) > 2 AND forall(box.edges, edge -> {dot_product('edge.inward')} > -{_EPSILON})"
    distance_m = f"if({is_inside}, 0, least({corner_distance}, {edge_distance})) * {EARTH_RADIUS_M}"
    box_distances = f"transform({candidates}, box -> named_struct('name', box.name, 'metres', {distance_m}))"
    return f"""array_min(transform({box_distances}, box ->
        named_struct('rank', rint(box.metres * 1e6), 'name', box.name, 'distance_m', box.metres)))"""


def _build_polygon(
    name: str, west: float, east: float, north: float, south: float
) -> dict:
    """Build a box's spherical polygon: its corners, plus each edge's inward plane normal and endpoint tangents."""
    lat = np.radians([south, south, north, north])
    lng = np.radians([west, east, east, west])
    corners = np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
    centre = corners.sum(axis=0) / np.linalg.norm(corners.sum(axis=0))
    edges = []
    for start, end in zip(corners, np.roll(corners, -1, axis=0), strict=True):
        normal = np.cross(start, end - start)
        if np.linalg.norm(normal) > _EPSILON:
            normal /= np.linalg.norm(normal)
            inward = normal if normal @ centre >= 0 else -normal
            edge_vectors = {
                "inward": inward,
                "from_start": np.cross(normal, start),
                "from_end": np.cross(end, normal),
            }
            edges.append(
                {
                    field: _vector_to_dict(vector)
                    for field, vector in edge_vectors.items()
                }
            )
    return {
        "name": name,
        "centre": _vector_to_dict(centre),
        "radius": np.linalg.norm(corners - centre, axis=1).max(),
        "corners": [_vector_to_dict(corner) for corner in corners],
        "edges": edges,
    }


def _vector_to_dict(vector: np.ndarray) -> dict[str, float]:
    return dict(zip("xyz", vector.tolist(), strict=True))
