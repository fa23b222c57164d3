"""Geographic distance and city population features."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import asin, coalesce, cos, lit, log1p, radians, sin, sqrt

from tillwatch.functions.numbers import clip, finite, left_closed_bin

EARTH_RADIUS_KM = 6371.0

# Edges of the distance bins, in degrees.
DISTANCE_BIN_EDGES = (0, 1, 10, 50, 200, 1000, 5000, math.inf)


class Position(NamedTuple):
    """Latitude and longitude in degrees."""

    lat: Column
    long: Column


def cardholder_and_merchant_positions() -> tuple[Position, Position]:
    """Return the cardholder's home coordinates and the merchant's coordinates."""
    return (
        Position(finite("lat"), finite("long")),
        Position(finite("merch_lat"), finite("merch_long")),
    )


def degree_distance(start: Position, end: Position) -> Column:
    """Return the Euclidean distance in degrees, treating the coordinates as planar."""
    lat_diff = start.lat - end.lat
    long_diff = start.long - end.long
    return sqrt(lat_diff * lat_diff + long_diff * long_diff)


def great_circle_km(start: Position, end: Position) -> Column:
    """Return the great-circle distance in km using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    cos_lat_product = cos(radians(start.lat)) * cos(radians(end.lat))
    hav_central_angle = haversine(start.lat - end.lat) + cos_lat_product * haversine(
        start.long - end.long
    )
    return asin(sqrt(clip(hav_central_angle, 0, 1))) * (2 * EARTH_RADIUS_KM)


def distance_bin(degrees: Column) -> Column:
    """Return the bin (0 to 6) for a distance in degrees, or -1 if the distance is null."""
    return coalesce(left_closed_bin(degrees, DISTANCE_BIN_EDGES), lit(-1))


def location_columns() -> dict[str, Column]:
    """Return cardholder-to-merchant offsets and distances, and the log-transformed city population."""
    cardholder, merchant = cardholder_and_merchant_positions()
    degrees = degree_distance(cardholder, merchant)
    return {
        "lat_diff": cardholder.lat - merchant.lat,
        "long_diff": cardholder.long - merchant.long,
        "distance_approx": degrees,
        "distance_bin": distance_bin(degrees),
        "distance_km": great_circle_km(cardholder, merchant),
        "city_pop_log": log1p("city_pop"),
    }
