"""Geospatial SQL expressions over the columns ``location_1`` (latitude) and ``location_2`` (longitude)."""

EARTH_RADIUS_KM = 6371

HAS_COORDINATES = "location_1 IS NOT NULL AND location_2 IS NOT NULL"
# Terminals send (0, 0) when their position is unknown.
HAS_POSITION = f"{HAS_COORDINATES} AND (location_1 != 0 OR location_2 != 0)"
COORDINATES_IN_RANGE = (
    "location_1 BETWEEN -90 AND 90 AND location_2 BETWEEN -180 AND 180"
)


def chebyshev_degrees(latitude: str, longitude: str) -> str:
    """Return the row's Chebyshev distance from a point in degrees, without wrapping at the antimeridian."""
    return f"greatest(abs(location_1 - {latitude}), abs(location_2 - {longitude}))"


def haversine_km(latitude: str, longitude: str) -> str:
    """Return the row's great-circle distance from a point in km, using the haversine formula."""
    haversine = (
        f"pow(sin(radians(location_1 - {latitude}) / 2), 2)"
        f" + cos(radians(location_1)) * cos(radians({latitude})) * pow(sin(radians(location_2 - {longitude}) / 2), 2)"
    )
    return f"({2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D))))"
