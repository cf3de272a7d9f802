"""Coordinates and great-circle distances on a spherical Earth."""

from __future__ import annotations

import math

# The Earth's mean radius.
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the haversine distance in km between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    half_angle = f"atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine}))))"
    return f"({2 * EARTH_RADIUS_KM}D * {half_angle})"


def unit_vector(latitude: str, longitude: str) -> dict[str, str]:
    """Convert to Cartesian ``x``, ``y``, ``z``, avoiding edge cases at the poles and date line."""
    return {
        "x": f"cos(radians({latitude})) * cos(radians({longitude}))",
        "y": f"cos(radians({latitude})) * sin(radians({longitude}))",
        "z": f"sin(radians({latitude}))",
    }


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def z_order(latitude: str, longitude: str) -> str:
    """Build a Z-order (Morton) sort key that approximately preserves spatial locality."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 puts a zero between bits, so both coordinates interleave.
        return f"bigint(conv(bin(bigint(pmod({degrees} + 180, 360) * 1e6)), 4, 10))"

    return f"(2 * {spread_bits(latitude)} + {spread_bits(longitude)})"
