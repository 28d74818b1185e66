"""Map projections as column expressions, from Snyder, *Map Projections: A Working Manual* (1987).

Each projection takes the name of a ``struct<x, y>`` column and returns the same struct type. For
geographic coordinates, ``x`` is longitude and ``y`` is latitude, in degrees. No datum shift is
applied.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

# The GRS80 ellipsoid. Web Mercator uses a sphere of the same equatorial radius, in metres.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257222101
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))

# Series from conformal to geodetic latitude (Karney, "On auxiliary latitudes", 2023). Row k holds
# the coefficients of n, n^2, ... n^5 for the sin(2k * latitude) term; n is the third flattening.
_LATITUDE_SERIES = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic projection on GRS80 with two distinct standard parallels.

    Angles are in degrees. Coordinates and the false origin are in units of ``metres_per_unit``.
    """

    first_parallel: float
    second_parallel: float
    origin_latitude: float
    origin_longitude: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    metres_per_unit: float = 1.0

    @classmethod
    def parse(cls, text: str) -> LambertConic:
        """Parse a projection from comma-separated parameters in field order."""
        return cls(*map(float, text.split(",")))

    def from_degrees(self, point: str) -> Column:
        """Convert longitude and latitude to projected coordinates."""
        latitude = f"radians({point}.y)"
        e = _double_literal(ECCENTRICITY)
        ellipsoid_correction = f"exp({e} * atanh({e} * sin({latitude})))"
        colatitude_term = f"tan(pi() / 4 - {latitude} / 2) * {ellipsoid_correction}"
        radius = f"{_double_literal(self._scale)} * pow({colatitude_term}, {_double_literal(self._cone)})"
        delta_lon = f"({point}.x - {_double_literal(self.origin_longitude)})"
        angle = f"{_double_literal(self._cone)} * radians({delta_lon} - 360 * rint({delta_lon} / 360))"
        return _point(
            f"{_double_literal(self.false_easting)} + {radius} * sin({angle})",
            f"{_double_literal(self._apex_y)} - {radius} * cos({angle})",
        )

    def to_degrees(self, point: str) -> Column:
        """Convert projected coordinates to longitude and latitude."""
        dx = f"({point}.x - {_double_literal(self.false_easting)}) / {_double_literal(self._scale)}"
        dy = f"({_double_literal(self._apex_y)} - {point}.y) / {_double_literal(self._scale)}"
        colatitude_term = f"pow(hypot({dx}, {dy}), {_double_literal(1 / self._cone)})"
        conformal_lat = f"(pi() / 2 - 2 * atan({colatitude_term}))"
        corrections = " + ".join(
            f"{_double_literal(coefficient)} * sin({2 * order} * {conformal_lat})"
            for order, coefficient in enumerate(_latitude_coefficients(), start=1)
        )
        delta_lon = f"degrees(atan2({dx}, {dy})) / {_double_literal(self._cone)}"
        return _point(
            f"{_double_literal(self.origin_longitude)} + {delta_lon}",
            f"degrees({conformal_lat} + {corrections})",
        )

    @cached_property
    def _cone(self) -> float:
        """The cone constant: the ratio of projected angle to longitude difference."""
        lat1 = self.first_parallel
        lat2 = self.second_parallel
        return math.log(_parallel_radius(lat1) / _parallel_radius(lat2)) / math.log(
            _colatitude_term(lat1) / _colatitude_term(lat2)
        )

    @cached_property
    def _scale(self) -> float:
        """The distance from the cone's apex to the equator; negative for a southern cone."""
        radius = (
            EQUATORIAL_RADIUS
            / self.metres_per_unit
            * _parallel_radius(self.first_parallel)
        )
        return radius / (
            self._cone * _colatitude_term(self.first_parallel) ** self._cone
        )

    @cached_property
    def _apex_y(self) -> float:
        origin_radius = (
            self._scale * _colatitude_term(self.origin_latitude) ** self._cone
        )
        return self.false_northing + origin_radius


CITY_PLANE = LambertConic(38.0, 39.0, 37.5, -45.0, false_easting=300_000.0)
"""The projected coordinate system of the zone geometries."""


def is_valid_lon_lat(point: str) -> Column:
    """Return whether longitude and latitude are in range. The poles cannot be projected."""
    return F.expr(f"abs({point}.x) <= 180 AND abs({point}.y) < 90")


def to_web_mercator(point: str) -> Column:
    """Project longitude and latitude to Web Mercator coordinates, in metres."""
    radius = _double_literal(EQUATORIAL_RADIUS)
    # Spark's asinh loses precision for negative arguments, so apply the sign separately.
    northing = f"{radius} * signum({point}.y) * asinh(tan(radians(abs({point}.y))))"
    return _point(f"{radius} * radians({point}.x)", northing)


def _point(x: str, y: str) -> Column:
    return F.expr(f"named_struct('x', {x}, 'y', {y})")


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _parallel_radius(latitude_deg: float) -> float:
    latitude = math.radians(latitude_deg)
    return math.cos(latitude) / math.sqrt(1 - (ECCENTRICITY * math.sin(latitude)) ** 2)


def _colatitude_term(latitude_deg: float) -> float:
    latitude = math.radians(latitude_deg)
    ellipsoid_correction = math.exp(
        ECCENTRICITY * math.atanh(ECCENTRICITY * math.sin(latitude))
    )
    return math.tan(math.pi / 4 - latitude / 2) * ellipsoid_correction


def _latitude_coefficients() -> list[float]:
    n = FLATTENING / (2 - FLATTENING)
    return [
        sum(coefficient * n**power for power, coefficient in enumerate(row, start=1))
        for row in _LATITUDE_SERIES
    ]
