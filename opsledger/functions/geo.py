"""Geodesy on the WGS84 ellipsoid and planar point-in-polygon tests.

* `geodesic_distance` is Vincenty's inverse formula, vectorised with numpy inside an
  Arrow-batched pandas UDF. Jobs call it only on candidate pairs that survived a cheap
  JVM-side filter, so Python never sees the bulk of the data.
* `local_distance` is a JVM expression that is accurate to about a millimetre per
  kilometre over city distances; jobs use it to filter candidates with a safety margin.
* `ecef` gives Earth-centred coordinates. A chord is never longer than the geodesic, so a
  grid over these coordinates with cells of side r finds every pair within r.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType
from pyspark import cloudpickle

# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)


def vincenty_inverse(lon1, lat1, lon2, lat2, tol: float = 1e-12, max_iter: int = 200) -> np.ndarray:
    """Geodesic distance in metres between arrays of points given in degrees."""
    lon1, lat1, lon2, lat2 = (np.asarray(v, dtype=float) for v in (lon1, lat1, lon2, lat2))
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    big_l = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    sin_u1, cos_u1, sin_u2, cos_u2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    for _ in range(max_iter):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.hypot(cos_u2 * sin_lam, cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam)
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cos_u1 * cos_u2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha ** 2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * sin_u1 * sin_u2 / cos2_alpha)
        c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        lam_prev = lam
        lam = big_l + (1 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
        if np.all(np.abs(lam - lam_prev) < tol):
            break
    u_sq = cos2_alpha * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    delta_sigma = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
        cos_sigma * (-1 + 2 * cos_2sm ** 2)
        - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
    dist = b * big_a * (sigma - delta_sigma)
    return np.where(sin_sigma == 0, 0.0, dist)


@pandas_udf(DoubleType())
def geodesic_distance(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    """Geodesic distance in metres on the WGS84 ellipsoid (Vincenty's inverse formula)."""
    return pd.Series(vincenty_inverse(lon1, lat1, lon2, lat2))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def local_distance(lon1, lat1, lon2, lat2) -> Column:
    """Short-range ellipsoidal distance in metres, evaluated in the JVM.

    Uses the meridional and prime-vertical radii of curvature at the mean latitude.
    """
    lon1, lat1, lon2, lat2 = map(_c, (lon1, lat1, lon2, lat2))
    phi = F.radians((lat1 + lat2) / 2)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    n = F.lit(WGS84_A) / F.sqrt(w)
    dy = m * F.radians(lat2 - lat1)
    # The shorter way round, also across the 180th meridian.
    dx = n * F.cos(phi) * F.radians(F.pmod(lon2 - lon1 + 540, F.lit(360.0)) - 180)
    return F.sqrt(dx * dx + dy * dy)


def ecef(lon, lat) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a point on the ellipsoid surface."""
    lon, lat = _c(lon), _c(lat)
    phi, lam = F.radians(lat), F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    return (n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam),
            n * F.lit(1 - WGS84_E2) * F.sin(phi))


# Planar point-in-polygon over rings of struct<lon, lat> with the first point repeated last.
# Parity of crossings of a ray cast towards +lon (the even-odd rule). The left operand of AND
# guards the division, and Spark evaluates AND left to right.
_RING_CONTAINS = """aggregate(sequence(1, size({r}) - 1), false, (acc, i) -> acc != (
    (({r}[i - 1].lat > {y}) != ({r}[i].lat > {y}))
    AND {x} < ({r}[i].lon - {r}[i - 1].lon) * ({y} - {r}[i - 1].lat)
              / ({r}[i].lat - {r}[i - 1].lat) + {r}[i - 1].lon))"""

# The point lies on a segment: zero cross product and inside the segment's bounding box.
_RING_TOUCHES = """exists(sequence(1, size({r}) - 1), i ->
    ({r}[i].lon - {r}[i - 1].lon) * ({y} - {r}[i - 1].lat)
      - ({r}[i].lat - {r}[i - 1].lat) * ({x} - {r}[i - 1].lon) = 0
    AND {x} BETWEEN least({r}[i - 1].lon, {r}[i].lon) AND greatest({r}[i - 1].lon, {r}[i].lon)
    AND {y} BETWEEN least({r}[i - 1].lat, {r}[i].lat) AND greatest({r}[i - 1].lat, {r}[i].lat))"""


def strictly_within(geom: str, x: str, y: str) -> Column:
    """True when point (x, y) lies strictly inside polygon `geom` (ring 0 outer, others holes).

    A point on any ring's boundary, or inside or on a hole, is not within.
    Arguments are column names.
    """
    on_edge = f"exists({geom}, ring -> {_RING_TOUCHES.format(r='ring', x=x, y=y)})"
    in_outer = _RING_CONTAINS.format(r=f"{geom}[0]", x=x, y=y)
    in_hole = (f"exists(slice({geom}, 2, greatest(size({geom}) - 1, 1)), "
               f"hole -> {_RING_CONTAINS.format(r='hole', x=x, y=y)})")
    return F.expr(f"NOT ({on_edge}) AND ({in_outer}) AND NOT ({in_hole})")
