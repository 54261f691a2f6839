"""Column expressions for grid cells, great-circle distances and wind back-trajectories."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Physical constants of the labelling method.
EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_M = 6371000.0
RESIDENCE_SECONDS = 86400  # assumed SO2 plume age: the back-trajectory spans 24 h
KM_PER_DEGREE = 111.0  # planar approximation used for the displacement feature
DEG_PER_METER_LAT = 180.0 / (math.pi * EARTH_RADIUS_M)

# Grid resolutions in degrees.
COLOCATION_CELL_DEG = 0.1
WIND_CELL_DEG = 0.25
WIND_LON_CELLS = 1440  # 360 / 0.25


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c) -> Column:
    return _col(c).cast("double")


def _round(x: Column) -> Column:
    """``x`` rounded half away from zero, as F.round does, but without a decimal number for every row."""
    near = F.rint(x)
    return F.when(F.abs(x - near) == 0.5, x + F.signum(x) * 0.5).otherwise(near)


def cell_index(c, size_deg: float) -> Column:
    """round(x / size) half away from zero, in double from the stored value, as int.

    Values whose index does not fit an int (fill values such as 9.96921e36) give null,
    so they never match another cell.
    """
    return _round(as_double(c) / F.lit(size_deg)).try_cast("int")


def wind_lon_index(lon) -> Column:
    """Longitude index on the 0..360 wind grid: round(((lon + 360) mod 360) / 0.25), not wrapped.

    Longitudes in [-0.125, 0) give index 1440, which the grid does not hold.
    """
    shifted = F.pmod(as_double(lon) + F.lit(360.0), F.lit(360.0))
    return _round(shifted / F.lit(WIND_CELL_DEG)).try_cast("int")


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; term clipped to [0, 1]."""
    p1 = F.radians(as_double(lat1))
    p2 = F.radians(as_double(lat2))
    dphi = F.radians(as_double(lat2) - as_double(lat1))
    dlmb = F.radians(as_double(lon2) - as_double(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.least(F.lit(1.0), F.greatest(F.lit(0.0), h))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def wind_speed(u, v) -> Column:
    return F.sqrt(F.pow(as_double(u), 2) + F.pow(as_double(v), 2))


def back_projected_lat(lat, v, seconds: int = RESIDENCE_SECONDS) -> Column:
    """Latitude the air was at ``seconds`` (24 h) earlier, clamped to [-90, 90]; null without wind."""
    moved = as_double(lat) - as_double(v) * F.lit(seconds * DEG_PER_METER_LAT)
    return F.when(_col(v).isNotNull(), F.greatest(F.lit(-90.0), F.least(F.lit(90.0), moved)))


def back_projected_lon(lat, lon, u, seconds: int = RESIDENCE_SECONDS) -> Column:
    """Longitude ``seconds`` (24 h) earlier; not wrapped, so it may leave [-180, 180] near the poles."""
    shift = as_double(u) * F.lit(seconds * DEG_PER_METER_LAT) / F.cos(F.radians(as_double(lat)))
    return as_double(lon) - shift


def planar_displacement_km(lat, lon, src_lat, src_lon) -> Column:
    """Equirectangular distance between a pixel and its back-projected point (111 km/degree)."""
    dy = (as_double(lat) - as_double(src_lat)) * F.lit(KM_PER_DEGREE)
    dx = (as_double(lon) - as_double(src_lon)) * F.lit(KM_PER_DEGREE) * F.cos(F.radians(as_double(lat)))
    return F.sqrt(F.pow(dy, 2) + F.pow(dx, 2))


def planar_offset_km(lat0, lon0, lat, lon) -> tuple[Column, Column]:
    """(north, east): how far (lat, lon) lies from (lat0, lon0), the short way round the globe (111 km/degree)."""
    north = (as_double(lat) - as_double(lat0)) * F.lit(KM_PER_DEGREE)
    turn = F.pmod(as_double(lon) - as_double(lon0) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return north, turn * F.lit(KM_PER_DEGREE) * F.cos(F.radians(as_double(lat0)))


def is_finite(c) -> Column:
    """Non-null, not NaN and not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(as_double(c)) != F.lit(float("inf")))
