"""Where the air of SO2 pixels came from, hour by hour, and where the SO2 of a source goes: paths through changing
wind, and composites of every source's surroundings turned into the wind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.functions import geo
from plumetrace.operators.catalogue import clean_catalogue
from plumetrace.operators.nearest import nearest_source, sources_in_range
from plumetrace.operators.wind import trace_back
from plumetrace.plans import labelling as L

COMPOSITE_RADIUS_KM = 150.0
BIN_KM = 10


def hourly_origins(so2_masked: DataFrame, wind: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each pixel's position 24 hours earlier, by the wind of every hour on its way, and the source nearest to it.

    Pixels off the globe or without wind at their own hour have n_hours 0 and no origin.
    """
    traced = trace_back(so2_masked.select("lat", "lon", "time"), wind)
    found = nearest_source(traced, catalogue, "source_lat", "source_lon", "source")
    return found.select("lat", "lon", "time", "n_hours", "source_lat", "source_lon", "source_name", "source_dist_km")


def trace_hourly_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each masked SO2 pixel followed back through 24 hours of changing wind, with the source nearest to its origin."""
    inputs = L.Inputs.load(spark, data_dir)
    so2, _ = L.masked_by_product(inputs.pixels)
    return hourly_origins(so2, inputs.wind, clean_catalogue(inputs.sources))


def plume_composites(pixels: DataFrame, catalogue: DataFrame, radius_km: float = COMPOSITE_RADIUS_KM, bin_km: int = BIN_KM) -> DataFrame:
    """Mean SO2 column around each source in bins along and across the wind of each pixel.

    ``pixels`` are SO2 pixels with their wind. A pixel counts for every source in range; calm pixels and those
    without wind have no direction and are left out. Downwind is positive.
    """
    on_globe = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    moving = pixels.where(on_globe & geo.is_finite("wind_speed") & (F.col("wind_speed") > 0))
    moving = moving.select("lat", "lon", "vcd", "u_wind_850", "v_wind_850", "wind_speed")
    near = sources_in_range(moving, catalogue.select("source_name", "latitude", "longitude").distinct(), "lat", "lon", radius_km)
    u, v = geo.as_double("u_wind_850"), geo.as_double("v_wind_850")
    north, east = geo.planar_offset_km("latitude", "longitude", "lat", "lon")
    bins = {"downwind_km": (east * u + north * v) / F.col("wind_speed"), "crosswind_km": (north * u - east * v) / F.col("wind_speed")}
    placed = near.select("source_name", "latitude", "longitude", geo.as_double("vcd").alias("vcd"),
                         *[(F.floor(km / bin_km) * bin_km).cast("int").alias(name) for name, km in bins.items()])
    return placed.groupBy("source_name", "latitude", "longitude", *bins).agg(F.count(F.lit(1)).alias("n_pixels"), F.avg("vcd").alias("mean_vcd"))


def source_plume_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SO2 around every catalogue source, averaged over all observations turned into the wind."""
    inputs = L.Inputs.load(spark, data_dir)
    so2, _ = L.masked_by_product(inputs.pixels)
    return plume_composites(L.so2_trajectories(so2, inputs.wind), clean_catalogue(inputs.sources))


# ------------------------------------------------- reference SQL (DuckDB, over the raw tables)

TRACE_HOURLY_TRAJECTORIES_SQL = f"""
WITH RECURSIVE {L._TRAJECTORY_SQL},
hourly AS (SELECT date + to_hours(hour) AS at, li, lo % 1440 AS lo, CAST(u AS DOUBLE) AS u, CAST(v AS DOUBLE) AS v FROM w
           WHERE u IS NOT NULL AND v IS NOT NULL AND NOT isnan(u) AND NOT isnan(v)),
start AS (SELECT row_number() OVER () AS id, lat, lon, time FROM traj),
path AS (
  SELECT id, 0 AS step, date_trunc('hour', time) AS at, CAST(lat AS DOUBLE) AS y, CAST(lon AS DOUBLE) AS x,
         CAST(NULL AS DOUBLE) AS last_u, CAST(NULL AS DOUBLE) AS last_v, 0 AS n_hours
  FROM start WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
  UNION ALL
  SELECT id, step + 1, p.at - INTERVAL 1 HOUR,
         greatest(-90.0, least(90.0, y - coalesce(h.v, last_v) * 3600 * (180 / (pi() * 6371000)))),
         x - coalesce(h.u, last_u) * 3600 * (180 / (pi() * 6371000)) / cos(radians(y)),
         coalesce(h.u, last_u), coalesce(h.v, last_v), n_hours + if(h.u IS NULL, 0, 1)
  FROM path p LEFT JOIN hourly h ON h.at = p.at AND h.li = CAST(round(y / 0.25) AS INTEGER)
       AND h.lo = CAST(round((((x + 360) % 360 + 360) % 360) / 0.25) AS INTEGER) % 1440
  WHERE step < 24 AND (step = 0 OR last_u IS NOT NULL)),
ends AS (SELECT * FROM path WHERE step = 24),
cat AS ({L.CATALOGUE_CLEAN_SQL}),
near AS (SELECT id, min((d, source_name)) AS best FROM (
           SELECT id, source_name, {L._haversine_sql('y', 'x', 'latitude', 'longitude')} AS d FROM ends, cat) GROUP BY id)
SELECT lat, lon, time, coalesce(n_hours, 0) AS n_hours, y AS source_lat, x AS source_lon, best[2] AS source_name, best[1] AS source_dist_km
FROM start LEFT JOIN ends USING (id) LEFT JOIN near USING (id)
"""

SOURCE_PLUME_COMPOSITES_SQL = f"""
WITH {L._TRAJECTORY_SQL},
cat AS (SELECT DISTINCT source_name, latitude, longitude FROM ({L.CATALOGUE_CLEAN_SQL})),
near AS (
  SELECT c.*, vcd, CAST(u_wind_850 AS DOUBLE) AS u, CAST(v_wind_850 AS DOUBLE) AS v, wind_speed, (CAST(lat AS DOUBLE) - latitude) * 111 AS north,
         ((CAST(lon AS DOUBLE) - longitude + 540) % 360 - 180) * 111 * cos(radians(latitude)) AS east
  FROM traj t, cat c
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND isfinite(wind_speed) AND wind_speed > 0
    AND {L._haversine_sql('CAST(lat AS DOUBLE)', 'CAST(lon AS DOUBLE)', 'latitude', 'longitude')} <= 150)
SELECT source_name, latitude, longitude, CAST(floor((east * u + north * v) / wind_speed / 10) * 10 AS INTEGER) AS downwind_km,
       CAST(floor((north * u - east * v) / wind_speed / 10) * 10 AS INTEGER) AS crosswind_km, count(*) AS n_pixels, avg(CAST(vcd AS DOUBLE)) AS mean_vcd
FROM near GROUP BY ALL
"""
