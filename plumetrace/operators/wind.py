"""Hourly wind: collapsing repeated grid rows, attaching wind to pixels, back-trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumetrace.functions import geo
from plumetrace.session import stored

WIND_KEYS = ["date", "hour", "era5_lat", "era5_lon"]
JOIN_KEYS = ["date", "hour", "wind_lat_idx", "wind_lon_idx"]
TRACE_HOURS = 24
# Steps of a path between two writes, which keep the plan short and let a lost executor resume there.
STEPS_PER_WRITE = 6


def collapse_wind(wind: DataFrame) -> DataFrame:
    """One row per (date, hour, era5_lat, era5_lon); u and v are means of the non-null values."""
    return (wind.groupBy(*WIND_KEYS)
            .agg(F.avg("u_wind_850").cast("float").alias("u_wind_850"),
                 F.avg("v_wind_850").cast("float").alias("v_wind_850")))


def wind_by_index(wind: DataFrame) -> DataFrame:
    """Collapsed wind keyed by integer grid indices, ready to join pixels.

    Grouping directly on the join keys lets the join reuse the aggregation's partitioning, so
    the wind side is shuffled once.
    """
    keyed = wind.select(
        "date", F.col("hour").cast("int").alias("hour"),
        geo.cell_index("era5_lat", geo.WIND_CELL_DEG).alias("wind_lat_idx"),
        geo.cell_index("era5_lon", geo.WIND_CELL_DEG).alias("wind_lon_idx"),
        "u_wind_850", "v_wind_850")
    return (keyed.groupBy(*JOIN_KEYS)
            .agg(F.avg("u_wind_850").cast("float").alias("u_wind_850"),
                 F.avg("v_wind_850").cast("float").alias("v_wind_850")))


def with_wind_keys(pixels: DataFrame) -> DataFrame:
    return pixels.withColumns({
        "hour": F.hour("time"),
        "wind_lat_idx": geo.cell_index("lat", geo.WIND_CELL_DEG),
        "wind_lon_idx": geo.wind_lon_index("lon"),
    })


def attach_wind(pixels: DataFrame, wind: DataFrame) -> DataFrame:
    """Left join of pixels to the hour's wind of their 0.25 degree cell (no fan-out: wind is keyed)."""
    joined = with_wind_keys(pixels).join(wind_by_index(wind), on=JOIN_KEYS, how="left")
    return joined.drop("hour", "wind_lat_idx", "wind_lon_idx")


def with_back_trajectory(df: DataFrame) -> DataFrame:
    """Add wind_speed and the position the air held 24 h earlier (source_lat, source_lon)."""
    return df.withColumns({
        "wind_speed": geo.wind_speed("u_wind_850", "v_wind_850"),
        "source_lat": geo.back_projected_lat("lat", "v_wind_850"),
        "source_lon": geo.back_projected_lon("lat", "lon", "u_wind_850"),
    })


def winds_by_day(wind: DataFrame) -> DataFrame:
    """One row per day and grid cell (day, row, col): ``us`` and ``vs`` hold the wind of each hour, null where u or v is unknown.

    A join with these rows moves and sorts far fewer of them than one with hourly winds.
    """
    at = F.unix_date("date") * 24 + F.col("hour")
    hourly = wind.groupBy(at.alias("at"), geo.cell_index("era5_lat", geo.WIND_CELL_DEG).alias("row"),
                          F.pmod(geo.cell_index("era5_lon", geo.WIND_CELL_DEG), F.lit(geo.WIND_LON_CELLS)).alias("col")).agg(
        F.avg("u_wind_850").cast("float").alias("u"), F.avg("v_wind_850").cast("float").alias("v"))
    known = hourly.where(geo.is_finite("u") & geo.is_finite("v"))
    by_hour = F.map_from_entries(F.collect_list(F.struct(F.pmod("at", F.lit(24)), F.struct("u", "v"))))
    daily = known.groupBy(F.floor(F.col("at") / 24).cast("int").alias("day"), "row", "col").agg(by_hour.alias("winds"))
    return daily.select("day", "row", "col", *[
        F.transform(F.sequence(F.lit(0), F.lit(23)), lambda hour: F.col("winds")[hour][part]).alias(f"{part}s") for part in ("u", "v")])


def trace_back(points: DataFrame, wind: DataFrame, hours: int = TRACE_HOURS) -> DataFrame:
    """Follow the air of each point (lat, lon, time) back in hourly steps, each with the wind at the place and hour reached.

    Adds source_lat and source_lon (not wrapped), the position ``hours`` earlier, and n_hours, the steps that found a
    wind of their own; the others go on with the last one. Points off the globe or without wind at their own hour
    have n_hours 0 and no position. Paths cross the Greenwich meridian, the antimeridian and midnight.
    """
    daily = stored(winds_by_day(wind), "daily_wind")
    on_globe = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    none = F.lit(None).cast("float")
    paths = points.select(*points.columns, F.when(on_globe, geo.as_double("lat")).alias("source_lat"), F.when(on_globe, geo.as_double("lon")).alias("source_lon"),
                          none.alias("u"), none.alias("v"), F.lit(0).alias("n_hours"), (F.unix_date(F.to_date("time")) * 24 + F.hour("time")).alias("at"))
    still = None
    for step in range(hours):
        # The hour is a column, so that all steps are the same code, which Spark compiles once.
        keyed = paths.withColumns({
            "day": F.floor(F.col("at") / 24).cast("int"),
            "row": geo.cell_index("source_lat", geo.WIND_CELL_DEG),
            "col": F.pmod(geo.wind_lon_index("source_lon"), F.lit(geo.WIND_LON_CELLS))})
        new_u, new_v = (F.get(hours_of, F.pmod("at", F.lit(24))) for hours_of in ("us", "vs"))
        known = keyed.join(daily, ["day", "row", "col"], "left").withColumns({
            "u": F.coalesce(new_u, "u"), "v": F.coalesce(new_v, "v"), "n_hours": F.col("n_hours") + new_u.isNotNull().cast("int")})
        paths = known.select(*points.columns, geo.back_projected_lat("source_lat", "v", 3600).alias("source_lat"),
                             geo.back_projected_lon("source_lat", "source_lon", "u", 3600).alias("source_lon"), "u", "v", "n_hours", (F.col("at") - 1).alias("at"))
        if step == 0:
            # Points that don't move are set aside, so that later joins carry no rows without a key.
            paths = stored(paths, "paths")
            still = paths.where("n_hours = 0").withColumns({"source_lat": F.lit(None).cast("double"), "source_lon": F.lit(None).cast("double")})
            paths = paths.where("n_hours > 0")
        elif step % STEPS_PER_WRITE == 0:
            paths = stored(paths, "paths")
    return stored(paths, "paths").unionByName(still).drop("u", "v", "at")
