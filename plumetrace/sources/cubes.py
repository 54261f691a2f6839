"""Decoded wind blocks melted into the long hourly wind table.

A block holds 850 hPa wind of some hours and one area: three axes, and u / v as time x latitude x longitude
arrays, flattened row-major. The melt is a narrow transform with no shuffle. It cuts the arrays at each axis
before it explodes that axis, so an output row carries only its own slice, never the whole block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ["times", "latitude", "longitude"]
VALUES = ["u_wind_850", "v_wind_850"]
BLOCK_SCHEMA = ("block_path string, times array<timestamp_ntz>, latitude array<float>, longitude array<float>, "
                "u_wind_850 array<float>, v_wind_850 array<float>")


def rejection() -> Column:
    """Why a block can't be read, null for good ones: a missing or incomplete axis, or arrays that don't fit the axes."""
    broken = F.when(F.coalesce(F.exists("times", lambda x: x.isNull()), F.lit(True)), "times")
    for axis in AXES[1:]:
        broken = broken.when(F.coalesce(F.exists(axis, lambda x: x.isNull() | F.isnan(x)), F.lit(True)), axis)
    size = F.size("times").cast("long") * F.size("latitude") * F.size("longitude")
    wrong = F.lit(None).cast("string")
    for value in reversed(VALUES):
        wrong = F.when(F.coalesce(F.size(value) != size, F.lit(True)), f"{value} has another length than its axes").otherwise(wrong)
    return F.when(broken.isNotNull(), F.concat(broken, F.lit(" has missing values"))).otherwise(wrong)


def _explode_axis(df: DataFrame, axis: str, step: Column, keep: list[str]) -> DataFrame:
    """One row for each position of ``axis``, with its coordinate and its ``step`` values of each array."""
    cut = F.transform(axis, lambda x, i: F.struct(x.alias(axis), *[F.slice(v, i * step + 1, step).alias(v) for v in VALUES]))
    return df.select(*keep, F.inline(cut))


def grid_to_rows(blocks: DataFrame) -> DataFrame:
    """One wind row (date, hour, era5_lat, era5_lon, u_wind_850, v_wind_850) for each element of good blocks.

    ``blocks`` follows BLOCK_SCHEMA and has passed ``rejection``. Values and coordinates are kept as stored.
    """
    by_hour = _explode_axis(blocks, "times", F.size("latitude") * F.size("longitude"), ["latitude", "longitude"])
    by_row = _explode_axis(by_hour, "latitude", F.size("longitude"), ["times", "longitude"])
    cells = by_row.select("times", F.col("latitude").alias("era5_lat"), F.inline(F.arrays_zip("longitude", *VALUES)))
    return cells.select(F.to_date("times").alias("date"), F.hour("times").cast("tinyint").alias("hour"), "era5_lat",
                        F.col("longitude").alias("era5_lon"), *VALUES)
