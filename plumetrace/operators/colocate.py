"""Co-location of SO2 and NO2 pixels on a 0.1 degree grid, per date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumetrace.functions.geo import COLOCATION_CELL_DEG, cell_index

CELL_KEYS = ["date", "lat_cell", "lon_cell"]

SO2_COLUMNS = [
    "lat", "lon", "time", "date", "orbit", "vcd", "so2_vcd_1km", "so2_vcd_7km", "aerosol_index",
    "cloud_fraction", "solar_zenith_angle", "sensor_zenith_angle", "surface_altitude",
]


def with_cells(df: DataFrame) -> DataFrame:
    """Add lat_cell / lon_cell: 0.1 degree indices, half away from zero, no longitude wrap."""
    return df.withColumns({
        "lat_cell": cell_index("lat", COLOCATION_CELL_DEG),
        "lon_cell": cell_index("lon", COLOCATION_CELL_DEG),
    })


def no2_cell_values(no2_masked: DataFrame) -> DataFrame:
    """The NO2 side of a co-location join: cell key and the NO2 column only."""
    return with_cells(no2_masked).select(*CELL_KEYS, F.col("vcd").alias("no2_vcd"))


def no2_cell_stats(no2_masked: DataFrame) -> DataFrame:
    """Per date and cell: number of NO2 pixels, their mean column and number with a non-zero column.

    Aggregated map-side first, so the shuffle carries one row per cell and task, not per pixel.
    """
    return (no2_cell_values(no2_masked)
            .groupBy(*CELL_KEYS)
            .agg(F.count(F.lit(1)).alias("no2_count"),
                 F.avg(F.col("no2_vcd").cast("double")).alias("no2_vcd_mean"),
                 F.count_if(F.col("no2_vcd") != 0).alias("no2_nonzero")))


def colocate_pairs(so2: DataFrame, no2_masked: DataFrame, how: str = "left") -> DataFrame:
    """Every SO2 row paired with every NO2 pixel of its date and cell (``no2_vcd``).

    ``how="left"`` keeps SO2 rows without a partner (null no2_vcd); ``"inner"`` drops them.
    The join shuffles both sides on the cell key; adaptive skew handling splits hot cells.
    """
    left = with_cells(so2)
    pairs = left.join(no2_cell_values(no2_masked), on=CELL_KEYS, how=how)
    return pairs.drop("lat_cell", "lon_cell")


def colocate_cell_mean(so2: DataFrame, no2_masked: DataFrame) -> DataFrame:
    """Each SO2 row with the mean NO2 column and NO2 pixel count of its date and cell, no fan-out."""
    stats = no2_cell_stats(no2_masked).select(*CELL_KEYS, "no2_vcd_mean", "no2_count")
    out = with_cells(so2).join(stats, on=CELL_KEYS, how="left")
    return out.withColumn("no2_count", F.coalesce("no2_count", F.lit(0).cast("bigint"))).drop("lat_cell", "lon_cell")
