"""Quality mask of pixel rows and the per-product thresholds it applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumetrace.functions.geo import is_finite

# Minimum qa_value per product and the cloud-fraction ceiling shared by both products.
QA_MIN = {"SO2": 0.5, "NO2": 0.75}
CLOUD_MAX = 0.3

PIXEL_COLUMNS = [
    "lat", "lon", "time", "date", "orbit", "product", "vcd", "qa_value", "cloud_fraction",
    "solar_zenith_angle", "sensor_zenith_angle", "so2_vcd_1km", "so2_vcd_7km", "aerosol_index",
    "surface_altitude",
]
PIXEL_SCHEMA = ("lat float, lon float, time timestamp_ntz, date date, orbit int, product string, vcd float, "
                "qa_value float, cloud_fraction float, solar_zenith_angle float, sensor_zenith_angle float, "
                "so2_vcd_1km float, so2_vcd_7km float, aerosol_index float, surface_altitude float")


def qa_threshold(product: str | Column = "product") -> Column:
    """The product's minimum qa_value; null for unknown products (so they never pass)."""
    p = F.col(product) if isinstance(product, str) else product
    expr = None
    for name, value in QA_MIN.items():
        expr = (F.when(p == name, F.lit(value)) if expr is None else expr.when(p == name, F.lit(value)))
    return expr


def passes_quality(product="product", qa="qa_value", cloud="cloud_fraction",
                   vcd="vcd", lat="lat", lon="lon") -> Column:
    """True when the row passes its product's thresholds; null qa or cloud fails."""
    qa_ok = F.col(qa) >= qa_threshold(product)
    cloud_ok = F.col(cloud) < F.lit(CLOUD_MAX)
    return F.coalesce(qa_ok & cloud_ok & is_finite(vcd) & is_finite(lat) & is_finite(lon), F.lit(False))


def quality_mask(pixels: DataFrame) -> DataFrame:
    """Pixels passing their product's quality thresholds, exact repeats counted once.

    The filter runs before the de-duplication, so only passing rows are shuffled; the
    de-duplication hashes all columns, so a hot orbit or cell does not load one task.
    """
    return pixels.select(*PIXEL_COLUMNS).where(passes_quality()).distinct()
