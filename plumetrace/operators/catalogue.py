"""Cleaning of the emission-source catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Canonical source types of the catalogue; other spellings are matched ignoring case and blanks.
SOURCE_TYPES = ["Volcano", "Power Plant", "Smelter", "Oil and Gas"]
VOLCANO = "Volcano"

CATALOGUE_COLUMNS = ["source_name", "source_type", "country", "latitude", "longitude",
                     "elevation_m", "amf", "is_volcano"]


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def canonical_type(c):
    key = F.lower(_strip(c))
    expr = None
    for t in SOURCE_TYPES:
        expr = F.when(key == t.lower(), F.lit(t)) if expr is None else expr.when(key == t.lower(), F.lit(t))
    return expr


def clean_catalogue(sources: DataFrame) -> DataFrame:
    """Trimmed names, canonical types, is_volcano flag; rows equal after cleaning kept once."""
    cleaned = sources.select(
        _strip(F.col("source_name")).alias("source_name"),
        canonical_type(F.col("source_type")).alias("source_type"),
        "country",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("elevation_m").cast("int").alias("elevation_m"),
        F.col("amf").cast("float").alias("amf"),
    )
    cleaned = cleaned.withColumn(
        "is_volcano", F.when(F.col("source_type") == VOLCANO, 1).otherwise(0).cast("int"))
    return cleaned.distinct()


def catalogue_conflicts(catalogue: DataFrame) -> DataFrame:
    """Names with more than one (position, type); their largest separation in km.

    The pairwise separation is computed per name over its own few positions.
    """
    from plumetrace.functions.geo import haversine_km

    per_name = catalogue.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("latitude", "longitude").alias("n_positions"),
        F.count_distinct(F.coalesce("source_type", F.lit("\u0000null"))).alias("n_types"),
        F.count_distinct(F.struct("latitude", "longitude", "source_type")).alias("n_variants"),
        F.array_distinct(F.collect_list(F.struct("latitude", "longitude"))).alias("positions"),
    ).where(F.col("n_variants") > 1)
    sep = F.aggregate(
        "positions", F.lit(0.0),
        lambda acc, a: F.greatest(acc, F.aggregate(
            "positions", F.lit(0.0),
            lambda acc2, b: F.greatest(acc2, haversine_km(a["latitude"], a["longitude"],
                                                          b["latitude"], b["longitude"])))))
    return per_name.select("source_name", "n_rows", "n_positions", "n_types",
                           sep.alias("max_sep_km"))
