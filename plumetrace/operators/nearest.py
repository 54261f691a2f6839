"""Nearest catalogue source for every point, without shuffling the points.

The catalogue is small next to the pixels, so the lookup is a broadcast join on a coarse
grid cell: every source is listed in each cell its search disc touches, the point joins the
candidate list of its own cell, and the nearest candidate is taken with ``array_min`` over
native distance expressions. All work stays in the JVM and in the points' own partitions.

A level (radius R, cell size) is exact for every point whose nearest candidate lies within
R, since every source within R of the point is listed in the point's cell. Points not settled
by a level fall through to the next, wider level; the last fallback holds the whole catalogue
(used for points with no source within the widest radius and for positions outside the valid
range of latitude and longitude, whose formula distance ignores geometry).

Ties are broken by the smallest source name, then latitude, then longitude.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumetrace.functions.geo import EARTH_RADIUS_KM, haversine_km

# Sources compared at once with points that have no source nearby.
BLOCK_SOURCES = 100_000

# Extra degrees added around every search disc so rounding never loses a candidate.
MARGIN_DEG = 0.01

# Points with |lon| above this are not placed on the grid (the degree-to-radian conversion of
# such values no longer respects the 360 degree period); they use the whole-catalogue fallback.
MAX_GRID_LON = 100_000.0


@dataclass(frozen=True)
class Level:
    radius_km: float
    cell_deg: float


# Levels of the unbounded search: near sources first, then wider discs up to a coarse continental level. A point is compared
# with every source listed in its cell, so a level is not much wider than the one before.
UNBOUNDED_LEVELS = (Level(150.0, 1.0), Level(500.0, 2.5), Level(2000.0, 10.0))


def _candidate(c: DataFrame, payload: list[str]) -> Column:
    return F.struct(
        F.col("source_name").alias("name"),
        F.col("latitude").alias("clat"),
        F.col("longitude").alias("clon"),
        *[F.col(p).alias(f"p_{p}") for p in payload],
    )


def _disc_cells(catalogue: DataFrame, level: Level, payload: list[str]) -> DataFrame:
    """(cell_lat, cell_lon, candidates) for every cell some source's disc of the level touches."""
    r = level.radius_km / EARTH_RADIUS_KM
    dlat = math.degrees(r) + MARGIN_DEG
    size = level.cell_deg
    n_lat_hi = int(round(90 / size)) - 1
    n_lon = int(round(360 / size))
    lat = F.col("latitude")
    lon = F.col("longitude")
    lat_lo = F.greatest(F.lit(-n_lat_hi - 1), F.floor((lat - dlat) / size).cast("int"))
    lat_hi = F.least(F.lit(n_lat_hi), F.floor((lat + dlat) / size).cast("int"))
    polar = F.abs(lat) + F.lit(dlat) >= F.lit(90.0)
    ratio = F.lit(math.sin(r)) / F.cos(F.radians(lat))
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), ratio))) + F.lit(MARGIN_DEG)
    all_lon = polar | (dlon * 2 >= F.lit(360.0 - size))
    lon_lo = F.floor((lon - dlon) / size).cast("int")
    lon_hi = F.floor((lon + dlon) / size).cast("int")
    lon_cells = F.when(all_lon, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.transform(F.sequence(lon_lo, lon_hi), lambda x: F.pmod(x, F.lit(n_lon))))
    exploded = (catalogue
                .select(_candidate(catalogue, payload).alias("cand"),
                        F.explode(F.sequence(lat_lo, lat_hi)).alias("cell_lat"), lon_cells.alias("lons"))
                .select("cand", "cell_lat", F.explode("lons").alias("cell_lon")))
    return exploded.groupBy("cell_lat", "cell_lon").agg(F.collect_list("cand").alias("candidates"))


def _valid(lat: Column, lon: Column) -> Column:
    return (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
            & (F.abs(lat) <= 90.0) & (F.abs(lon) <= MAX_GRID_LON))


def _point_cell(lat: Column, lon: Column, size: float) -> tuple[Column, Column]:
    n_lat_hi = int(round(90 / size)) - 1
    n_lon = int(round(360 / size))
    cell_lat = F.least(F.lit(n_lat_hi), F.floor(lat / size).cast("int"))
    cell_lon = F.pmod(F.floor(lon / size).cast("int"), F.lit(n_lon))
    return cell_lat, cell_lon


def _best(candidates: Column, lat: Column, lon: Column) -> Column:
    """Nearest of a candidate list; struct order (d, name, clat, clon, ...) gives the tie-break."""
    scored = F.transform(candidates, lambda c: F.struct(
        haversine_km(lat, lon, c["clat"], c["clon"]).alias("d"), c["name"].alias("name"),
        c["clat"].alias("clat"), c["clon"].alias("clon"), c.alias("c")))
    return F.array_min(scored)


def _in_blocks(catalogue: DataFrame, payload: list[str], column: str) -> Iterator[DataFrame]:
    """The whole catalogue as one-row tables of about ``BLOCK_SOURCES`` candidates each."""
    blocks = max(1, -(-catalogue.count() // BLOCK_SOURCES))
    block = F.pmod(F.xxhash64("source_name", "latitude", "longitude"), F.lit(blocks))
    for i in range(blocks):
        yield catalogue.where(block == i).agg(F.collect_list(_candidate(catalogue, payload)).alias(column))


def nearest_source(points: DataFrame, catalogue: DataFrame, lat: str, lon: str, prefix: str,
                   payload: list[str] | None = None, radius_km: float | None = None) -> DataFrame:
    """Add the nearest catalogue row to each point.

    Adds ``{prefix}_name``, ``{prefix}_dist_km`` (double) and ``{prefix}_{p}`` for each payload
    column. With ``radius_km`` only sources within that great-circle distance count and points
    without one get nulls; without it every point with a position gets its nearest source.
    Points with a null position get nulls. ``catalogue`` needs source_name, latitude, longitude.
    """
    payload = list(payload or [])
    levels = (Level(radius_km, 1.0 if radius_km <= 300 else 10.0),) if radius_km is not None else UNBOUNDED_LEVELS
    catalogue = catalogue.select("source_name", F.col("latitude").cast("double").alias("latitude"),
                                 F.col("longitude").cast("double").alias("longitude"), *payload)
    plat = F.col(lat).cast("double")
    plon = F.col(lon).cast("double")
    valid = _valid(plat, plon)
    best_col = f"__{prefix}_best"
    out = points.withColumn(best_col, F.lit(None).cast(_best_type(catalogue, payload)))
    for i, level in enumerate(levels):
        cells = _disc_cells(catalogue, level, payload)
        cells = cells.withColumnsRenamed(
            {"cell_lat": f"__k{i}_lat", "cell_lon": f"__k{i}_lon", "candidates": f"__cand{i}"})
        cell_lat, cell_lon = _point_cell(plat, plon, level.cell_deg)
        open_row = valid & F.col(best_col).isNull()
        out = out.withColumns({f"__p{i}_lat": F.when(open_row, cell_lat),
                               f"__p{i}_lon": F.when(open_row, cell_lon)})
        out = out.join(cells, (F.col(f"__p{i}_lat") == F.col(f"__k{i}_lat"))
                       & (F.col(f"__p{i}_lon") == F.col(f"__k{i}_lon")), "left")
        # A column of its own, so that the candidates are compared once.
        out = out.withColumn("__found", _best(F.col(f"__cand{i}"), plat, plon))
        found = F.col("__found")
        settled = F.when(F.col(best_col).isNull() & (found["d"] <= F.lit(level.radius_km)), found)
        out = out.withColumn(best_col, F.coalesce(F.col(best_col), settled)).drop(
            f"__p{i}_lat", f"__p{i}_lon", f"__k{i}_lat", f"__k{i}_lon", f"__cand{i}", "__found")
    # Whole-catalogue fallback: unsettled points when unbounded, invalid positions always.
    need = F.col(best_col).isNull() & plat.isNotNull() & plon.isNotNull()
    if radius_km is not None:
        need = need & ~valid
    out = out.withColumns({"__pall": F.when(need, F.lit(0)), "__far": F.lit(None).cast(_best_type(catalogue, payload))})
    for block in _in_blocks(catalogue, payload, "__all"):
        out = out.join(F.broadcast(block.withColumn("__kall", F.lit(0))), F.col("__pall") == F.col("__kall"), "left")
        out = out.withColumn("__far", F.least("__far", _best(F.col("__all"), plat, plon))).drop("__kall", "__all")
    far = F.col("__far")
    if radius_km is not None:
        far = F.when(far["d"] <= F.lit(radius_km), far)
    out = out.withColumn(best_col, F.coalesce(F.col(best_col), far)).drop("__pall", "__far")
    b = F.col(best_col)
    return out.withColumns({
        f"{prefix}_name": b["name"],
        f"{prefix}_dist_km": b["d"],
        **{f"{prefix}_{p}": b["c"][f"p_{p}"] for p in payload},
    }).drop(best_col)


def _best_type(catalogue: DataFrame, payload: list[str]) -> str:
    fields = ", ".join(f"p_{p}: {catalogue.schema[p].dataType.simpleString()}" for p in payload)
    cand = f"struct<name: string, clat: double, clon: double{', ' + fields if fields else ''}>"
    return f"struct<d: double, name: string, clat: double, clon: double, c: {cand}>"


def sources_within(points: DataFrame, catalogue: DataFrame, lat: str, lon: str, radius_km: float, prefix: str,
                   flag: str | None = None) -> DataFrame:
    """Add ``{prefix}_count``: catalogue rows within ``radius_km`` great-circle distance of each point.

    With ``flag`` (a 0 / 1 catalogue column) also adds ``{prefix}_flagged``, the number of those
    rows with flag 1. Both are null for a point with a null position. Uses the same disc-cell
    candidate lists as ``nearest_source``, so the count is exact while each point compares only
    the candidates of its own cell; positions off the grid count against the whole catalogue.
    """
    payload = [flag] if flag else []
    catalogue = catalogue.select("source_name", F.col("latitude").cast("double").alias("latitude"),
                                 F.col("longitude").cast("double").alias("longitude"), *payload)
    level = Level(radius_km, 1.0 if radius_km <= 300 else 10.0)
    plat, plon = F.col(lat).cast("double"), F.col(lon).cast("double")
    valid = _valid(plat, plon)
    cells = _disc_cells(catalogue, level, payload)
    cells = cells.withColumnsRenamed({"cell_lat": "__w_klat", "cell_lon": "__w_klon", "candidates": "__w_cand"})
    cell_lat, cell_lon = _point_cell(plat, plon, level.cell_deg)
    out = points.withColumns({"__w_plat": F.when(valid, cell_lat), "__w_plon": F.when(valid, cell_lon),
                              "__w_pall": F.when(~valid & plat.isNotNull() & plon.isNotNull(), F.lit(0))})
    out = out.join(cells, (F.col("__w_plat") == F.col("__w_klat")) & (F.col("__w_plon") == F.col("__w_klon")), "left")

    def tally(candidates: Column) -> dict[str, Column]:
        inside = F.filter(candidates, lambda c: haversine_km(plat, plon, c["clat"], c["clon"]) <= F.lit(radius_km))
        found = {f"{prefix}_count": F.coalesce(F.size(inside), F.lit(0))}
        if flag:
            found[f"{prefix}_flagged"] = F.coalesce(F.size(F.filter(inside, lambda c: c[f"p_{flag}"] == 1)), F.lit(0))
        return found

    # A valid point with no listed cell has no source in range; others count the whole catalogue.
    empty = F.array().cast(_candidates_type(catalogue, payload))
    out = out.withColumns(tally(F.coalesce("__w_cand", empty)))
    for block in _in_blocks(catalogue, payload, "__w_all"):
        out = out.join(F.broadcast(block.withColumn("__w_kall", F.lit(0))), F.col("__w_pall") == F.col("__w_kall"), "left")
        out = out.withColumns({k: F.col(k) + v for k, v in tally(F.coalesce("__w_all", empty)).items()}).drop("__w_kall", "__w_all")
    positioned = plat.isNotNull() & plon.isNotNull()
    out = out.withColumns({k: F.when(positioned, F.col(k)).cast("int") for k in tally(empty)})
    return out.drop("__w_plat", "__w_plon", "__w_pall", "__w_klat", "__w_klon", "__w_cand")


def sources_in_range(points: DataFrame, catalogue: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
    """Each point once for every catalogue row within ``radius_km``, with its source_name, latitude and longitude.

    ``points`` must lie on the globe. They join the candidate list of their own cell, so no pair out of reach is built.
    """
    level = Level(radius_km, 1.0 if radius_km <= 300 else 10.0)
    cell_lat, cell_lon = _point_cell(F.col(lat).cast("double"), F.col(lon).cast("double"), level.cell_deg)
    listed = points.withColumns({"cell_lat": cell_lat, "cell_lon": cell_lon}).join(_disc_cells(catalogue, level, []), ["cell_lat", "cell_lon"])
    pairs = listed.select(*points.columns, F.explode("candidates").alias("c")).select(
        *points.columns, F.col("c.name").alias("source_name"), F.col("c.clat").alias("latitude"), F.col("c.clon").alias("longitude"))
    return pairs.where(haversine_km(lat, lon, "latitude", "longitude") <= F.lit(radius_km))


def _candidates_type(catalogue: DataFrame, payload: list[str]) -> str:
    fields = ", ".join(f"p_{p}: {catalogue.schema[p].dataType.simpleString()}" for p in payload)
    return f"array<struct<name: string, clat: double, clon: double{', ' + fields if fields else ''}>>"
