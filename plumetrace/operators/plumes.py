"""Plumes: connected groups of strong cells on a daily map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumetrace.session import stored

LON_CELLS = 3600  # 0.1 degree cells around the globe


def _neighbours(cells: DataFrame) -> DataFrame:
    """(date, cell, other) for all cells of a date that touch, also at a corner or across the antimeridian."""
    around = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    ring = F.pmod("lon_cell", F.lit(LON_CELLS))
    steps = cells.select("date", "cell", "lat_cell", ring.alias("ring"), F.explode(around).alias("step"))
    steps = steps.select("date", "cell", (F.col("lat_cell") + F.col("step.y")).alias("lat_cell"),
                         F.pmod(F.col("ring") + F.col("step.x"), F.lit(LON_CELLS)).alias("ring"))
    others = cells.select("date", "lat_cell", ring.alias("ring"), F.col("cell").alias("other"))
    return steps.join(others, ["date", "lat_cell", "ring"]).where("cell != other").select("date", "cell", "other")


def with_plume(cells: DataFrame) -> DataFrame:
    """Adds ``plume``, equal for cells (date, lat_cell, lon_cell) of one date that a chain of touching cells connects.

    Every cell takes the smallest plume number around it, then the number that the cell of that number has
    by now, until nothing changes. The second step doubles the distance that numbers travel in each round,
    so even a long plume needs few rounds. Each round is stored.
    """
    number = F.shiftleft(F.col("lat_cell").cast("long"), 32) + F.col("lon_cell")
    cells = stored(cells.withColumn("cell", number), "cells")
    links = stored(_neighbours(cells), "touching_cells")
    plumes = cells.select("date", "cell", F.col("cell").alias("plume"))
    while True:
        around = links.join(plumes.withColumnRenamed("cell", "other"), ["date", "other"]).groupBy("date", "cell").agg(F.min("plume").alias("near"))
        nearer = plumes.join(around, ["date", "cell"], "left").select("date", "cell", F.col("plume").alias("old"), F.least("plume", "near").alias("via"))
        known = nearer.select("date", F.col("cell").alias("via"), F.col("via").alias("plume"))
        moved = nearer.join(known, ["date", "via"]).select("date", "cell", "plume", (F.col("plume") != F.col("old")).alias("changed"))
        moved = stored(moved, "plumes")
        plumes = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return cells.join(plumes, ["date", "cell"]).drop("cell")
