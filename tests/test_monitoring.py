"""Plumes, drifting features and wind blocks against plain loops on small made-up tables."""

import datetime as dt
import itertools
import math
import random

import pytest

from conftest import normalised_rows
from plumetrace.operators.plumes import with_plume
from plumetrace.plans import wind_ingestion
from plumetrace.plans.modeling import ModelParams
from plumetrace.sources import cubes

DAY = dt.date(2026, 3, 2)


def test_plumes_equal_a_flood_fill(spark):
    rng = random.Random(6)
    # Scattered cells on both sides of the antimeridian, a long winding plume, and the same position under two numbers.
    cells = {(DAY, y, (x + 1800) % 3600 - 1800) for y, x in itertools.product(range(12), range(1785, 1815)) if rng.random() < 0.35}
    cells |= {(DAY, 100 + 2 * (i // 40) + (0 if i % 40 else -1), abs(i % 80 - 40)) for i in range(400)} | {(DAY, -5, 1800), (DAY, -5, -1800)}
    cells |= {(DAY + dt.timedelta(1), y, x) for _, y, x in rng.sample(sorted(cells), 200)}
    found = {}
    for r in with_plume(spark.createDataFrame(sorted(cells), "date date, lat_cell int, lon_cell int")).collect():
        found.setdefault((r.date, r.plume), set()).add((r.date, r.lat_cell, r.lon_cell))
    want, left = set(), set(cells)
    while left:
        plume, todo = set(), [left.pop()]
        while todo:
            day, y, x = cell = todo.pop()
            plume.add(cell)
            near = {c for c in left if c[0] == day and abs(c[1] - y) <= 1 and (c[2] - x) % 3600 in (0, 1, 3599)}
            left -= near
            todo += near
        want.add(frozenset(plume))
    assert {frozenset(p) for p in found.values()} == want and max(map(len, want)) > 200


def block(name, hours, lats, lons, rng, short=0):
    size = len(hours) * len(lats) * len(lons)
    u, v = ([rng.choice([None, math.nan, rng.randint(-40, 40) / 4]) for _ in range(size)] for _ in range(2))
    return name, hours, lats, lons, u, v[:size - short]


def test_wind_blocks_equal_nested_loops(spark, tmp_path):
    rng = random.Random(9)
    hours = [dt.datetime(2026, 3, 2, 22) + dt.timedelta(hours=h) for h in range(5)]  # over midnight
    good = [block("a", hours, [1.0, 0.75], [359.75, 0.0, 0.25], rng), block("b", hours[1:3], [0.75], [0.0], rng), block("empty", [], [1.0], [], rng)]
    bad = {"short": block("short", hours, [1.0], [2.0], rng, short=1), "lat": block("lat", hours, [1.0, None], [2.0], rng),
           "lon": block("lon", hours, [1.0], [math.nan], rng), "null": ("null", None, [1.0], [2.0], [1.0], [1.0])}
    again = [("again", *good[0][1:])]
    given = spark.createDataFrame([*good, *bad.values(), *again], cubes.BLOCK_SCHEMA)
    values = {}
    for _, times, lats, lons, u, v in good:
        for i, (t, y, x) in enumerate(itertools.product(times, lats, lons)):
            values.setdefault((t.date(), t.hour, y, x), []).append((u[i], v[i]))

    def mean(numbers):
        known = [n for n in numbers if n is not None and not math.isnan(n)]
        return sum(known) / len(known) if known else None

    want = [(*key, *map(mean, zip(*found))) for key, found in values.items()]
    wind = spark.createDataFrame([(dt.date(2026, 3, 2),)], "date date")
    store = str(tmp_path / "wind")
    second_day = [r for r in want if r[0].day == 3]
    for _ in range(2):  # a second run finds nothing to load
        assert normalised_rows(wind_ingestion.ingest_blocks(spark, given, wind, store).collect()) == normalised_rows(second_day)
    # The first day is free now; the second stays as it was loaded, though one of its blocks has gone.
    more = wind_ingestion.ingest_blocks(spark, given.where("block_path != 'b'"), wind.limit(0), store)
    assert {tuple(r) for r in more.where("day(date) = 3").collect()} == {tuple(r) for r in second_day}
    assert more.where("day(date) = 2").count() == 12
    rejected = {r.block_path: r.reason for r in spark.read.parquet(f"{store}_rejected").collect()}
    assert rejected == {"short": "v_wind_850 has another length than its axes", "lat": "latitude has missing values",
                        "lon": "longitude has missing values", "null": "times has missing values"}
    status = spark.read.parquet(f"{store}_status").collect()
    assert sorted((r.date.day, r.rows, r.complete) for r in status) == [(2, 12, False), (3, 18, False)]


def test_no_blocks_and_no_plumes(spark, tmp_path):
    none = spark.createDataFrame([], cubes.BLOCK_SCHEMA)
    assert wind_ingestion.ingest_blocks(spark, none, spark.createDataFrame([], "date date"), str(tmp_path / "w")).isEmpty()
    assert with_plume(spark.createDataFrame([], "date date, lat_cell int, lon_cell int")).isEmpty()
