"""Paths through the wind and rolling clipping bounds against what small made-up tables lead to expect."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from plumetrace.functions import geo
from plumetrace.operators.nearest import UNBOUNDED_LEVELS, nearest_source
from plumetrace.operators.wind import trace_back, winds_by_day
from plumetrace.plans import clip_bounds
from plumetrace.session import stored

DAY = dt.date(2026, 3, 2)
WIND = "date date, hour int, era5_lat float, era5_lon float, u_wind_850 float, v_wind_850 float"


def test_unchanging_wind_gives_the_one_step_latitude(spark):
    # The path starts west of Greenwich, where the wind table's longitudes end, and runs over midnight.
    wind = [(DAY - dt.timedelta(d), h, y / 4, x / 4 % 360, -20.0, 5.0) for d in (0, 1) for h in range(24) for y in range(-20, 5) for x in range(-8, 80)]
    points = [(0.1, -0.1, dt.datetime(2026, 3, 2, 5, 30)), (95.0, 0.0, dt.datetime(2026, 3, 2, 5)), (0.0, 100.0, dt.datetime(2026, 3, 2, 5)),
              (0.1, -0.1, dt.datetime(2026, 3, 1, 2))]
    df = spark.createDataFrame(points, "lat float, lon float, time timestamp_ntz")
    found = {(round(r.lat, 1), round(r.lon, 1), r.time.day): r for r in trace_back(df, spark.createDataFrame(wind, WIND)).collect()}
    whole = found[0.1, -0.1, 2]
    assert whole.n_hours == 24 and whole.source_lat == pytest.approx(0.1 - 5 * 86400 * 180 / (math.pi * 6371000), abs=1e-6)
    assert whole.source_lon == pytest.approx(-0.1 + 20 * 86400 * 180 / (math.pi * 6371000), rel=0.01)
    # Winds end three hours before; the path goes on with the last one.
    assert found[0.1, -0.1, 1].n_hours == 3 and found[0.1, -0.1, 1].source_lat == pytest.approx(whole.source_lat)
    for still in (found[95.0, 0.0, 2], found[0.0, 100.0, 2]):
        assert (still.n_hours, still.source_lat, still.source_lon) == (0, None, None)


def test_cells_are_rounded_half_away_from_zero(spark):
    values = [0.125, -0.125, 0.375, -0.375, 0.12499999999999999, 89.9, -0.0, 9.96921e36, math.inf, math.nan, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select(geo.cell_index("x", 0.25).alias("cell"), F.round(F.col("x") / 0.25).try_cast("int").alias("rounded")).collect()
    assert [r.cell for r in rows] == [1, -1, 2, -2, 0, 360, 0, None, None, None, None] == [r.rounded for r in rows]


def test_winds_of_a_day_share_a_row(spark):
    # Longitudes 0 and 360 are the same cell; u is missing at 5 o'clock and v is not a number at 6.
    wind = [(DAY, 3, 1.0, 0.0, 1.0, 2.0), (DAY, 3, 1.0, 360.0, 3.0, 4.0), (DAY, 23, 1.0, 0.0, 5.0, 6.0), (DAY, 5, 1.0, 0.0, None, 1.0),
            (DAY, 6, 1.0, 0.0, 1.0, math.nan), (DAY + dt.timedelta(1), 0, 1.0, 0.0, 7.0, 8.0)]
    found = {r.day - (DAY - dt.date(1970, 1, 1)).days: r for r in winds_by_day(spark.createDataFrame(wind, WIND)).collect()}
    assert found.keys() == {0, 1} and all((r["row"], r["col"], len(r.us), len(r.vs)) == (4, 0, 24, 24) for r in found.values())
    known = {(day, hour): (u, v) for day, r in found.items() for hour, (u, v) in enumerate(zip(r.us, r.vs)) if (u, v) != (None, None)}
    assert known == {(0, 3): (2, 3), (0, 23): (5, 6), (1, 0): (7, 8)}


def test_sources_at_any_distance(spark):
    assert all(wider.radius_km <= 4 * level.radius_km for level, wider in zip(UNBOUNDED_LEVELS, UNBOUNDED_LEVELS[1:]))
    rng = random.Random(8)
    sources = [(f"s{i}", rng.uniform(-40, 89), rng.uniform(-180, 180)) for i in range(60)]
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(400)]

    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    near = nearest_source(spark.createDataFrame(points, "id int, y double, x double"),
                          spark.createDataFrame(sources, "source_name string, latitude double, longitude double"), "y", "x", "near").collect()
    want = {p[0]: min((km(p, s), s[0]) for s in sources) for p in points}
    assert {r.id: r.near_name for r in near} == {i: name for i, (_, name) in want.items()} and len(near) == len(points)
    assert all(r.near_dist_km == pytest.approx(want[r.id][0]) for r in near)
    for low, high in ((0, 150), (150, 500), (500, 2000), (2000, 20_100)):
        assert any(low < d <= high for d, _ in want.values())


def test_bounds_lie_within_the_rank_error(spark):
    rng = random.Random(3)
    sizes = {0: 30_000, 1: 7, 3: 12_000, 4: 1, 5: 0, 12: 3}
    rows = [(DAY + dt.timedelta(d), rng.choice([rng.gauss(d, 3), float(rng.randint(-2, 2))])) for d, n in sizes.items() for _ in range(n)]
    rows += [(DAY + dt.timedelta(d), v) for d in (5, 12) for v in (None, math.nan)]
    df = spark.createDataFrame(rows, "date date, x double")
    summaries = stored(clip_bounds.daily_summaries(df, ["x"]), "summaries")
    found = {(r.date - DAY).days: r for r in clip_bounds.bounds_of_latest_days(summaries).collect()}
    assert set(found) == set(sizes)
    for day, r in found.items():
        known = sorted(v for date, v in rows if 0 <= (DAY + dt.timedelta(day) - date).days < 5 and v is not None and not math.isnan(v))
        n = len(known)
        assert r.n == n
        for p, percent in clip_bounds.PERCENTS.items():
            ranks = [i + 1 for i, v in enumerate(known) if v == r[p]]
            q = percent / 100
            assert ranks and ranks[0] <= math.ceil((q + 0.001) * n) and ranks[-1] >= math.floor((q - 0.001) * n)
    # Summaries of later dates don't move the bounds of earlier ones.
    earlier = clip_bounds.bounds_of_latest_days(summaries.where(F.col("date") <= F.lit(DAY + dt.timedelta(3)))).collect()
    assert {(r.date - DAY).days: r for r in earlier} == {d: found[d] for d in (0, 1, 3)}
    none = clip_bounds.bounds_of_latest_days(clip_bounds.daily_summaries(spark.createDataFrame([(DAY, None)], "date date, x double"), ["x"]))
    assert [tuple(r)[2:] for r in none.collect()] == [(0, None, None, None, None, None)]


def test_only_changed_dates_are_summarised_again(spark, small_dir, tmp_path, monkeypatch):
    inputs = clip_bounds.Inputs.load(spark, small_dir)
    dates = sorted(r[0] for r in inputs.pixels.select("date").distinct().collect())
    computed = []
    real = clip_bounds.on_dates
    monkeypatch.setattr(clip_bounds, "on_dates", lambda df, some: computed.append(list(some)) or real(df, some))

    def run(pixels):
        computed.clear()
        rows = clip_bounds.rolling_bounds(spark, clip_bounds.Inputs(pixels, inputs.wind, inputs.sources), str(tmp_path / "store")).collect()
        return {tuple(r)[:2]: tuple(r) for r in rows}, {d for some in computed for d in some}

    some, first = run(inputs.pixels.where(F.col("date") != F.lit(dates[3])))
    full, second = run(inputs.pixels)
    assert first == set(dates) - {dates[3]} and second == {dates[3]}
    assert {k: v for k, v in full.items() if k[0] < dates[3]} == {k: v for k, v in some.items() if k[0] < dates[3]} and len(full) > len(some)
    assert run(inputs.pixels) == (full, set())
