"""Restarts, empty inputs and odd sides: jobs carry on where an earlier run stopped."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plumetrace.operators import nearest, splits
from plumetrace.operators.quality import PIXEL_SCHEMA
from plumetrace.plans import checks, modeling
from plumetrace.session import read_table, shared_dir, work_path


def test_work_folder_is_the_same_in_every_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert work_path(spark, "x", "a") == work_path(spark, "x", "a") != work_path(spark, "x", "b")


def test_wind_date_with_missing_cells_is_incomplete(spark, tmp_path):
    rows = [(dt.date(2026, 3, day), h, float(c), 0.0, 1.0, 1.0) for day, cells in ((2, 10), (3, 4)) for h in range(24) for c in range(cells)]
    wind = spark.createDataFrame(rows, "date date, hour tinyint, era5_lat float, era5_lon float, u_wind_850 float, v_wind_850 float")
    out = str(tmp_path / "wind")
    for day in (2, 3):
        checks.load_wind(spark, wind.filter(F.dayofmonth("date") <= day), out)
    assert {(r.date.day, r.complete) for r in spark.read.parquet(f"{out}_completeness").collect()} == {(2, True), (3, False)}


def test_class_of_two_sources_keeps_one_for_test(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 1), *[(f"s{i}", 0) for i in range(10)], ("only", 2)], "nearest_source_name string, label int")
    sides = {r[0]: r[1] for r in splits.source_sides(rows).collect()}
    assert {sides["a"], sides["b"]} == {"train", "test"} and sides["only"] == "train"
    assert sum(sides[f"s{i}"] == "train" for i in range(10)) == 8


def test_far_points_are_compared_with_all_blocks_of_the_catalogue(spark, monkeypatch):
    catalogue = spark.createDataFrame([(f"s{i}", -60.0 + i, 10.0 * i - 100) for i in range(20)], "source_name string, latitude double, longitude double")
    points = spark.createDataFrame([(85.0, 170.0), (95.0, 3.0), (None, 1.0)], "lat double, lon double")
    whole = sorted(map(str, nearest.nearest_source(points, catalogue, "lat", "lon", "n").collect()))
    monkeypatch.setattr(nearest, "BLOCK_SOURCES", 6)
    assert sorted(map(str, nearest.nearest_source(points, catalogue, "lat", "lon", "n").collect())) == whole


def test_changed_labels_give_a_new_model(spark, tmp_path):
    # Features and labels made up for the test; the second table has them the other way round.
    names = modeling.FEATURES["wind"]
    params = modeling.ModelParams(gbt_rounds=2)
    found = []
    for flip in (0, 1):
        rows = [(float(i % 2), 1.0, (i + flip) % 2) for i in range(40)]
        train = spark.createDataFrame(rows, "x double, class_weight double, label int").select("*", *[F.col("x").alias(c) for c in names])
        model, _ = modeling.fit("GBT", "wind", names, train, params, str(tmp_path / "model"))
        found.append(model.transform(train.filter("x = 1")).first().prediction)
    assert found == [1.0, 0.0]


def test_empty_pixel_schema_matches_the_table(spark, small_dir):
    want = dict(read_table(spark, small_dir, "pixels").dtypes)
    assert dict(spark.createDataFrame([], PIXEL_SCHEMA).dtypes) == want and os.path.isdir(small_dir)
