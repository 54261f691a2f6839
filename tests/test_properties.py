"""Laws and brute-force checks of operators whose results SQL cannot state exactly."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck, normalised_rows
from plumetrace.functions.geo import haversine_km
from plumetrace.operators import splits as S
from plumetrace.operators.catalogue import clean_catalogue
from plumetrace.operators.nearest import nearest_source, sources_within
from plumetrace.plans import checks, evaluation, labelling, modeling
from plumetrace.session import read_table
from plumetrace.operators.by_date import StopRequested


@pytest.fixture(scope="module")
def tiny(spark):
    return os.path.join(data_root(), "sf0.001")


def _points(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    # edge positions: poles, antimeridian, Greenwich, unwrapped longitudes, fill values, missing
    pts += [(90.0, 0.0), (-90.0, 10.0), (89.9, 179.9), (0.0, 180.0), (0.0, -180.0), (10.0, -0.001),
            (10.0, 0.001), (45.0, 359.5), (45.0, -540.0), (9.96921e36, 3.0), (3.0, 9.96921e36), (None, 1.0)]
    return spark.createDataFrame(pts, "plat double, plon double")


def _catalogue(spark, tiny):
    cat = clean_catalogue(read_table(spark, tiny, "emission_sources"))
    extra = spark.createDataFrame(
        [("Polar A", "Volcano", None, 89.5, 120.0, 10, 1.0, 1), ("Polar B", "Smelter", None, -89.0, -60.0, 5, 1.0, 0),
         ("Dateline", "Volcano", None, 0.2, 179.8, 1, 1.0, 1), ("Twin", "Volcano", None, 10.0, 0.5, 1, 1.0, 1),
         ("Twin", "Smelter", None, 10.0, -0.5, 1, 1.0, 0)],
        cat.schema)
    return cat.unionByName(extra)


def _brute(points, cat, radius=None):
    cands = [(r["source_name"], r["latitude"], r["longitude"]) for r in cat.collect()]
    out = {}
    for p in points.collect():
        lat, lon = p["plat"], p["plon"]
        if lat is None or lon is None:
            out[(lat, lon)] = (None, None)
            continue
        best = None
        for name, clat, clon in cands:
            p1, p2 = math.radians(lat), math.radians(clat)
            h = math.sin(math.radians(clat - lat) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                math.radians(clon - lon) / 2) ** 2
            d = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))
            key = (d, name, clat, clon)
            if best is None or key < best:
                best = key
        if radius is not None and best[0] > radius:
            best = None
        out[(lat, lon)] = (best[1], best[0]) if best else (None, None)
    return out


@pytest.mark.parametrize("radius", [None, 150.0])
def test_nearest_source_equals_brute_force(spark, tiny, radius):
    points, cat = _points(spark), _catalogue(spark, tiny)
    got = nearest_source(points, cat, "plat", "plon", "n", radius_km=radius).collect()
    want = _brute(points, cat, radius)
    assert len(got) == points.count()
    for r in got:
        name, dist = want[(r["plat"], r["plon"])]
        assert r["n_name"] == name, (r, name, dist)
        if dist is not None:
            assert abs(r["n_dist_km"] - dist) < 1e-6 * max(1.0, dist)


@pytest.mark.parametrize("radius", [150.0, 1000.0])
def test_sources_within_equals_brute_force(spark, tiny, radius):
    points, cat = _points(spark), _catalogue(spark, tiny)
    cands = [(r["latitude"], r["longitude"], r["is_volcano"]) for r in cat.collect()]
    got = sources_within(points, cat, "plat", "plon", radius, "w", flag="is_volcano").collect()
    assert len(got) == points.count()
    for r in got:
        lat, lon = r["plat"], r["plon"]
        if lat is None or lon is None:
            assert r["w_count"] is None and r["w_flagged"] is None
            continue
        inside = []
        for clat, clon, volcano in cands:
            h = math.sin(math.radians(clat - lat) / 2) ** 2 + math.cos(math.radians(lat)) * math.cos(
                math.radians(clat)) * math.sin(math.radians(clon - lon) / 2) ** 2
            if 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h)))) <= radius:
                inside.append(volcano)
        assert (r["w_count"], r["w_flagged"]) == (len(inside), sum(inside)), r


def test_prefix_sums_under_tight_coalescing(spark):
    from plumetrace.operators.stats import prefix_sums
    keys = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "spark.sql.shuffle.partitions"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set(keys[0], "16k")
    spark.conf.set(keys[1], "1k")
    spark.conf.set(keys[2], "32")
    try:
        df = spark.range(0, 30000, 1, 8).select((F.col("id") * 7919 % 30011).alias("k"), (F.col("id") % 5).alias("w"),
                                                F.repeat(F.lit("x"), 40).alias("pad"))
        got = {r["k"]: r["cum_w"] for r in prefix_sums(df, [F.col("k").asc()], ["w"]).select("k", "cum_w").collect()}
        running, expect = 0, {}
        for k, w in sorted((i * 7919 % 30011, i % 5) for i in range(30000)):
            running += w
            expect[k] = running
        assert got == expect
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_splits_are_exact_and_repeatable(spark, tiny):
    frame = evaluation.model_input_frame(spark, tiny).cache()
    a = S.stratified_split(frame)
    b = S.stratified_split(frame.repartition(7))
    assert normalised_rows(a.collect()) == normalised_rows(b.collect())
    for lab, n, train in a.groupBy("label").agg(F.count(F.lit(1)), F.count_if(F.col("side") == "train")).collect():
        assert abs(train - 0.8 * n) <= max(3 * math.sqrt(0.16 * n), 1)
    g = S.source_group_split(frame)
    sides = g.groupBy("nearest_source_name").agg(F.count_distinct("side").alias("k"))
    assert sides.where("k > 1").count() == 0
    per = g.select("nearest_source_name", "label", "side").distinct()
    for lab, s, train in per.groupBy("label").agg(F.count_distinct("nearest_source_name"),
                                                  F.count_distinct(F.when(F.col("side") == "train",
                                                                          F.col("nearest_source_name")))).collect():
        assert abs(train - 0.8 * s) <= max(2, 0.1 * s)


def test_quantiles_within_rank_error(spark, tiny):
    rows = evaluation.feature_quantiles(spark, tiny).collect()
    for variant in ("wind", "raw"):
        feats = labelling.labelled_features(labelling.Inputs.load(spark, tiny), variant)
        for r in [r for r in rows if r["variant"] == variant]:
            vals = np.sort(np.array([x[0] for x in feats.select(r["column_name"]).collect() if x[0] is not None],
                                    dtype=float))
            n = len(vals)
            lo, hi = math.floor((r["quantile"] - 0.001) * n), math.ceil((r["quantile"] + 0.001) * n)
            ranks = np.nonzero(vals == r["value"])[0] + 1
            assert any(lo <= k <= hi for k in ranks), r


def test_approx_distinct_cells(spark, tiny):
    got = {(r[0], r[1]): r[2] for r in checks.approx_distinct_cells(spark, tiny).collect()}
    exact = duck(tiny).execute(
        "SELECT product, date, count(DISTINCT (round(lat::DOUBLE / 0.1), round(lon::DOUBLE / 0.1))) FROM ("
        + labelling.QUALITY_MASK_SQL + ") GROUP BY ALL").fetchall()
    for product, date, n in exact:
        est = got[(product, date)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_schema_contract_check(spark, tiny):
    rows = {(r[0], r[1]): (r[2], r[3]) for r in checks.schema_contract_check(spark, tiny).collect()}
    assert rows[("pixels", "time")] == (True, "timestamp_ntz")
    assert rows[("wind", "hour")] == (True, "tinyint")
    assert len(rows) == 20


def _arrivals(src_file: str, parts: int, reverse: bool = False) -> str:
    folder = tempfile.mkdtemp(prefix="arrivals-")
    t = pq.read_table(src_file)
    n = t.num_rows
    for i in range(parts):
        name = parts - i if reverse else i
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), f"{folder}/part-{name:03d}.parquet")
    return folder


def test_resume_after_stop(spark, tiny):
    inputs = labelling.Inputs.load(spark, tiny)
    work = tempfile.mkdtemp(prefix="resume-")
    with pytest.raises(StopRequested):
        labelling.resumable_features(spark, inputs, work, dates_per_step=3, stop_after_steps=1)
    out = labelling.resumable_features(spark, inputs, work, dates_per_step=3)
    want = labelling.labelled_features(inputs, "wind")
    assert normalised_rows(out.collect()) == normalised_rows(want.collect())


def test_classifier_laws(spark, tiny):
    params = modeling.ModelParams(gbt_rounds=3, rf_trees=3, lr_iterations=5)
    frame = modeling.model_frame(spark, tiny, "wind")
    out = modeling.classify(spark, frame, "wind", ["GBT", "RF", "LR"], params, tempfile.mkdtemp(prefix="ml-"))
    train, test = modeling.prepare(frame, modeling.FEATURES["wind"])
    n_test = test.count()
    for r in out.collect():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == n_test
        for k in ("auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall", "specificity"):
            assert r[k] is None or 0 <= r[k] <= 1
        assert -1 <= r["mcc"] <= 1
    assert train.select("nearest_source_name").intersect(test.select("nearest_source_name")).count() == 0
