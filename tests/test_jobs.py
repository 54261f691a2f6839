"""Training jobs, scaling and imputation against what their inputs lead to expect."""

import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck, normalised_rows
from plumetrace.operators.catalogue import catalogue_conflicts
from plumetrace.plans import evaluation, labelling, modeling, reports
from plumetrace.plans.modeling import FEATURES, ModelParams

FEW = ModelParams(gbt_rounds=2, gbt_depth=3, rf_trees=3, rf_depth=3, lr_iterations=5)


@pytest.fixture(scope="module")
def tiny():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def frame(spark, tiny):
    """Stands in for the labelling job, which has its own tests."""
    return {v: modeling.stored(modeling.model_frame(spark, tiny, v), "frame") for v in ("wind", "raw")}


@pytest.fixture
def given_frames(frame, monkeypatch):
    monkeypatch.setattr(modeling, "model_frame", lambda spark, data_dir, variant: frame[variant])
    return frame


def test_counts_of_labels_and_stages(spark, tiny):
    con = duck(tiny)
    want = {(v, r[0]): r[1] for v in ("wind", "raw") for r in con.execute(f"SELECT label, count(*) FROM ({labelling.features_sql(v)}) GROUP BY 1").fetchall()}
    rows = labelling.label_counts(spark, tiny).collect()
    assert {(r.variant, r.label): r["rows"] for r in rows if r["rows"]} == want and sum(r.share for r in rows) == pytest.approx(2)
    result = con.execute(labelling.LABELLED_SUMMARY_SQL)
    summary = dict(zip([d[0] for d in result.description], result.fetchone()))
    stages = {r.stage: r["rows"] for r in labelling.stage_row_counts(spark, tiny).collect()}
    assert len(stages) == 8 and all(summary[f"{s}_rows"] == stages[s] for s in ("so2_input", "no2_input", "so2_masked", "within_radius", "labelled"))
    assert stages["colocated"] == stages["wind_joined"] == summary["coloc_rows"]


def test_statistics_of_columns(spark):
    values = [None, *map(float, [5, 1, 9, 3, 7, 3, 100])]
    df = spark.createDataFrame([(v, 1) for v in values], "x double, other int")
    known = values[1:]
    filled = [r.x for r in evaluation.impute_with_median(df, "x").collect()]
    assert filled == [statistics.median_low(known), *known]
    q25, q50, q75 = (sorted(known)[math.ceil(p * len(known)) - 1] for p in (0.25, 0.5, 0.75))
    assert [r.x for r in evaluation.robust_scale(df, ["x"]).collect()] == [None, *[(v - q50) / (q75 - q25) for v in known]]
    many = spark.createDataFrame([(float(i),) for i in range(1, 1001)], "x double").union(spark.createDataFrame([(None,)], "x double"))
    clipped = [r.x for r in evaluation.winsorise(many, ["x"]).collect()]
    assert clipped.count(None) == 1 and (min(filter(None, clipped)), max(filter(None, clipped))) == (10, 990) and clipped[499] == 500


def test_conflicts_in_the_catalogue(spark):
    # Made-up sources: "moved" has two positions 1 degree of latitude apart, "both" two types.
    rows = [("same", "a", 0.0, 0.0), ("same", "a", 0.0, 0.0), ("moved", "a", 1.0, 5.0), ("moved", "a", 2.0, 5.0), ("both", "a", 3.0, 3.0), ("both", None, 3.0, 3.0)]
    found = {r.source_name: r for r in catalogue_conflicts(spark.createDataFrame(rows, "source_name string, source_type string, latitude double, longitude double")).collect()}
    assert found.keys() == {"moved", "both"}
    assert (found["moved"].n_positions, found["moved"].n_types) == (2, 1) and found["moved"].max_sep_km == pytest.approx(111.19, abs=0.01)
    assert (found["both"].n_positions, found["both"].n_types, found["both"].max_sep_km) == (1, 2, 0)


def test_training_tasks_grow_slower_than_large_tables(spark, monkeypatch):
    assert [modeling.training_partitions(n) for n in (0, 50_001, 1_200_000, 5_000_000, 30_000_000)] == [1, 2, 24, 24, 48]
    monkeypatch.setattr(modeling, "ROWS_PER_TRAIN_PARTITION", 10)
    rows = spark.range(3_000).withColumn("x", F.col("id") % 7)
    laid = modeling.training_layout(rows)
    assert laid.rdd.getNumPartitions() == 24 and normalised_rows(laid.collect()) == normalised_rows(rows.collect())
    # The plan that made the rows is not shipped with the tasks that train on them.
    assert "Exchange" not in laid._jdf.queryExecution().toString()


def test_rows_are_split_without_the_plan_that_made_them(spark, given_frames, monkeypatch, tmp_path):
    split, seen = modeling.prepare, []
    monkeypatch.setattr(modeling, "prepare", lambda frame, *how: seen.append(frame) or split(frame, *how))
    frame = given_frames["raw"].repartition(2)
    assert modeling.classify(spark, frame, "raw", ["GBT"], FEW, str(tmp_path)).count() == 1
    assert "Exchange" not in seen[0]._jdf.queryExecution().toString()
    assert normalised_rows(seen[0].collect()) == normalised_rows(frame.collect())


def test_forest_rows_keep_their_nodes():
    forest = modeling.estimator("RF", "wind", FEATURES["wind"], FEW).getStages()[-1]
    assert forest.getCacheNodeIds() and forest.getCheckpointInterval() == -1


@pytest.mark.parametrize("job", [modeling.train_gbt_classifier, modeling.train_rf_classifier, modeling.train_lr_classifier])
def test_every_test_row_is_scored(spark, tiny, given_frames, job):
    _, test = modeling.prepare(given_frames["wind"], FEATURES["wind"])
    scored = job(spark, tiny, FEW)
    rows = scored.collect()
    assert normalised_rows(scored.select("nearest_source_name", "label").collect()) == normalised_rows(test.select("nearest_source_name", "label").collect())
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)


def test_saved_model_scores_all_rows(spark, tiny, given_frames):
    on_test = modeling.train_gbt_classifier(spark, tiny, FEW)
    everywhere = modeling.predict_pixels(spark, tiny, FEW)
    assert everywhere.count() == sum(part.count() for part in modeling.prepare(given_frames["wind"], FEATURES["wind"]))
    assert on_test.exceptAll(everywhere).isEmpty()


def test_importances_are_ranked(spark, tiny, given_frames):
    for model in ("GBT", "RF"):
        rows = modeling.feature_importances(spark, tiny, FEW).where(F.col("model") == model).orderBy("rank").collect()
        assert {r.feature for r in rows} == set(FEATURES["wind"]) and [r["rank"] for r in rows] == list(range(1, 14))
        assert [r.importance for r in rows] == sorted((r.importance for r in rows), reverse=True) and sum(r.importance for r in rows) == pytest.approx(1)


def test_ablation_is_the_difference_of_both_variants(spark, tiny, given_frames):
    raw = {r.model: r for r in modeling.classify_raw(spark, tiny, FEW).collect()}
    rows = modeling.label_ablation_run(spark, tiny, FEW).collect()
    assert raw.keys() == {"GBT", "RF"} and {r.model for r in rows} == raw.keys()
    for r in rows:
        assert r.raw_value == pytest.approx(raw[r.model][r.metric]) and r.delta == pytest.approx(r.wind_value - r.raw_value)


def test_scaling_runs_on_growing_days(spark, tiny):
    rows = modeling.weak_scaling_run(spark, tiny, FEW, ((4, 3), (2, 1))).collect()
    assert [(r.n_workers, r.n_days, r.experiment) for r in rows] == [(4, 3, "weak_scaling"), (2, 1, "weak_scaling")]
    assert rows[1].normalised == 1 and rows[0].degradation_pct == pytest.approx(100 * (rows[0].total_elapsed_s / rows[1].total_elapsed_s - 1))
    assert all(rows[0][c] >= rows[1][c] for c in rows[0].asDict() if c.endswith("_rows"))
    con = duck(tiny)
    days = "SELECT DISTINCT date FROM pixels ORDER BY date LIMIT 3"
    assert rows[0].so2_input_rows == con.execute(f"SELECT count(*) FROM pixels WHERE product = 'SO2' AND date IN ({days})").fetchone()[0]


def test_scaling_report_holds_all_its_parts(spark, tiny):
    report = reports.scaling_report(spark, tiny)
    got = {(r.section, r.n_workers, r.n_days, r.stage, r.metric): r.value for r in report.where("section != 'metric_consistency'").collect()}
    strong = {("strong_scaling", r.n_workers, None, None, "total_s"): r.total_s for r in reports.strong_scaling_summary(spark, tiny).collect()}
    weak = {("weak_scaling", r.n_workers, r.n_days, None, "normalised"): r.normalised for r in reports.weak_scaling_summary(spark, tiny).collect()}
    speedup = {("stage_speedup", r.n_workers, None, r.stage, "speedup"): r.speedup for r in reports.stage_speedup(spark, tiny).collect()}
    assert strong and weak and speedup and (strong | weak | speedup).items() <= got.items()
