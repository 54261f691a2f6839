"""Tables that follow their input: changed dates are computed again, finished ones are kept."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck, normalised_rows
from plumetrace.operators.by_date import StopRequested
from plumetrace.plans import labelling, updates
from plumetrace.session import read_table


def same(a, b):
    assert normalised_rows(a.collect()) == normalised_rows(b.collect())


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return {t: read_table(spark, folder, t) for t in ("granule_files", "granule_vars", "ingest_log")} | {"inputs": labelling.Inputs.load(spark, folder)}


def test_resumed_job_follows_changed_input(spark, tables, tmp_path):
    whole = tables["inputs"]
    half = labelling.Inputs(whole.pixels.where("orbit % 2 = 0"), whole.wind, whole.sources)
    same(labelling.resumable_features(spark, half, str(tmp_path), 4), labelling.labelled_features(half))
    want = labelling.labelled_features(whole)
    with pytest.raises(StopRequested):
        labelling.resumable_features(spark, whole, str(tmp_path), 4, stop_after_steps=1)
    same(labelling.resumable_features(spark, whole, str(tmp_path), 4), want)
    # Nothing has changed: no step is left to be stopped.
    same(labelling.resumable_features(spark, whole, str(tmp_path), 4, stop_after_steps=0), want)
    fewer_sources = labelling.Inputs(whole.pixels, whole.wind, whole.sources.where("latitude > 0"))
    same(labelling.resumable_features(spark, fewer_sources, str(tmp_path), 8), labelling.labelled_features(fewer_sources))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updated_features_equal_a_full_computation(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(updates.update_labelled_features(spark, data_dir), duck(data_dir), updates.UPDATE_LABELLED_FEATURES_SQL)


def test_granules_in_several_runs_give_the_same_table(spark, tables, tmp_path, monkeypatch):
    inputs, files, log = tables["inputs"], tables["granule_files"], tables["ingest_log"]

    def run(store, granule_vars):
        return updates.update_features(spark, inputs, files, granule_vars, log, str(tmp_path / store))

    once = run("once", tables["granule_vars"])
    first = tables["granule_vars"].where(F.xxhash64("file_path") % 2 == 0)
    run("twice", tables["granule_vars"].limit(0))
    before = spark.read.parquet(str(tmp_path / "twice/features/rows")).select("date", F.input_file_name().alias("f")).distinct().collect()
    with monkeypatch.context() as patched:
        patched.setattr(updates, "follow_input", lambda *a: 1 / 0)  # stops after the ingestion
        with pytest.raises(ZeroDivisionError):
            run("twice", first)
    run("twice", first)
    same(run("twice", tables["granule_vars"]), once)
    after = spark.read.parquet(str(tmp_path / "twice/features/rows")).select("date", F.input_file_name().alias("f")).distinct().collect()
    added = {r[0] for r in spark.read.parquet(str(tmp_path / "twice/ingest/pixels")).select("date").distinct().collect()}
    assert set(before) <= set(after) and {r.date for r in set(after) - set(before)} <= added
    monkeypatch.setattr(updates, "labelled_features", lambda *a, **k: 1 / 0)
    same(run("twice", tables["granule_vars"]), once)  # nothing is left to compute
