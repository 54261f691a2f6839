"""Folds of whole sources, and what is learnt across them."""

import os
import random

import pytest
from plumetrace.operators.splits import source_folds
from plumetrace.plans.modeling import ModelParams

NAMES = ["aerosol_index", "x"]
PARAMS = ModelParams(gbt_rounds=4)


@pytest.mark.parametrize("mixed, first, second", [(0, 3, 9), (2, 1, 1), (1, 2, 7), (4, 0, 2), (2, 1, 0), (0, 1, 0)])
def test_folds_hold_whole_sources_and_all_labels(spark, mixed, first, second):
    rows = [(f"m{i}", label) for i in range(mixed) for label in (0, 1)] + [(f"a{i}", 0) for i in range(first)] + [(f"b{i}", 1) for i in range(second)]
    df = spark.createDataFrame(rows * 2, "nearest_source_name string, label int")
    folds = {r[0]: r[1] for r in source_folds(df, 3).collect()}
    assert folds == {r[0]: r[1] for r in source_folds(df.repartition(5), 3).collect()} and len(folds) == mixed + first + second
    for label in (0, 1):
        names = {n for n, own in rows if own == label}
        assert len({folds[n] for n in names}) == min(3, len(names))


def made_up(spark, wrong=(), labels=(0, 1)):
    """Sources whose x tells their label, but for those of ``wrong`` that carry the other one."""
    rng = random.Random(4)
    rows = []
    for i in range(12):
        label = labels[i % len(labels)]
        for _ in range(15):
            rows.append((f"s{i}", (1 - label if i in wrong else label) + rng.random() * 0.8, rng.choice([None, float("nan"), 1.0]), label))
    rows.append(("s1", None, 1.0, 1))  # incomplete
    return spark.createDataFrame(rows, "nearest_source_name string, x double, aerosol_index double, label int")
