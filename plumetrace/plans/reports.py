"""Scaling and model-evaluation reports built from the recorded JSON documents.

Every report works on the typed rows of ``sources.documents``. The number of configurations
is small, but nothing here gathers rows on the driver: best runs are ``min`` over an ordering
struct per configuration, baselines are one-row aggregates joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumetrace.session import attach_scalars, read_table, work_path
from plumetrace.sources.documents import STAGES, importance_rows, model_rows, run_documents

CONFIG = ["experiment", "n_workers", "n_days"]
STRONG_DAYS = 5
# Shuffle partitions of the recorded runs: strong runs used a fixed count, weak runs 50 per worker.
STRONG_PARTITIONS = 400
WEAK_PARTITIONS_PER_WORKER = 50
COMPARE_WORKERS, COMPARE_WEAK_DAYS = 8, 4

REPORT_METRICS = ["auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall", "specificity"]
TREE_MODELS = ["GBT", "RF"]

# Feature groups of the importance report.
FEATURE_GROUPS = {
    "wind_corrected_dist_km": "distance", "raw_pixel_dist_km": "distance",
    "vcd_height_ratio": "chemistry", "so2_no2_ratio": "chemistry", "aerosol_index": "chemistry",
    "raw_dist_km": "elevation", "source_elevation_m": "elevation", "surface_altitude": "elevation",
    "wind_speed": "wind", "wind_x_ratio": "wind",
    "cloud_fraction": "viewing", "solar_zenith_angle": "viewing", "sensor_zenith_angle": "viewing",
    "hour_sin": "time", "hour_cos": "time",
}


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = run_documents(read_table(spark, data_dir, "run_documents"))
    return good


def best_runs(runs: DataFrame) -> DataFrame:
    """Per configuration: its best run (least total, ties smallest doc_path) and run count."""
    agg = runs.groupBy(*CONFIG).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min(F.struct("total_elapsed_s", "doc_path", *STAGES)).alias("b"))
    return agg.select(*CONFIG, "n_runs", F.col("b.doc_path").alias("doc_path"),
                      F.col("b.total_elapsed_s").alias("total_s"), *[F.col(f"b.{s}").alias(s) for s in STAGES])


def _stage_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("seconds")) for s in STAGES])
    return df.select(*keys, F.inline(arr))


def _pct(part, whole) -> F.Column:
    return F.col(part) / F.when(F.col(whole) != 0, F.col(whole)) * 100


# ---------------------------------------------------------------- run documents

def run_results_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid scaling-run document as one typed row; invalid ones are quarantined."""
    good, bad = run_documents(read_table(spark, data_dir, "run_documents"))
    bad.write.mode("overwrite").parquet(work_path(spark, "run_documents_quarantine", data_dir))
    return good.select("doc_path", "experiment", "n_workers", "n_days", "total_elapsed_s",
                       *[F.col(s).alias(f"stage{i + 1}_s") for i, s in enumerate(STAGES)],
                       "labelled_rows", "auc_roc", "f1")


def run_stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid run document and recorded stage, with its share of the stored total."""
    runs = _runs(spark, data_dir)
    rows = _stage_rows(runs, ["doc_path", *CONFIG, "total_elapsed_s"]).where(F.col("seconds").isNotNull())
    return rows.select("doc_path", *CONFIG, "stage", "seconds", _pct("seconds", "total_elapsed_s").alias("share_pct"))


def _strong_best(spark: SparkSession, data_dir: str) -> DataFrame:
    best = best_runs(_runs(spark, data_dir))
    return best.where((F.col("experiment") == "strong") & (F.col("n_days") == STRONG_DAYS))


def strong_scaling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best total per worker count with speedup, ideal speedup and efficiency against the smallest."""
    best = _strong_best(spark, data_dir)
    base = best.agg(F.min("n_workers").alias("base_workers"),
                    F.min_by("total_s", "n_workers").alias("base_total"))
    out = attach_scalars(best, base)
    speedup = F.try_divide("base_total", "total_s")
    ideal = F.col("n_workers") / F.col("base_workers")
    return out.select("n_workers", "n_runs", "total_s", speedup.alias("speedup"), ideal.cast("double").alias("ideal"),
                      (speedup / ideal * 100).alias("efficiency_pct"))


def stage_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage and worker count: best-run seconds and speedup against the smallest worker count."""
    rows = _stage_rows(_strong_best(spark, data_dir), ["n_workers"])
    base = Window.partitionBy("stage").orderBy("n_workers").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    base_seconds = F.first("seconds").over(base)
    speed = F.when(F.col("seconds").isNotNull() & (F.col("seconds") != 0), base_seconds / F.col("seconds"))
    return rows.select("stage", "n_workers", "seconds", speed.alias("speedup"))


def weak_scaling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best total per worker and day count, normalised to the smallest configuration."""
    best = best_runs(_runs(spark, data_dir)).where(F.col("experiment") == "weak")
    base = best.agg(F.min_by("total_s", F.struct("n_workers", "n_days")).alias("base_total"))
    out = attach_scalars(best, base)
    return out.select("n_workers", "n_days", "n_runs", "total_s",
                      F.try_divide("total_s", "base_total").alias("normalised"),
                      (F.try_divide(F.col("total_s") - F.col("base_total"), "base_total") * 100).alias("degradation_pct"))


def stage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each stage in each configuration's best run (of the stored total)."""
    best = best_runs(_runs(spark, data_dir))
    rows = _stage_rows(best, [*CONFIG, "total_s"]).where(F.col("seconds").isNotNull())
    return rows.select(*CONFIG, "stage", "seconds", _pct("seconds", "total_s").alias("share_pct"))


def metric_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configuration: AUC and F1 mean, min and max over all its runs."""
    runs = _runs(spark, data_dir)
    return runs.groupBy(*CONFIG).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("auc_roc").alias("auc_mean"), F.min("auc_roc").alias("auc_min"), F.max("auc_roc").alias("auc_max"),
        F.avg("f1").alias("f1_mean"), F.min("f1").alias("f1_min"), F.max("f1").alias("f1_max"),
        F.count("f1").alias("n_f1"))


def partition_strategy_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong (fixed partitions) versus weak (per-worker partitions) best-run seconds at 8 workers."""
    best = best_runs(_runs(spark, data_dir))
    strong = best.where((F.col("experiment") == "strong") & (F.col("n_workers") == COMPARE_WORKERS)
                        & (F.col("n_days") == STRONG_DAYS))
    weak = best.where((F.col("experiment") == "weak") & (F.col("n_workers") == COMPARE_WORKERS)
                      & (F.col("n_days") == COMPARE_WEAK_DAYS))
    stages = spark.createDataFrame([(s, i) for i, s in enumerate(STAGES)], "stage string, stage_order int")
    s_rows = _stage_rows(strong, []).withColumnRenamed("seconds", "strong_s")
    w_rows = _stage_rows(weak, []).withColumnRenamed("seconds", "weak_s")
    out = stages.join(s_rows, "stage", "left").join(w_rows, "stage", "left")
    ratio = F.when(F.col("weak_s") != 0, F.col("strong_s") / F.col("weak_s"))
    return out.orderBy("stage_order").select(
        "stage", "strong_s", "weak_s", F.lit(STRONG_PARTITIONS).alias("strong_partitions"),
        F.lit(COMPARE_WORKERS * WEAK_PARTITIONS_PER_WORKER).alias("weak_partitions"), ratio.alias("ratio"))


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scaling report as one long table: section, configuration, stage, metric, value."""
    def long(df: DataFrame, section: str, keys: dict, metrics: list[str]) -> DataFrame:
        base = [F.lit(section).alias("section"),
                *[(F.col(keys[k]) if k in keys else F.lit(None)).cast(t).alias(k)
                  for k, t in [("experiment", "string"), ("n_workers", "int"), ("n_days", "int"), ("stage", "string")]]]
        arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(*base, F.inline(arr))

    parts = [
        long(strong_scaling_summary(spark, data_dir).withColumn("experiment", F.lit("strong")), "strong_scaling",
             {"experiment": "experiment", "n_workers": "n_workers"},
             ["n_runs", "total_s", "speedup", "ideal", "efficiency_pct"]),
        long(weak_scaling_summary(spark, data_dir).withColumn("experiment", F.lit("weak")), "weak_scaling",
             {"experiment": "experiment", "n_workers": "n_workers", "n_days": "n_days"},
             ["n_runs", "total_s", "normalised", "degradation_pct"]),
        long(stage_speedup(spark, data_dir).withColumn("experiment", F.lit("strong")), "stage_speedup",
             {"experiment": "experiment", "n_workers": "n_workers", "stage": "stage"}, ["seconds", "speedup"]),
        long(stage_share(spark, data_dir), "stage_share",
             {"experiment": "experiment", "n_workers": "n_workers", "n_days": "n_days", "stage": "stage"},
             ["seconds", "share_pct"]),
        long(metric_consistency(spark, data_dir), "metric_consistency",
             {"experiment": "experiment", "n_workers": "n_workers", "n_days": "n_days"},
             ["n_runs", "auc_mean", "auc_min", "auc_max", "f1_mean", "f1_min", "f1_max", "n_f1"]),
        long(partition_strategy_compare(spark, data_dir), "partition_strategy", {"stage": "stage"},
             ["strong_s", "weak_s", "strong_partitions", "weak_partitions", "ratio"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- model evaluations

def model_eval_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid evaluation document and model."""
    return model_rows(read_table(spark, data_dir, "run_documents"))


def model_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each metric per label variant and model over all recorded evaluations."""
    rows = model_eval_scan(spark, data_dir)
    metrics = ["auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall", "specificity", "train_time_s"]
    return rows.groupBy("variant", "model").agg(F.count(F.lit(1)).alias("runs"),
                                                *[F.avg(m).alias(m) for m in metrics])


def feature_group(feature) -> F.Column:
    expr = None
    for name, group in FEATURE_GROUPS.items():
        expr = F.when(feature == name, group) if expr is None else expr.when(feature == name, group)
    return expr.otherwise("other")


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recorded importance per variant, model and feature, ranked, with its feature group."""
    rows = importance_rows(read_table(spark, data_dir, "run_documents"))
    mean = rows.groupBy("variant", "model", "feature").agg(F.avg("weight").alias("importance"))
    w = Window.partitionBy("variant", "model").orderBy(F.col("importance").desc(), "feature")
    return mean.select("variant", "model", "feature", "importance", F.row_number().over(w).alias("rank"),
                       feature_group(F.col("feature")).alias("feature_group"))


def ablation_from_rows(rows: DataFrame) -> DataFrame:
    """Per tree model and metric: mean over 'wind' rows, over 'raw' rows, and their difference."""
    trees = rows.where(F.col("model").isin(TREE_MODELS))
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in REPORT_METRICS])
    long = trees.select("variant", "model", F.inline(arr))
    agg = long.groupBy("model", "metric").agg(
        F.avg(F.when(F.col("variant") == "wind", F.col("value"))).alias("wind_value"),
        F.avg(F.when(F.col("variant") == "raw", F.col("value"))).alias("raw_value"))
    return agg.withColumn("delta", F.col("wind_value") - F.col("raw_value"))


def label_ablation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much wind-corrected labels change each tree-model metric against raw-pixel labels."""
    return ablation_from_rows(model_eval_scan(spark, data_dir))


# ------------------------------------------------- reference SQL (DuckDB, over the raw tables)

_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
_RUNS_SQL = f"""
runs AS (
  SELECT doc_path,
         CASE WHEN body ->> '$.experiment' = 'weak_scaling' THEN 'weak' ELSE 'strong' END AS experiment,
         CAST(CAST(body ->> '$.n_workers' AS DOUBLE) AS INTEGER) AS n_workers,
         coalesce(CAST(CAST(body ->> '$.n_days' AS DOUBLE) AS INTEGER), 5) AS n_days,
         CAST(body ->> '$.total_elapsed_s' AS DOUBLE) AS total_elapsed_s,
         {", ".join(f"CAST(body ->> '$.timings.{s}' AS DOUBLE) AS {s}" for s in STAGES)},
         CAST(body ->> '$.metrics.labelled_rows' AS BIGINT) AS labelled_rows,
         CAST(body ->> '$.metrics.auc_roc' AS DOUBLE) AS auc_roc, CAST(body ->> '$.metrics.f1' AS DOUBLE) AS f1
  FROM (SELECT * FROM run_documents WHERE kind = 'scaling_run' AND json_valid(body))
  WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.n_workers') IN {_NUMERIC}
    AND json_type(body, '$.total_elapsed_s') IN {_NUMERIC}),
best AS (
  SELECT experiment, n_workers, n_days, count(*) AS n_runs,
         arg_min(doc_path, (total_elapsed_s, doc_path)) AS doc_path, min(total_elapsed_s) AS total_s,
         {", ".join(f"arg_min({s}, (total_elapsed_s, doc_path)) AS {s}" for s in STAGES)}
  FROM runs GROUP BY ALL)
"""

RUN_RESULTS_SCAN_SQL = f"""
WITH {_RUNS_SQL}
SELECT doc_path, experiment, n_workers, n_days, total_elapsed_s,
       {", ".join(f"{s} AS stage{i + 1}_s" for i, s in enumerate(STAGES))}, labelled_rows, auc_roc, f1
FROM runs
"""

_STAGE_UNNEST = "unnest([" + ", ".join(f"{{'stage': '{s}', 'seconds': {s}}}" for s in STAGES) + "], recursive := true)"

RUN_STAGE_TIMINGS_SQL = f"""
WITH {_RUNS_SQL},
l AS (SELECT doc_path, experiment, n_workers, n_days, total_elapsed_s, {_STAGE_UNNEST} FROM runs)
SELECT doc_path, experiment, n_workers, n_days, stage, seconds,
       seconds / NULLIF(total_elapsed_s, 0) * 100 AS share_pct
FROM l WHERE seconds IS NOT NULL
"""

STRONG_SCALING_SUMMARY_SQL = f"""
WITH {_RUNS_SQL},
s AS (SELECT * FROM best WHERE experiment = 'strong' AND n_days = 5),
b AS (SELECT min(n_workers) AS bw, arg_min(total_s, n_workers) AS bt FROM s)
SELECT n_workers, CAST(n_runs AS BIGINT) AS n_runs, total_s, bt / total_s AS speedup,
       CAST(n_workers AS DOUBLE) / bw AS ideal, (bt / total_s) / (CAST(n_workers AS DOUBLE) / bw) * 100 AS efficiency_pct
FROM s, b
"""

STAGE_SPEEDUP_SQL = f"""
WITH {_RUNS_SQL},
s AS (SELECT n_workers, {_STAGE_UNNEST} FROM best WHERE experiment = 'strong' AND n_days = 5),
b AS (SELECT stage, arg_min(seconds, n_workers) AS base FROM s GROUP BY stage)
SELECT s.stage, s.n_workers, s.seconds,
       CASE WHEN s.seconds IS NOT NULL AND s.seconds <> 0 THEN b.base / s.seconds END AS speedup
FROM s JOIN b USING (stage)
"""

WEAK_SCALING_SUMMARY_SQL = f"""
WITH {_RUNS_SQL},
w AS (SELECT * FROM best WHERE experiment = 'weak'),
b AS (SELECT arg_min(total_s, (n_workers, n_days)) AS bt FROM w)
SELECT n_workers, n_days, CAST(n_runs AS BIGINT) AS n_runs, total_s, total_s / bt AS normalised,
       (total_s - bt) / bt * 100 AS degradation_pct
FROM w, b
"""

STAGE_SHARE_SQL = f"""
WITH {_RUNS_SQL},
l AS (SELECT experiment, n_workers, n_days, total_s, {_STAGE_UNNEST} FROM best)
SELECT experiment, n_workers, n_days, stage, seconds, seconds / NULLIF(total_s, 0) * 100 AS share_pct
FROM l WHERE seconds IS NOT NULL
"""

METRIC_CONSISTENCY_SQL = f"""
WITH {_RUNS_SQL}
SELECT experiment, n_workers, n_days, CAST(count(*) AS BIGINT) AS n_runs,
       avg(auc_roc) AS auc_mean, min(auc_roc) AS auc_min, max(auc_roc) AS auc_max,
       avg(f1) AS f1_mean, min(f1) AS f1_min, max(f1) AS f1_max, CAST(count(f1) AS BIGINT) AS n_f1
FROM runs GROUP BY ALL
"""

PARTITION_STRATEGY_COMPARE_SQL = f"""
WITH {_RUNS_SQL},
st AS (SELECT unnest([{", ".join(f"'{s}'" for s in STAGES)}]) AS stage),
s AS (SELECT {_STAGE_UNNEST} FROM best WHERE experiment = 'strong' AND n_workers = 8 AND n_days = 5),
w AS (SELECT {_STAGE_UNNEST} FROM best WHERE experiment = 'weak' AND n_workers = 8 AND n_days = 4)
SELECT st.stage, s.seconds AS strong_s, w.seconds AS weak_s, 400 AS strong_partitions, 400 AS weak_partitions,
       CASE WHEN w.seconds <> 0 THEN s.seconds / w.seconds END AS ratio
FROM st LEFT JOIN s USING (stage) LEFT JOIN w USING (stage)
"""

_MODELS_SQL = f"""
models AS (
  SELECT doc_path, body ->> '$.variant' AS variant, body ->> '$.split' AS split, m
  FROM (SELECT doc_path, body, unnest(CAST(json_extract(body, '$.models') AS JSON[])) AS m
        FROM (SELECT * FROM run_documents WHERE kind = 'model_eval' AND json_valid(body))
        WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.models') = 'ARRAY')),
mrows AS (
  SELECT doc_path, variant, split, m ->> '$.model' AS model,
         {", ".join(f"CAST(m ->> '$.{f}' AS {'BIGINT' if f in ('tn', 'fp', 'fn', 'tp') else 'DOUBLE'}) AS {f}"
                    for f in ["auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall", "tn", "fp", "fn", "tp", "train_time_s"])}
  FROM models)
"""

MODEL_EVAL_SCAN_SQL = f"""
WITH {_MODELS_SQL}
SELECT *, CAST(tn AS DOUBLE) / NULLIF(CAST(tn + fp AS DOUBLE), 0) AS specificity FROM mrows
"""

MODEL_COMPARISON_TABLE_SQL = f"""
SELECT variant, model, CAST(count(*) AS BIGINT) AS runs, avg(auc_roc) AS auc_roc, avg(auc_pr) AS auc_pr,
       avg(accuracy) AS accuracy, avg(f1) AS f1, avg(precision) AS precision, avg(recall) AS recall,
       avg(specificity) AS specificity, avg(train_time_s) AS train_time_s
FROM ({MODEL_EVAL_SCAN_SQL}) GROUP BY ALL
"""

LABEL_ABLATION_REPORT_SQL = f"""
WITH r AS ({MODEL_EVAL_SCAN_SQL}),
l AS (SELECT variant, model, unnest([{", ".join(f"{{'metric': '{m}', 'value': {m}}}" for m in REPORT_METRICS)}],
                                    recursive := true) FROM r WHERE model IN ('GBT', 'RF'))
SELECT model, metric, avg(value) FILTER (WHERE variant = 'wind') AS wind_value,
       avg(value) FILTER (WHERE variant = 'raw') AS raw_value,
       avg(value) FILTER (WHERE variant = 'wind') - avg(value) FILTER (WHERE variant = 'raw') AS delta
FROM l GROUP BY ALL
"""

IMPORTANCE_RANKING_SQL = f"""
WITH d AS (SELECT doc_path, body ->> '$.variant' AS variant, json_extract(body, '$.feature_importances') AS fi
           FROM (SELECT * FROM run_documents WHERE kind = 'model_eval' AND json_valid(body))
           WHERE json_type(body) = 'OBJECT'),
m AS (SELECT doc_path, variant, unnest(json_keys(fi)) AS model, fi FROM d WHERE json_type(fi) = 'OBJECT'),
f AS (SELECT doc_path, variant, model, unnest(json_keys(json_extract(fi, '$."' || model || '"'))) AS feature, fi FROM m),
w AS (SELECT variant, model, feature,
             CAST(json_extract(fi, '$."' || model || '"."' || feature || '"') AS DOUBLE) AS weight FROM f),
a AS (SELECT variant, model, feature, avg(weight) AS importance FROM w GROUP BY ALL)
SELECT variant, model, feature, importance,
       CAST(row_number() OVER (PARTITION BY variant, model ORDER BY importance DESC, feature) AS INTEGER) AS rank,
       CASE {" ".join(f"WHEN feature = '{k}' THEN '{v}'" for k, v in FEATURE_GROUPS.items())} ELSE 'other' END AS feature_group
FROM a
"""
