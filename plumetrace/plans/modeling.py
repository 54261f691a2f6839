"""Classifiers of the emission source: source-level split, class weights, Spark ML pipelines
(gradient-boosted trees, random forest, scaled logistic regression), test metrics, saved models,
scoring at scale, label ablation and the five-stage timed run.

Training is ``pyspark.ml``: tree learners aggregate split statistics across executors; the
driver only holds model parameters. Metrics come from the DataFrame operators in
``operators.metrics`` over a persisted prediction table.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import RobustScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.operators import metrics as M
from plumetrace.operators import splits as S
from plumetrace.operators.stats import approx_quantiles
from plumetrace.plans import evaluation as E
from plumetrace.plans import labelling as L
from plumetrace.plans.reports import ablation_from_rows
from plumetrace.session import attach_scalars, path_exists, read_table, shared_dir, stored, work_path

FEATURES = {
    "wind": ["so2_no2_ratio", "vcd_height_ratio", "aerosol_index", "wind_corrected_dist_km", "raw_dist_km",
             "wind_speed", "wind_x_ratio", "cloud_fraction", "solar_zenith_angle", "sensor_zenith_angle",
             "surface_altitude", "hour_sin", "hour_cos"],
    "raw": ["so2_no2_ratio", "vcd_height_ratio", "aerosol_index", "raw_pixel_dist_km", "raw_dist_km",
            "wind_speed", "wind_x_ratio", "cloud_fraction", "solar_zenith_angle", "sensor_zenith_angle",
            "surface_altitude", "hour_sin", "hour_cos"],
}
MODELS = {"wind": ["GBT", "RF", "LR"], "raw": ["GBT", "RF"]}
# Heavy-tailed inputs of the logistic regression get median / IQR scaling, the others mean / std.
ROBUST_INPUTS = {"wind": ["so2_no2_ratio", "wind_x_ratio", "aerosol_index", "surface_altitude", "wind_corrected_dist_km"],
                 "raw": ["so2_no2_ratio", "wind_x_ratio", "aerosol_index", "surface_altitude", "raw_pixel_dist_km"]}
METRIC_COLUMNS = ["model", "auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall", "tn", "fp", "fn", "tp",
                  "specificity", "mcc", "train_time_s"]
THRESHOLD = 0.5
# Training rows per partition: enough tasks for the tree learners to aggregate in parallel,
# few enough that per-task overhead of each boosting round stays small.
ROWS_PER_TRAIN_PARTITION = 50_000
# Boosting runs about a thousand short stages, and every task of a deep forest level sends statistics of all its
# nodes. So larger tables get larger partitions first, and only more of them once these are full.
TRAIN_PARTITIONS = 24
MOST_ROWS_PER_TRAIN_PARTITION = 1_000_000


@dataclass(frozen=True)
class ModelParams:
    gbt_rounds: int = 100
    gbt_depth: int = 5
    gbt_step: float = 0.1
    gbt_subsample: float = 0.8
    rf_trees: int = 100
    rf_depth: int = 10
    lr_iterations: int = 100
    lr_l2: float = 0.01
    seed: int = 42


def raw_model_frame(features_raw: DataFrame) -> DataFrame:
    """Raw-variant features winsorised, with cyclic hour, as doubles (label and name kept)."""
    w = E.winsorise(features_raw, E.HEAVY_TAILED["raw"]).withColumn("raw_dist_km", F.log1p("raw_dist_km"))
    w = E.with_cyclic_hour(w)
    return w.select("nearest_source_name", *[F.col(c).cast("double").alias(c) for c in FEATURES["raw"]],
                    F.col("source_elevation_m").cast("double").alias("source_elevation_m"), "label")


def model_frame(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    inputs = L.Inputs.load(spark, data_dir)
    if variant == "wind":
        return E.to_model_frame(L.labelled_features(inputs, "wind"))
    return raw_model_frame(L.labelled_features(inputs, "raw"))


def aerosol_median(train: DataFrame) -> DataFrame:
    """One row with the value that stands for a missing aerosol index."""
    return approx_quantiles(train, ["aerosol_index"], [0.5]).select(F.col("aerosol_index")[0].alias("__median"))


def complete_rows(df: DataFrame, features: list[str], median: DataFrame) -> DataFrame:
    """Rows that hold all ``features`` once a missing aerosol index has been filled."""
    df = attach_scalars(df, median).withColumn("aerosol_index", F.coalesce("aerosol_index", "__median")).drop("__median")
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return df.where(complete)


def prepare(frame: DataFrame, features: list[str], split: str = "source") -> tuple[DataFrame, DataFrame]:
    """(train, test): split, class weights and aerosol median from train, rows with null features dropped."""
    sided = S.source_group_split(frame) if split == "source" else S.stratified_split(frame)
    train_all = sided.where(F.col("side") == "train").drop("side")
    test_all = sided.where(F.col("side") == "test").drop("side")
    weights = E.class_weight_table(train_all).select("label", F.col("weight").alias("class_weight"))
    median = aerosol_median(train_all)

    def finish(df: DataFrame) -> DataFrame:
        return complete_rows(df, features, median).join(F.broadcast(weights), "label", "left")

    return finish(train_all), finish(test_all)


def training_partitions(n_rows: int) -> int:
    """Partitions of a training table; they depend on its rows only, never on the cluster."""
    parts = max(1, -(-n_rows // ROWS_PER_TRAIN_PARTITION))
    if parts <= TRAIN_PARTITIONS:
        return parts
    return TRAIN_PARTITIONS * -(-n_rows // (TRAIN_PARTITIONS * MOST_ROWS_PER_TRAIN_PARTITION))


def training_layout(train: DataFrame) -> DataFrame:
    """Checkpointed training rows in a layout fixed by their content.

    Rows are hash-partitioned on all columns and sorted within partitions, so seeded row
    sampling (GBT subsampling, RF bootstrap) gives the same model for the same input on any
    cluster; the partition count follows the row count. The checkpoint keeps the plan of the rows, with
    all its metrics, out of the thousands of tasks that train on them.
    """
    shared_dir(train.sparkSession)
    key = F.xxhash64(*train.columns)
    laid = train.repartition(training_partitions(train.count()), key).sortWithinPartitions(key, *train.columns)
    return laid.checkpoint(eager=True)


def estimator(name: str, variant: str, features: list[str], params: ModelParams) -> Pipeline:
    """Spark ML pipeline of one model; all models are weighted by class_weight."""
    if name == "GBT":
        clf = GBTClassifier(featuresCol="features", labelCol="label", weightCol="class_weight",
                            maxIter=params.gbt_rounds, maxDepth=params.gbt_depth, stepSize=params.gbt_step,
                            subsamplingRate=params.gbt_subsample, seed=params.seed)
        return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), clf])
    if name == "RF":
        # Rows keep their node of each tree, instead of walking down all trees again at every level. A few levels
        # need no checkpoint of these.
        clf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="class_weight",
                                     numTrees=params.rf_trees, maxDepth=params.rf_depth, seed=params.seed,
                                     cacheNodeIds=True, checkpointInterval=-1)
        return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), clf])
    robust = [c for c in ROBUST_INPUTS[variant] if c in features]
    standard = [c for c in features if c not in robust]
    stages = [VectorAssembler(inputCols=robust, outputCol="robust_in"),
              RobustScaler(inputCol="robust_in", outputCol="robust_out", withCentering=True, withScaling=True),
              VectorAssembler(inputCols=standard, outputCol="standard_in"),
              StandardScaler(inputCol="standard_in", outputCol="standard_out", withMean=True, withStd=True),
              VectorAssembler(inputCols=["robust_out", "standard_out"], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", weightCol="class_weight",
                                 maxIter=params.lr_iterations, regParam=params.lr_l2, elasticNetParam=0.0,
                                 family="binomial")]
    return Pipeline(stages=stages)


def fit(name: str, variant: str, features: list[str], train: DataFrame, params: ModelParams, path: str) -> tuple[PipelineModel, float]:
    """Fit a model and save it under ``path``, in place of an earlier one; returns it with its training time.

    The model is read back before use: a saved model carries no training summary, whose link to the
    session would otherwise be shipped with every scoring task (and fails to serialize once the session
    has recorded observations).
    """
    started = time.perf_counter()
    model = estimator(name, variant, features, params).fit(train)
    seconds = time.perf_counter() - started
    model.write().overwrite().save(path)
    return PipelineModel.load(path), seconds


def fit_all(names: list[str], variant: str, features: list[str], train: DataFrame, params: ModelParams,
            out_dir: str) -> dict[str, tuple[PipelineModel, float]]:
    """``fit`` for each model, side by side: one model's short stages leave room for another's long ones.

    The training times are those of models that share the cluster.
    """
    with ThreadPoolExecutor(len(names)) as pool:
        return dict(zip(names, pool.map(lambda name: fit(name, variant, features, train, params, f"{out_dir}/{name}"), names)))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """nearest_source_name, label, probability of label 1 and prediction at the 0.5 threshold."""
    out = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return out.select("nearest_source_name", "label", p1.alias("probability"),
                      F.when(p1 > THRESHOLD, 1).otherwise(0).alias("prediction"))


def test_metrics(pred: DataFrame, name: str, train_time: float) -> DataFrame:
    """One row of metrics of a scored test set (unweighted)."""
    counts = M.confusion(pred)
    thr = M.threshold_metrics(counts)
    roc = M.auc_roc(pred, score="probability")
    pr = M.auc_pr(pred, score="probability")
    row = attach_scalars(attach_scalars(attach_scalars(counts, thr), roc), pr)
    return row.select(F.lit(name).alias("model"), "auc_roc", "auc_pr", "accuracy", "f1", "precision", "recall",
                      "tn", "fp", "fn", "tp", "specificity", "mcc", F.lit(float(train_time)).alias("train_time_s"))


def importances(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    values = model.stages[-1].featureImportances.toArray()
    return [(f, float(values[i])) for i, f in enumerate(features)]


def classify(spark: SparkSession, frame: DataFrame, variant: str, models: list[str], params: ModelParams,
             out_dir: str, split: str = "source", features: list[str] | None = None) -> DataFrame:
    """Fit each model on train, score test, return one metrics row per model.

    All metrics are null when no complete row is left to train on.

    Writes ``out_dir``/metrics (one JSON document with per-model metrics, importances and
    training times) and the fitted models under ``out_dir``/models.
    """
    features = features or FEATURES[variant]
    # The split, class weights, median and both sides all read the frame: it is computed once. Tasks over a cached
    # frame would each report back the metrics of the whole plan that made it; those over a stored one carry no plan.
    frame = stored(frame, "model_frame")
    train, test = prepare(frame, features, split)
    train = training_layout(train)
    if train.isEmpty():
        return spark.createDataFrame([(name, *[None] * (len(METRIC_COLUMNS) - 1)) for name in models], metrics_schema())
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    rows, imps = [], {}
    for name, (model, seconds) in fit_all(models, variant, features, train, params, f"{out_dir}/models").items():
        pred = score(model, test).persist(StorageLevel.MEMORY_AND_DISK)
        rows.append(test_metrics(pred, name, seconds).first())
        pred.unpersist()
        if name in ("GBT", "RF"):
            imps[name] = dict(importances(model, features))
    test.unpersist()
    result = spark.createDataFrame(rows, metrics_schema())
    doc = {"variant": variant, "split": split,
           "models": [r.asDict() for r in rows], "feature_importances": imps}
    spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/metrics")
    return result


def metrics_schema() -> str:
    return ("model string, auc_roc double, auc_pr double, accuracy double, f1 double, precision double, "
            "recall double, tn bigint, fp bigint, fn bigint, tp bigint, specificity double, mcc double, "
            "train_time_s double")


# ---------------------------------------------------------------- queries (spark, data_dir)

def _out(spark: SparkSession, data_dir: str, variant: str) -> str:
    return work_path(spark, f"classify_{variant}", data_dir)


def classify_wind(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """GBT, RF and LR on wind-corrected features with a source-level split: test metrics per model."""
    return classify(spark, model_frame(spark, data_dir, "wind"), "wind", MODELS["wind"], params,
                    _out(spark, data_dir, "wind"))


def classify_raw(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """GBT and RF on raw-pixel-distance features with a source-level split: test metrics per model."""
    return classify(spark, model_frame(spark, data_dir, "raw"), "raw", MODELS["raw"], params,
                    _out(spark, data_dir, "raw"))


def _train_and_score(spark: SparkSession, data_dir: str, name: str, params: ModelParams) -> DataFrame:
    frame = stored(model_frame(spark, data_dir, "wind"), "model_frame")
    train, test = prepare(frame, FEATURES["wind"])
    model, _ = fit(name, "wind", FEATURES["wind"], training_layout(train), params,
                           f"{_out(spark, data_dir, 'wind')}/models/{name}")
    return score(model, test)


def train_gbt_classifier(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """Weighted gradient-boosted trees fitted on the train sources; every test row scored."""
    return _train_and_score(spark, data_dir, "GBT", params)


def train_rf_classifier(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """Weighted random forest fitted on the train sources; every test row scored."""
    return _train_and_score(spark, data_dir, "RF", params)


def train_lr_classifier(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """Weighted, scaled logistic regression fitted on the train sources; every test row scored."""
    return _train_and_score(spark, data_dir, "LR", params)


def saved_classifier(spark: SparkSession, data_dir: str, train: DataFrame, params: ModelParams) -> PipelineModel:
    """The GBT model saved by ``train_gbt_classifier``; without one it is trained on ``train`` first."""
    path = f"{_out(spark, data_dir, 'wind')}/models/GBT"
    if path_exists(spark, path):
        return PipelineModel.load(path)
    return fit("GBT", "wind", FEATURES["wind"], training_layout(train), params, path)[0]


def predict_pixels(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """The GBT model saved by ``train_gbt_classifier`` applied to every labelled pair, both split sides.

    Missing aerosol values get the median of the train side. Without a saved model one is trained first.
    """
    frame = stored(model_frame(spark, data_dir, "wind"), "model_frame")
    train, test = prepare(frame, FEATURES["wind"])
    return score(saved_classifier(spark, data_dir, train, params), train.unionByName(test))


def feature_importances(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """Importance and rank of each feature in the GBT and RF models of the wind-corrected variant."""
    frame = stored(model_frame(spark, data_dir, "wind"), "model_frame")
    train, _ = prepare(frame, FEATURES["wind"])
    train = training_layout(train)
    rows = []
    fitted = fit_all(["GBT", "RF"], "wind", FEATURES["wind"], train, params, f"{_out(spark, data_dir, 'wind')}/models")
    for name, (model, _) in fitted.items():
        ranked = sorted(importances(model, FEATURES["wind"]), key=lambda fi: (-fi[1], fi[0]))
        rows += [(name, f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def label_ablation_run(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams()) -> DataFrame:
    """Tree models on both label variants: each test metric with wind and raw labels and the change."""
    variants = ("wind", "raw")
    frames = [model_frame(spark, data_dir, v) for v in variants]
    places = [_out(spark, data_dir, f"ablation_{v}") for v in variants]
    with ThreadPoolExecutor(len(variants)) as pool:
        wind, raw = pool.map(lambda frame, v, out: classify(spark, frame, v, ["GBT", "RF"], params, out).withColumn("variant", F.lit(v)),
                             frames, variants, places)
    return ablation_from_rows(wind.unionByName(raw))


def timed_run(spark: SparkSession, data_dir: str, experiment: str = "strong", n_workers: int = 1,
              n_days: int | None = None, params: ModelParams = ModelParams(), out_path: str | None = None) -> DataFrame:
    """The label-and-train job as five timed stages over the first ``n_days`` dates of pixels."""
    started = time.perf_counter()
    timings = {}

    def stage(name: str, fn):
        t = time.perf_counter()
        value = fn()
        timings[name] = time.perf_counter() - t
        return value

    def load():
        inputs = L.Inputs.load(spark, data_dir)
        dates = [r[0] for r in inputs.pixels.select("date").distinct().orderBy("date").collect()]
        chosen = dates[:n_days] if n_days else dates
        keep = F.col("date").isin(chosen)
        inputs = L.Inputs(inputs.pixels.where(keep), inputs.wind.where(keep), inputs.sources)
        c = inputs.pixels.agg(F.count_if(F.col("product") == "SO2").alias("so2"),
                              F.count_if(F.col("product") == "NO2").alias("no2")).first()
        era5 = inputs.wind.count()
        return inputs, len(chosen), {"so2_input_rows": c["so2"], "no2_input_rows": c["no2"], "era5_input_rows": era5}

    inputs, days, counts = stage("stage1_data_load", load)
    counts["coloc_rows"] = stage("stage2_colocation", lambda: L.coloc_count(inputs))
    counts["era5_joined_rows"] = stage("stage3_era5_join", lambda: L.coloc_count(inputs, with_wind=True))

    def labelling():
        lab = {r["label"]: r["rows"] for r in L.label_class_counts(inputs, "wind").collect()}
        return {"labelled_rows": sum(lab.values()), "volcanic_rows": lab.get(1, 0), "industrial_rows": lab.get(0, 0)}

    counts.update(stage("stage4_labelling", labelling))

    def gbt():
        frame = E.to_model_frame(L.labelled_features(inputs, "wind"))
        feats = FEATURES["wind"] + ["source_elevation_m"]
        m = classify(spark, frame, "wind", ["GBT"], params, f"{out_path}_work", split="row", features=feats).first()
        return {"auc_roc": m["auc_roc"], "f1": m["f1"]}

    scores = stage("stage5_gbt", gbt)
    total = time.perf_counter() - started
    row = {"experiment": experiment, "n_workers": n_workers, "n_days": days, "total_elapsed_s": total,
           **timings, **counts, **scores}
    doc = {"experiment": experiment, "n_workers": n_workers, "n_days": days, "total_elapsed_s": total,
           "timings": timings, "metrics": {**counts, **scores}}
    if out_path is not None:
        spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.mode("overwrite").text(out_path)
    schema = ("experiment string, n_workers int, n_days int, total_elapsed_s double, stage1_data_load double, "
              "stage2_colocation double, stage3_era5_join double, stage4_labelling double, stage5_gbt double, "
              "so2_input_rows bigint, no2_input_rows bigint, era5_input_rows bigint, coloc_rows bigint, "
              "era5_joined_rows bigint, labelled_rows bigint, volcanic_rows bigint, industrial_rows bigint, "
              "auc_roc double, f1 double")
    names = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(row[n] for n in names)], schema)


def timed_scaling_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-stage timed run over all dates, with its run-result document written."""
    n_workers = spark.sparkContext.defaultParallelism
    return timed_run(spark, data_dir, "strong", n_workers, None,
                     out_path=work_path(spark, "timed_scaling_run", data_dir))


def weak_scaling_run(spark: SparkSession, data_dir: str, params: ModelParams = ModelParams(),
                     configurations: tuple[tuple[int, int], ...] = ((2, 1), (4, 2), (8, 4), (16, 8))) -> DataFrame:
    """The timed run on growing numbers of days, compared with the run of the fewest workers.

    A configuration is (n_workers, n_days); the first only labels the run, which uses the cluster it is given.
    Each one writes its run document in place of its earlier one.
    """
    out = work_path(spark, "weak_scaling_run", data_dir)
    runs = []
    for n_workers, n_days in configurations:
        found = timed_run(spark, data_dir, "weak_scaling", n_workers, n_days, params, f"{out}/{n_workers}w_{n_days}d")
        runs.append(found.withColumn("n_days", F.lit(n_days)))
    schema = runs[0].schema.add("normalised", "double").add("degradation_pct", "double")
    rows = [run.first() for run in runs]
    base = min(rows, key=lambda row: row["n_workers"])["total_elapsed_s"]
    return spark.createDataFrame([(*row, row["total_elapsed_s"] / base, (row["total_elapsed_s"] - base) / base * 100) for row in rows], schema)
