"""Reports over the labelled feature table and preparation of the model frame.

Covers feature summaries, per-source inventories, class weights, metrics of a stand-in score
(the height ratio, useful as a baseline against the trained models), the model frame with its
cyclic hour and clipping, quantiles, winsorising, splits, imputation and scaling.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumetrace.operators import metrics as M
from plumetrace.operators import splits as S
from plumetrace.operators.stats import approx_quantiles, describe
from plumetrace.plans.labelling import Inputs, features_sql, labelled_features
from plumetrace.session import attach_scalars, stored

# Fixed clipping bounds of the model frame (outlier bounds of the wind-corrected features).
CLIP_BOUNDS = {"so2_no2_ratio": (-376.52, 373.76), "wind_x_ratio": (-1967.43, 2141.78),
               "raw_dist_km": (43.05, 1407.26)}
HEAVY_TAILED = {"wind": ["so2_no2_ratio", "wind_x_ratio", "raw_dist_km"],
                "raw": ["so2_no2_ratio", "wind_x_ratio", "raw_pixel_dist_km"]}
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
ROBUST_COLUMNS = ["so2_no2_ratio", "wind_x_ratio", "aerosol_index", "surface_altitude", "wind_corrected_dist_km"]
STANDARD_COLUMNS = ["vcd_height_ratio", "wind_speed", "cloud_fraction", "solar_zenith_angle",
                    "sensor_zenith_angle", "raw_dist_km", "hour_sin", "hour_cos"]
MODEL_FRAME_COLUMNS = ["nearest_source_name", "so2_no2_ratio", "vcd_height_ratio", "aerosol_index",
                       "wind_corrected_dist_km", "raw_dist_km", "source_elevation_m", "wind_speed",
                       "wind_x_ratio", "cloud_fraction", "solar_zenith_angle", "sensor_zenith_angle",
                       "surface_altitude", "hour_sin", "hour_cos", "label"]
# Stand-in classifier: the SO2 height ratio thresholded at this value.
STAND_IN_THRESHOLD = 0.45


def _features(spark: SparkSession, data_dir: str, variant: str = "wind", keep=()) -> DataFrame:
    return labelled_features(Inputs.load(spark, data_dir), variant, keep)


def _features_once(spark: SparkSession, data_dir: str, variant: str = "wind") -> DataFrame:
    """The feature table for reports that go through it several times; the labelling job runs once."""
    return stored(_features(spark, data_dir, variant), "features")


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "nearest_source_name"]


# ---------------------------------------------------------------- feature table reports

def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column of the feature table."""
    df = _features(spark, data_dir)
    return describe(df, numeric_columns(df))


def inventory(df: DataFrame) -> DataFrame:
    """Per (source, label): rows, share of all rows and rank within the label by rows."""
    per = df.groupBy("nearest_source_name", "label").agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    w = Window.partitionBy("label").orderBy(F.col("rows").desc(), "nearest_source_name")
    out = attach_scalars(per, total)
    return out.select("nearest_source_name", "label", "rows",
                      (F.col("rows") / F.col("__total")).cast("double").alias("share"),
                      F.row_number().over(w).alias("rank_in_class"))


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled source: class, feature rows, share and rank within the class."""
    return inventory(_features_once(spark, data_dir))


def source_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day: labelled pairs attributed to it and their mean ratio, distance, wind."""
    df = _features(spark, data_dir, keep=("date",))
    return df.groupBy("nearest_source_name", "date", "label").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("so2_no2_ratio").alias("mean_so2_no2_ratio"),
        F.avg(F.col("wind_corrected_dist_km").cast("double")).alias("mean_wind_corrected_dist_km"),
        F.avg("wind_speed").alias("mean_wind_speed"))


def class_weight_table(df: DataFrame, label: str = "label") -> DataFrame:
    """label 0 and 1 with rows and balanced weight total / (2 * rows); 1.0 for an empty class."""
    agg = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    total = F.col("n0") + F.col("n1")
    arr = F.array(*[F.struct(F.lit(k).alias("label"), F.col(f"n{k}").alias("rows"),
                             F.when(F.col(f"n{k}") > 0, total / (F.col(f"n{k}") * 2.0)).otherwise(F.lit(1.0))
                             .cast("double").alias("weight")) for k in (0, 1)])
    return agg.select(F.inline(arr))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the flagship feature table."""
    return class_weight_table(_features(spark, data_dir))


def stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows scored by the height ratio, predicted volcanic at or above the threshold."""
    df = _features(spark, data_dir)
    return df.select("label", F.col("vcd_height_ratio").alias("score"),
                     F.when(F.col("vcd_height_ratio") >= STAND_IN_THRESHOLD, 1).otherwise(0).alias("prediction"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the stand-in prediction."""
    return M.confusion(stand_in_predictions(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision / recall / F1, specificity and MCC of the stand-in prediction."""
    return M.threshold_metrics(M.confusion(stand_in_predictions(spark, data_dir)))


def auc_roc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in score."""
    return M.auc_roc(stand_in_predictions(spark, data_dir))


def auc_pr_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall AUC of the stand-in score."""
    return M.auc_pr(stored(stand_in_predictions(spark, data_dir), "predictions"))


def confusion_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the stand-in prediction, normalised per true label."""
    return M.confusion_normalised(stand_in_predictions(spark, data_dir))


# ---------------------------------------------------------------- model frame

def with_cyclic_hour(df: DataFrame) -> DataFrame:
    angle = F.col("hour_of_day").cast("double") * (2 * math.pi / 24)
    return df.withColumns({"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)})


def clip(c: str, lo: float, hi: float) -> F.Column:
    x = F.col(c).cast("double")
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def to_model_frame(features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Doubles, cyclic hour, fixed clipping, log displacement; month and hour dropped. ``keep`` names columns to carry along."""
    df = with_cyclic_hour(features)
    lo, hi = CLIP_BOUNDS["raw_dist_km"]
    df = df.withColumns({
        "so2_no2_ratio": clip("so2_no2_ratio", *CLIP_BOUNDS["so2_no2_ratio"]),
        "wind_x_ratio": clip("wind_x_ratio", *CLIP_BOUNDS["wind_x_ratio"]),
        "raw_dist_km": F.log1p(clip("raw_dist_km", lo, hi)),
    })
    return df.select(*keep, *[F.col(c) if c in ("nearest_source_name", "label") else F.col(c).cast("double").alias(c)
                              for c in MODEL_FRAME_COLUMNS])


def model_input_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship feature table as the model frame."""
    return to_model_frame(_features(spark, data_dir))


def _model_frame_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_model_frame(_features_once(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """1, 25, 50, 75 and 99 % approximate quantiles of the heavy-tailed columns of both variants."""
    parts = []
    for variant, cols in HEAVY_TAILED.items():
        q = approx_quantiles(_features(spark, data_dir, variant), cols, QUANTILES)
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("quantile"),
                                 F.col(c)[i].alias("value")) for c in cols for i, p in enumerate(QUANTILES)])
        parts.append(q.select(F.lit(variant).alias("variant"), F.inline(arr)))
    return parts[0].unionByName(parts[1])


def winsorise(df: DataFrame, columns: list[str]) -> DataFrame:
    """Clip columns at their own approximate 1 % and 99 % quantiles (nulls stay null)."""
    bounds = approx_quantiles(df, columns, [0.01, 0.99]).select(
        *[F.col(c)[i].alias(f"__{c}_{k}") for c in columns for i, k in enumerate(("lo", "hi"))])
    out = attach_scalars(df, bounds)
    clipped = {}
    for c in columns:
        x = F.col(c)
        v = F.least(F.greatest(x.cast("double"), F.col(f"__{c}_lo")), F.col(f"__{c}_hi"))
        clipped[c] = F.when(x.isNotNull() & F.col(f"__{c}_lo").isNotNull(), v).otherwise(x.cast("double")).cast(
            df.schema[c].dataType)
    return out.withColumns(clipped).select(*df.columns)


def winsorise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-variant features with heavy tails clipped at their 1 / 99 % quantiles, log displacement."""
    df = _features_once(spark, data_dir, "raw")
    out = winsorise(df, HEAVY_TAILED["raw"])
    return out.withColumn("raw_dist_km", F.log1p("raw_dist_km"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level 80/20 split of the model frame within each label."""
    return S.stratified_split(model_input_frame(spark, data_dir))


def source_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-level 80/20 split of the model frame per class."""
    return S.source_group_split(_model_frame_once(spark, data_dir))


def impute_with_median(df: DataFrame, column: str = "aerosol_index", fit: DataFrame | None = None) -> DataFrame:
    """Fill nulls of a column with the approximate median of its known values in ``fit``."""
    med = approx_quantiles(fit if fit is not None else df, [column], [0.5]).select(F.col(column)[0].alias("__median"))
    out = attach_scalars(df, med)
    return out.withColumn(column, F.coalesce(F.col(column), F.col("__median"))).select(*df.columns)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model frame with missing aerosol index filled by the median of the known values."""
    return impute_with_median(_model_frame_once(spark, data_dir))


def robust_scale(df: DataFrame, columns: list[str], fit: DataFrame | None = None) -> DataFrame:
    """(x - median) / IQR per column (x - median when the IQR is 0), statistics from ``fit``."""
    q = approx_quantiles(fit if fit is not None else df, columns, [0.25, 0.5, 0.75])
    out = attach_scalars(df, q.select(*[F.col(c).alias(f"__q_{c}") for c in columns]))
    scaled = {}
    for c in columns:
        q25, q50, q75 = (F.col(f"__q_{c}")[i] for i in range(3))
        iqr = q75 - q25
        scaled[c] = F.when(iqr != 0, (F.col(c) - q50) / iqr).otherwise(F.col(c) - q50)
    return out.withColumns(scaled).select(*df.columns)


def robust_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed model frame with heavy-tailed columns centred on the median and scaled by the IQR."""
    return robust_scale(impute_median(spark, data_dir), ROBUST_COLUMNS)


def standard_scale(df: DataFrame, columns: list[str], fit: DataFrame | None = None) -> DataFrame:
    """(x - mean) / sample std per column (x - mean when the std is 0 or undefined)."""
    src = fit if fit is not None else df
    stats = src.agg(*[F.avg(c).alias(f"__m_{c}") for c in columns], *[F.stddev_samp(c).alias(f"__s_{c}") for c in columns])
    out = attach_scalars(df, stats)
    scaled = {c: F.when(F.col(f"__s_{c}").isNotNull() & (F.col(f"__s_{c}") != 0),
                        (F.col(c) - F.col(f"__m_{c}")) / F.col(f"__s_{c}")).otherwise(F.col(c) - F.col(f"__m_{c}"))
              for c in columns}
    return out.withColumns(scaled).select(*df.columns)


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-frame rows complete in the well-behaved columns, standardised to zero mean, unit std."""
    frame = _model_frame_once(spark, data_dir)
    kept = frame.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in STANDARD_COLUMNS]))
    return standard_scale(kept, STANDARD_COLUMNS)


# ------------------------------------------------- reference SQL (DuckDB, over the raw tables)

_FEATURES_SQL = f"SELECT * FROM ({features_sql('wind')})"
_FEATURE_NUMERIC = ["so2_no2_ratio", "vcd_height_ratio", "aerosol_index", "wind_corrected_dist_km", "raw_dist_km",
                    "source_elevation_m", "wind_speed", "wind_x_ratio", "cloud_fraction", "solar_zenith_angle",
                    "sensor_zenith_angle", "surface_altitude", "month", "hour_of_day", "label"]

DESCRIBE_FEATURES_SQL = f"WITH feat AS ({_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM feat"
    for c in _FEATURE_NUMERIC)

SOURCE_INVENTORY_SQL = f"""
WITH feat AS ({_FEATURES_SQL}),
per AS (SELECT nearest_source_name, label, count(*) AS rows FROM feat GROUP BY ALL)
SELECT nearest_source_name, label, CAST(rows AS BIGINT) AS rows, rows / (SELECT count(*) FROM feat) AS share,
       CAST(row_number() OVER (PARTITION BY label ORDER BY rows DESC, nearest_source_name) AS INTEGER) AS rank_in_class
FROM per
"""

SOURCE_DAILY_ACTIVITY_SQL = f"""
SELECT nearest_source_name, date, label, CAST(count(*) AS BIGINT) AS n_pairs, avg(so2_no2_ratio) AS mean_so2_no2_ratio,
       avg(CAST(wind_corrected_dist_km AS DOUBLE)) AS mean_wind_corrected_dist_km, avg(wind_speed) AS mean_wind_speed
FROM ({_FEATURES_SQL}) GROUP BY ALL
"""

CLASS_WEIGHTS_SQL = f"""
WITH feat AS ({_FEATURES_SQL}), l AS (SELECT unnest([0, 1]) AS label),
c AS (SELECT l.label, count(f.label) AS rows FROM l LEFT JOIN feat f ON f.label = l.label GROUP BY l.label)
SELECT label, CAST(rows AS BIGINT) AS rows,
       CASE WHEN rows > 0 THEN (SELECT count(*) FROM feat) / (2.0 * rows) ELSE 1.0 END::DOUBLE AS weight
FROM c
"""

_PRED_SQL = f"""
pred AS (SELECT label, vcd_height_ratio AS score, CASE WHEN vcd_height_ratio >= 0.45 THEN 1 ELSE 0 END AS prediction
         FROM ({_FEATURES_SQL})),
cm AS (SELECT CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
              CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
              CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
              CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp FROM pred)
"""

CONFUSION_MATRIX_SQL = f"WITH {_PRED_SQL} SELECT * FROM cm"

THRESHOLD_METRICS_SQL = f"""
WITH {_PRED_SQL},
d AS (SELECT tn::DOUBLE AS tn, fp::DOUBLE AS fp, fn::DOUBLE AS fn, tp::DOUBLE AS tp,
             (tn + fp + fn + tp)::DOUBLE AS n, (tn + fp)::DOUBLE AS n0, (fn + tp)::DOUBLE AS n1 FROM cm),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN n1 > 0 THEN tp / n1 ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN n0 > 0 THEN tn / n0 ELSE 0 END AS r0 FROM d),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
             CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0 FROM p)
SELECT CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
       CASE WHEN n > 0 THEN (n0 * p0 + n1 * p1) / n END AS precision,
       CASE WHEN n > 0 THEN (n0 * r0 + n1 * r1) / n END AS recall,
       CASE WHEN n > 0 THEN (n0 * f1_0 + n1 * f1_1) / n END AS f1,
       CASE WHEN n > 0 THEN (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END) END AS specificity,
       CASE WHEN n > 0 THEN (CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END) END AS mcc
FROM f
"""

_SCORE_COUNTS_SQL = """
c AS (SELECT CAST(score AS DOUBLE) AS s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM pred WHERE score IS NOT NULL GROUP BY 1)
"""

AUC_ROC_EXACT_SQL = f"""
WITH {_PRED_SQL}, {_SCORE_COUNTS_SQL},
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END
       ::DOUBLE AS auc_roc
FROM r
"""

AUC_PR_EXACT_SQL = f"""
WITH {_PRED_SQL}, {_SCORE_COUNTS_SQL},
r AS (SELECT s, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, (SELECT sum(pos) FROM c) AS p FROM c
      WINDOW w AS (ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
pts AS (SELECT s, tp / p::DOUBLE AS recall, tp / (tp + fp)::DOUBLE AS prec, p FROM r),
seg AS (SELECT recall, prec, coalesce(lag(recall) OVER (ORDER BY s DESC), 0) AS r0,
               coalesce(lag(prec) OVER (ORDER BY s DESC), prec) AS p0, p FROM pts)
SELECT CASE WHEN max(p) > 0 THEN sum((recall - r0) * (prec + p0) / 2) END::DOUBLE AS auc_pr FROM seg
"""

CONFUSION_NORMALISED_SQL = f"""
WITH {_PRED_SQL},
cells AS (SELECT 0 AS label, 0 AS prediction, tn AS rows, tn + fp AS n FROM cm UNION ALL
          SELECT 0, 1, fp, tn + fp FROM cm UNION ALL SELECT 1, 0, fn, fn + tp FROM cm UNION ALL
          SELECT 1, 1, tp, fn + tp FROM cm)
SELECT label, prediction, rows, CASE WHEN n > 0 THEN rows / n END::DOUBLE AS share FROM cells
"""

MODEL_INPUT_FRAME_SQL = f"""
SELECT nearest_source_name,
       CASE WHEN so2_no2_ratio IS NOT NULL THEN least(greatest(so2_no2_ratio, -376.52), 373.76) END AS so2_no2_ratio,
       vcd_height_ratio, CAST(aerosol_index AS DOUBLE) AS aerosol_index,
       CAST(wind_corrected_dist_km AS DOUBLE) AS wind_corrected_dist_km,
       ln(1 + least(greatest(raw_dist_km, 43.05), 1407.26)) AS raw_dist_km,
       CAST(source_elevation_m AS DOUBLE) AS source_elevation_m, wind_speed,
       CASE WHEN wind_x_ratio IS NOT NULL THEN least(greatest(wind_x_ratio, -1967.43), 2141.78) END AS wind_x_ratio,
       CAST(cloud_fraction AS DOUBLE) AS cloud_fraction, CAST(solar_zenith_angle AS DOUBLE) AS solar_zenith_angle,
       CAST(sensor_zenith_angle AS DOUBLE) AS sensor_zenith_angle, CAST(surface_altitude AS DOUBLE) AS surface_altitude,
       sin(hour_of_day * 2 * pi() / 24) AS hour_sin, cos(hour_of_day * 2 * pi() / 24) AS hour_cos, label
FROM ({_FEATURES_SQL})
"""

STANDARD_SCALE_FEATURES_SQL = f"""
WITH m AS ({MODEL_INPUT_FRAME_SQL}),
k AS (SELECT * FROM m WHERE {" AND ".join(f"{c} IS NOT NULL" for c in STANDARD_COLUMNS)}),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in STANDARD_COLUMNS)} FROM k)
SELECT {", ".join(
    f"CASE WHEN s_{c} IS NOT NULL AND s_{c} <> 0 THEN ({c} - m_{c}) / s_{c} ELSE {c} - m_{c} END AS {c}"
    if c in STANDARD_COLUMNS else c for c in MODEL_FRAME_COLUMNS)}
FROM k, st
"""
