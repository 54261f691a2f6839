"""The labelling job: quality-masked SO2 pixels, wind back-trajectories, nearest catalogue source,
SO2-NO2 pairs and the feature table the classifiers train on.

Order of work. The nearest-source lookup and every filter that depends only on the SO2 pixel
run *before* the SO2-NO2 pair join: left joins with row-local expressions commute, and the
pair join multiplies rows, so the expensive steps see each SO2 pixel once and the shuffle of
the pair join carries only labelled pixels. Stage counts are computed from per-cell NO2
counts, so monitoring never materialises the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumetrace.functions.geo import planar_displacement_km
from plumetrace.functions.ratios import is_null_or_nan, safe_ratio
from plumetrace.operators.by_date import content_marks, follow_input
from plumetrace.operators.catalogue import clean_catalogue
from plumetrace.operators.colocate import (CELL_KEYS, SO2_COLUMNS, colocate_pairs, no2_cell_stats,
                                           with_cells)
from plumetrace.operators.nearest import nearest_source, sources_within
from plumetrace.operators.quality import quality_mask
from plumetrace.operators.wind import attach_wind, with_back_trajectory
from plumetrace.session import attach_scalars, on_dates, read_table, work_path

# Pixels are labelled only when their nearest source is at most this far (km).
LABEL_RADIUS_KM = 150.0
# Search radius: a hair above the label radius, because the label test compares the distance
# after rounding it to float, as stored in the feature table.
_SEARCH_RADIUS_KM = LABEL_RADIUS_KM + 1e-5

FEATURE_COLUMNS = {
    "wind": ["nearest_source_name", "so2_no2_ratio", "vcd_height_ratio", "aerosol_index",
             "wind_corrected_dist_km", "raw_dist_km", "source_elevation_m", "wind_speed",
             "wind_x_ratio", "cloud_fraction", "solar_zenith_angle", "sensor_zenith_angle",
             "surface_altitude", "month", "hour_of_day", "label"],
    "raw": ["nearest_source_name", "so2_no2_ratio", "vcd_height_ratio", "aerosol_index",
            "raw_pixel_dist_km", "raw_dist_km", "source_elevation_m", "wind_speed",
            "wind_x_ratio", "cloud_fraction", "solar_zenith_angle", "sensor_zenith_angle",
            "surface_altitude", "month", "hour_of_day", "label"],
}
DIST_COLUMN = {"wind": "wind_corrected_dist_km", "raw": "raw_pixel_dist_km"}
_FEATURE_TYPES = {"nearest_source_name": "string", "so2_no2_ratio": "double", "vcd_height_ratio": "double",
                  "aerosol_index": "float", "wind_corrected_dist_km": "float", "raw_pixel_dist_km": "float",
                  "raw_dist_km": "double", "source_elevation_m": "int", "wind_speed": "double",
                  "wind_x_ratio": "double", "cloud_fraction": "float", "solar_zenith_angle": "float",
                  "sensor_zenith_angle": "float", "surface_altitude": "float", "month": "int",
                  "hour_of_day": "int", "label": "int"}
FEATURE_SCHEMA = {v: ", ".join(f"{c} {_FEATURE_TYPES[c]}" for c in cols) for v, cols in FEATURE_COLUMNS.items()}


@dataclass
class Inputs:
    pixels: DataFrame
    wind: DataFrame
    sources: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(read_table(spark, data_dir, "pixels"), read_table(spark, data_dir, "wind"),
                   read_table(spark, data_dir, "emission_sources"))


def masked_by_product(pixels: DataFrame) -> tuple[DataFrame, DataFrame]:
    masked = quality_mask(pixels)
    return masked.where(F.col("product") == "SO2"), masked.where(F.col("product") == "NO2")


def so2_trajectories(so2_masked: DataFrame, wind: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """SO2 pixel columns (and those that ``keep`` names) plus u/v wind, wind_speed, source_lat, source_lon."""
    return with_back_trajectory(attach_wind(so2_masked.select(*SO2_COLUMNS, *keep), wind))


def label_pixels(traj: DataFrame, catalogue: DataFrame, variant: str, any_distance: bool = False) -> DataFrame:
    """SO2 trajectories with the nearest cleaned catalogue source within the label radius, or at any distance.

    ``variant`` 'wind' searches from the back-projected position, 'raw' from the pixel itself.
    Adds nearest_source_name, the float distance column of the variant, source_elevation_m,
    label; pixels without a source in range get null name.
    """
    lat, lon = ("source_lat", "source_lon") if variant == "wind" else ("lat", "lon")
    near = nearest_source(traj, catalogue, lat, lon, prefix="near",
                          payload=["elevation_m", "is_volcano"], radius_km=None if any_distance else _SEARCH_RADIUS_KM)
    dist = F.col("near_dist_km").cast("float")
    return (near.withColumn(DIST_COLUMN[variant], F.when(F.lit(any_distance) | (dist <= F.lit(LABEL_RADIUS_KM)), dist))
            .withColumns({
                "nearest_source_name": F.when(F.col(DIST_COLUMN[variant]).isNotNull(), F.col("near_name")),
                "source_elevation_m": F.col("near_elevation_m"),
                "label": F.col("near_is_volcano").cast("int"),
            }).drop("near_name", "near_dist_km", "near_elevation_m", "near_is_volcano"))


def with_pixel_features(labelled: DataFrame) -> DataFrame:
    """Features that depend on the SO2 pixel alone (computed before the pair join)."""
    return labelled.withColumns({
        "vcd_height_ratio": safe_ratio("so2_vcd_7km", "so2_vcd_1km"),
        "raw_dist_km": planar_displacement_km("lat", "lon", "source_lat", "source_lon"),
        "month": F.month("time"),
        "hour_of_day": F.hour("time"),
    })


def label_so2_pixels(so2_masked: DataFrame, wind: DataFrame, catalogue: DataFrame,
                     variant: str = "wind", any_distance: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Masked SO2 pixels with wind, trajectory, label in range (or at any distance) and a usable height ratio."""
    traj = so2_trajectories(so2_masked, wind, keep)
    labelled = with_pixel_features(label_pixels(traj, catalogue, variant, any_distance))
    return labelled.where(F.col(DIST_COLUMN[variant]).isNotNull() & ~is_null_or_nan("vcd_height_ratio"))


def labelled_so2(inputs: Inputs, variant: str = "wind") -> tuple[DataFrame, DataFrame]:
    """(SO2 pixels that carry a label and a usable height ratio, masked NO2 pixels)."""
    so2, no2 = masked_by_product(inputs.pixels)
    return label_so2_pixels(so2, inputs.wind, clean_catalogue(inputs.sources), variant), no2


def pair_features(labelled: DataFrame, no2_masked: DataFrame, variant: str = "wind",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of labelled SO2 pixels paired with the NO2 pixels of their date and cell.

    The NO2 join is inner with a non-zero NO2 column, which is exactly the set of pairs whose
    so2_no2_ratio survives the final null filter.
    """
    pairs = colocate_pairs(labelled, no2_masked.where(F.col("vcd") != 0), how="inner")
    pairs = pairs.withColumn("so2_no2_ratio", safe_ratio("vcd", "no2_vcd"))
    pairs = pairs.withColumn("wind_x_ratio", F.col("wind_speed") * F.col("so2_no2_ratio"))
    out = pairs.where(~is_null_or_nan("so2_no2_ratio"))
    return out.select(*FEATURE_COLUMNS[variant], *keep)


def labelled_features(inputs: Inputs, variant: str = "wind", keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature table of labelled SO2-NO2 pairs for the 'wind' or 'raw' label variant.

    ``keep`` names extra SO2 columns to carry (for example the date).
    """
    labelled, no2 = labelled_so2(inputs, variant)
    return pair_features(labelled, no2, variant, keep)


def write_and_verify(df: DataFrame, path: str, label: str = "label") -> DataFrame:
    """Write a table (replacing earlier output), read it back and check rows, labels and columns.

    Expected counts are observed while writing, so the check costs no extra pass over the input.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("positives"))
    observed.write.mode("overwrite").parquet(path)
    expected = obs.get
    back = df.sparkSession.read.parquet(path)
    got = back.agg(F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("positives")).first()
    if (got["rows"], got["positives"]) != (expected["rows"], expected["positives"]) \
            or len(back.columns) != len(df.columns):
        raise RuntimeError(f"read-back check failed for {path}: wrote {expected}, read {got.asDict()}, "
                           f"columns {len(back.columns)} vs {len(df.columns)}")
    return back


def input_marks(inputs: Inputs) -> DataFrame:
    """(date, input_mark): changes when the date's pixels or winds change, or the catalogue."""
    catalogue = content_marks(inputs.sources.withColumn("date", F.lit(None))).select(F.col("mark").alias("sources"))
    winds = content_marks(inputs.wind).withColumnRenamed("mark", "winds")
    marks = attach_scalars(content_marks(inputs.pixels).join(winds, "date", "left"), catalogue)
    return marks.select("date", F.xxhash64("mark", "winds", "sources").alias("input_mark"))


def resumable_features(spark: SparkSession, inputs: Inputs, work_dir: str, dates_per_step: int = 2,
                       stop_after_steps: int | None = None) -> DataFrame:
    """The flagship feature job in restartable steps.

    The colocated, wind-joined and labelled pair rows are persisted to ``work_dir``/colocated, a few dates per
    Spark job. A restart reuses finished dates whose pixels, winds and catalogue are still the same and computes
    the others. The feature table is then written from the persisted rows and verified.
    """
    def pairs_of(dates: list) -> DataFrame:
        labelled, no2 = labelled_so2(Inputs(on_dates(inputs.pixels, dates), on_dates(inputs.wind, dates), inputs.sources), "wind")
        return colocate_pairs(labelled, no2.where(F.col("vcd") != 0), how="inner")

    stored = follow_input(spark, input_marks(inputs), pairs_of, pairs_of([]).schema, f"{work_dir}/colocated", dates_per_step, stop_after_steps)
    stored = stored.withColumn("so2_no2_ratio", safe_ratio("vcd", "no2_vcd"))
    stored = stored.withColumn("wind_x_ratio", F.col("wind_speed") * F.col("so2_no2_ratio"))
    features = stored.where(~is_null_or_nan("so2_no2_ratio")).select(*FEATURE_COLUMNS["wind"])
    return write_and_verify(features, f"{work_dir}/features")


def stage_counts(inputs: Inputs) -> DataFrame:
    """One row of stage counts of the wind-labelled job, from per-cell NO2 counts (no pair fan-out)."""
    pixels = inputs.pixels
    raw = pixels.agg(F.count_if(F.col("product") == "SO2").alias("so2_input_rows"),
                     F.count_if(F.col("product") == "NO2").alias("no2_input_rows"))
    so2, no2 = masked_by_product(pixels)
    traj = so2_trajectories(so2, inputs.wind)
    labelled = with_pixel_features(label_pixels(traj, clean_catalogue(inputs.sources), "wind"))
    stats = no2_cell_stats(no2).select(*CELL_KEYS, "no2_count", "no2_nonzero")
    joined = with_cells(labelled).join(stats, on=CELL_KEYS, how="left")
    fan = F.greatest(F.lit(1), F.coalesce("no2_count", F.lit(0)))
    nonzero = F.coalesce("no2_nonzero", F.lit(0))
    within = F.col("wind_corrected_dist_km").isNotNull()
    usable = within & ~is_null_or_nan("vcd_height_ratio")
    pairs = joined.agg(
        F.count(F.lit(1)).alias("so2_masked_rows"),
        F.sum(fan).alias("coloc_rows"),
        F.sum(F.when(F.col("u_wind_850").isNull(), fan).otherwise(0)).alias("missing_wind_rows"),
        F.sum(F.when(within, fan).otherwise(0)).alias("within_radius_rows"),
        F.sum(F.when(usable, nonzero).otherwise(0)).alias("labelled_rows"),
        F.sum(F.when(usable & (F.col("label") == 1), nonzero).otherwise(0)).alias("volcanic_rows"),
        F.sum(F.when(usable & (F.col("label") == 0), nonzero).otherwise(0)).alias("industrial_rows"),
    )
    no2_rows = no2.agg(F.count(F.lit(1)).alias("no2_masked_rows"))
    cols = ["so2_input_rows", "no2_input_rows", "so2_masked_rows", "no2_masked_rows", "coloc_rows",
            "missing_wind_rows", "within_radius_rows", "labelled_rows", "volcanic_rows", "industrial_rows"]
    return side_by_side([raw, pairs, no2_rows], cols)


def side_by_side(frames: list[DataFrame], cols: list[str]) -> DataFrame:
    """Combine one-row aggregates into one row: unpivot each, union, fold back by name."""
    long = None
    for f in frames:
        part = f.select(F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("bigint").alias("v"))
                                             for c in f.columns])).alias("kv")).select("kv.*")
        long = part if long is None else long.unionByName(part)
    return long.agg(*[F.coalesce(F.max(F.when(F.col("k") == c, F.col("v"))), F.lit(0)).cast("bigint").alias(c)
                      for c in cols])


def coloc_count(inputs: Inputs, with_wind: bool = False) -> int:
    """Number of SO2-NO2 pair rows (unmatched SO2 pixels count once), from per-cell NO2 counts."""
    so2, no2 = masked_by_product(inputs.pixels)
    left = so2_trajectories(so2, inputs.wind) if with_wind else so2.select(*SO2_COLUMNS)
    stats = no2_cell_stats(no2).select(*CELL_KEYS, "no2_count")
    joined = with_cells(left).join(stats, on=CELL_KEYS, how="left")
    pairs = F.sum(F.greatest(F.lit(1), F.coalesce("no2_count", F.lit(0))))
    # Counting known winds too keeps the wind join in the plan; it adds no rows, so it would be dropped.
    winds = [F.count("wind_speed")] if with_wind else []
    return int(joined.agg(pairs, *winds).first()[0] or 0)


def label_class_counts(inputs: Inputs, variant: str) -> DataFrame:
    """(label, rows) of a feature variant from per-cell NO2 counts, without building the pairs."""
    labelled, no2 = labelled_so2(inputs, variant)
    stats = no2_cell_stats(no2).select(*CELL_KEYS, "no2_nonzero")
    joined = with_cells(labelled).join(stats, on=CELL_KEYS, how="inner")
    return joined.groupBy("label").agg(F.sum("no2_nonzero").cast("bigint").alias("rows"))


# ---------------------------------------------------------------- queries (spark, data_dir)

def quality_mask_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels passing their product's quality thresholds, each distinct pixel once."""
    return quality_mask(read_table(spark, data_dir, "pixels"))


def colocate_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every masked SO2 pixel with each masked NO2 pixel of its date and 0.1 degree cell."""
    so2, no2 = masked_by_product(read_table(spark, data_dir, "pixels"))
    return colocate_pairs(so2.select(*SO2_COLUMNS), no2, how="left").select(*SO2_COLUMNS, "no2_vcd")


def colocate_cell_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each masked SO2 pixel with the mean NO2 column and count of its date and cell."""
    from plumetrace.operators.colocate import colocate_cell_mean
    so2, no2 = masked_by_product(read_table(spark, data_dir, "pixels"))
    return colocate_cell_mean(so2.select(*SO2_COLUMNS), no2).select(*SO2_COLUMNS, "no2_vcd_mean", "no2_count")


def wind_back_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each masked SO2 pixel with its hour's wind and 24-hour back-projected position."""
    pixels, wind = read_table(spark, data_dir, "pixels"), read_table(spark, data_dir, "wind")
    so2, _ = masked_by_product(pixels)
    return so2_trajectories(so2, wind).select(
        "lat", "lon", "time", "date", "vcd", "u_wind_850", "v_wind_850", "wind_speed",
        "source_lat", "source_lon")


def nearest_source_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest catalogue source (any distance) of each masked SO2 pixel, from its own and
    from its back-projected position."""
    inputs = Inputs.load(spark, data_dir)
    so2, _ = masked_by_product(inputs.pixels)
    traj = so2_trajectories(so2, inputs.wind)
    catalogue = clean_catalogue(inputs.sources)
    out = nearest_source(traj, catalogue, "lat", "lon", prefix="pixel")
    out = nearest_source(out, catalogue, "source_lat", "source_lon", prefix="wind")
    return out.select("lat", "lon", "time", "source_lat", "source_lon",
                      F.col("pixel_name").alias("pixel_source"), "pixel_dist_km",
                      F.col("wind_name").alias("wind_source"), "wind_dist_km")


def labelled_features_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: wind-corrected labelled SO2-NO2 pair features, written and verified."""
    df = labelled_features(Inputs.load(spark, data_dir), "wind")
    return write_and_verify(df, work_path(spark, "labelled_features_wind", data_dir))


def labelled_features_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ablation: pair features labelled from the pixel position, written and verified."""
    df = labelled_features(Inputs.load(spark, data_dir), "raw")
    return write_and_verify(df, work_path(spark, "labelled_features_raw", data_dir))


def resume_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship features from the restartable job (resumes from its persisted pair rows)."""
    return resumable_features(spark, Inputs.load(spark, data_dir), work_path(spark, "resume_features", data_dir))


def labelled_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows after each stage of the flagship job and its label counts."""
    return stage_counts(Inputs.load(spark, data_dir)).drop("no2_masked_rows")


STAGES = [("so2_input", "so2_input_rows"), ("no2_input", "no2_input_rows"),
          ("so2_masked", "so2_masked_rows"), ("no2_masked", "no2_masked_rows"),
          ("colocated", "coloc_rows"), ("wind_joined", "coloc_rows"),
          ("within_radius", "within_radius_rows"), ("labelled", "labelled_rows")]


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after each of the eight stages of the flagship job, one row per stage."""
    counts = stage_counts(Inputs.load(spark, data_dir))
    rows = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"),
                              F.col(col).alias("rows")) for i, (name, col) in enumerate(STAGES)])
    return counts.select(F.inline(rows))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class of both feature variants, with the class share of the variant."""
    inputs = Inputs.load(spark, data_dir)
    parts = [label_class_counts(inputs, v).withColumn("variant", F.lit(v)) for v in ("wind", "raw")]
    counted = parts[0].unionByName(parts[1])
    grid = spark.createDataFrame([(v, lab) for v in ("wind", "raw") for lab in (0, 1)],
                                 "variant string, label int")
    full = grid.join(counted, ["variant", "label"], "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    total = F.sum("rows").over(Window.partitionBy("variant"))
    return full.select("variant", "label", "rows",
                       (F.col("rows") / F.when(total > 0, total)).cast("double").alias("share")) \
        .orderBy("variant", "label")


def source_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ambiguity per date: how many masked SO2 pixels have more than one catalogue source,
    or sources of both classes, within the label radius of their back-projected position.

    A pixel labelled by its nearest source is only as sure as that source is alone in its disc;
    ``mixed_class`` pixels could carry either label if the wind were slightly off.
    """
    inputs = Inputs.load(spark, data_dir)
    so2, _ = masked_by_product(inputs.pixels)
    traj = so2_trajectories(so2, inputs.wind)
    disc = sources_within(traj, clean_catalogue(inputs.sources), "source_lat", "source_lon",
                          LABEL_RADIUS_KM, "disc", flag="is_volcano")
    n, v = F.col("disc_count"), F.col("disc_flagged")
    per_date = disc.groupBy("date").agg(
        F.count(F.lit(1)).alias("so2_pixels"),
        F.count(n).alias("positioned_pixels"),
        F.count_if(n >= 1).alias("with_source"),
        F.count_if(n >= 2).alias("multi_source"),
        F.count_if((v >= 1) & (v < n)).alias("mixed_class"),
        F.max(n).alias("max_sources"))
    share = F.when(F.col("with_source") > 0, F.col("multi_source") / F.col("with_source")).cast("double")
    return per_date.withColumn("multi_source_share", share)


# ------------------------------------------------- reference SQL (DuckDB, over the raw tables)
# Brute-force statements of what the queries above return, used by the tests as oracles.

QUALITY_MASK_SQL = """
SELECT DISTINCT lat, lon, time, date, orbit, product, vcd, qa_value, cloud_fraction,
       solar_zenith_angle, sensor_zenith_angle, so2_vcd_1km, so2_vcd_7km, aerosol_index, surface_altitude
FROM pixels
WHERE qa_value >= CASE product WHEN 'SO2' THEN 0.5 WHEN 'NO2' THEN 0.75 END
  AND cloud_fraction < 0.3 AND isfinite(vcd) AND isfinite(lat) AND isfinite(lon)
"""

DISTINCT_PIXELS_SQL = """
SELECT DISTINCT lat, lon, time, date, orbit, product, vcd, qa_value, cloud_fraction, solar_zenith_angle,
       sensor_zenith_angle, so2_vcd_1km, so2_vcd_7km, aerosol_index, surface_altitude
FROM pixels
"""

CATALOGUE_CLEAN_SQL = """
SELECT DISTINCT * FROM (
  SELECT regexp_replace(source_name, '^\\s+|\\s+$', '', 'g') AS source_name,
         CASE lower(regexp_replace(source_type, '^\\s+|\\s+$', '', 'g'))
              WHEN 'volcano' THEN 'Volcano' WHEN 'power plant' THEN 'Power Plant'
              WHEN 'smelter' THEN 'Smelter' WHEN 'oil and gas' THEN 'Oil and Gas' END AS source_type,
         country, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
         CAST(elevation_m AS INTEGER) AS elevation_m, CAST(amf AS FLOAT) AS amf,
         CASE WHEN lower(regexp_replace(source_type, '^\\s+|\\s+$', '', 'g')) = 'volcano' THEN 1 ELSE 0 END AS is_volcano
  FROM emission_sources)
"""

_CELLS_SQL = f"""
masked AS ({QUALITY_MASK_SQL}),
so2 AS (SELECT *, TRY_CAST(round(CAST(lat AS DOUBLE) / 0.1) AS INTEGER) AS lat_cell,
               TRY_CAST(round(CAST(lon AS DOUBLE) / 0.1) AS INTEGER) AS lon_cell
        FROM masked WHERE product = 'SO2'),
no2 AS (SELECT date, TRY_CAST(round(CAST(lat AS DOUBLE) / 0.1) AS INTEGER) AS lat_cell,
               TRY_CAST(round(CAST(lon AS DOUBLE) / 0.1) AS INTEGER) AS lon_cell, vcd AS no2_vcd
        FROM masked WHERE product = 'NO2')
"""

COLOCATE_PIXELS_SQL = f"""
WITH {_CELLS_SQL}
SELECT s.lat, s.lon, s.time, s.date, s.orbit, s.vcd, s.so2_vcd_1km, s.so2_vcd_7km, s.aerosol_index,
       s.cloud_fraction, s.solar_zenith_angle, s.sensor_zenith_angle, s.surface_altitude, n.no2_vcd
FROM so2 s LEFT JOIN no2 n ON s.date = n.date AND s.lat_cell = n.lat_cell AND s.lon_cell = n.lon_cell
"""

COLOCATE_CELL_MEAN_SQL = f"""
WITH {_CELLS_SQL},
stats AS (SELECT date, lat_cell, lon_cell, avg(CAST(no2_vcd AS DOUBLE)) AS m, count(*) AS c
          FROM no2 GROUP BY ALL)
SELECT s.lat, s.lon, s.time, s.date, s.orbit, s.vcd, s.so2_vcd_1km, s.so2_vcd_7km, s.aerosol_index,
       s.cloud_fraction, s.solar_zenith_angle, s.sensor_zenith_angle, s.surface_altitude,
       st.m AS no2_vcd_mean, CAST(coalesce(st.c, 0) AS BIGINT) AS no2_count
FROM so2 s LEFT JOIN stats st ON s.date = st.date AND s.lat_cell = st.lat_cell AND s.lon_cell = st.lon_cell
"""

_TRAJECTORY_SQL = f"""
{_CELLS_SQL},
w AS (SELECT date, CAST(hour AS INTEGER) AS hour,
             TRY_CAST(round(CAST(era5_lat AS DOUBLE) / 0.25) AS INTEGER) AS li,
             TRY_CAST(round(CAST(era5_lon AS DOUBLE) / 0.25) AS INTEGER) AS lo,
             CAST(avg(u_wind_850) AS FLOAT) AS u, CAST(avg(v_wind_850) AS FLOAT) AS v
      FROM wind GROUP BY ALL),
traj AS (
  SELECT s.*, w.u AS u_wind_850, w.v AS v_wind_850,
         sqrt(CAST(w.u AS DOUBLE) ^ 2 + CAST(w.v AS DOUBLE) ^ 2) AS wind_speed,
         CASE WHEN w.v IS NOT NULL THEN greatest(-90.0, least(90.0,
              CAST(s.lat AS DOUBLE) - CAST(w.v AS DOUBLE) * 86400 * (180 / (pi() * 6371000))))
         END AS source_lat,
         CAST(s.lon AS DOUBLE) - CAST(w.u AS DOUBLE) * 86400 * (180 / (pi() * 6371000))
              / cos(radians(CAST(s.lat AS DOUBLE))) AS source_lon
  FROM so2 s LEFT JOIN w ON s.date = w.date AND CAST(hour(s.time) AS INTEGER) = w.hour
       AND TRY_CAST(round(CAST(s.lat AS DOUBLE) / 0.25) AS INTEGER) = w.li
       AND TRY_CAST(round(((CAST(s.lon AS DOUBLE) + 360) % 360) / 0.25) AS INTEGER) = w.lo)
"""

WIND_BACK_TRAJECTORY_SQL = f"""
WITH {_TRAJECTORY_SQL}
SELECT lat, lon, time, date, vcd, u_wind_850, v_wind_850, wind_speed, source_lat, source_lon FROM traj
"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"sin(radians({lat2} - {lat1}) / 2) ^ 2 + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * sin(radians({lon2} - {lon1}) / 2) ^ 2")
    return f"2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0, {h}))))"


_NEAREST_SQL = f"""
{_TRAJECTORY_SQL},
cat AS ({CATALOGUE_CLEAN_SQL}),
t AS (SELECT *, row_number() OVER () AS rid FROM traj),
pix AS (SELECT rid, source_name, d, elevation_m, is_volcano FROM (
          SELECT t.rid, c.source_name, c.elevation_m, c.is_volcano,
                 {_haversine_sql('CAST(t.lat AS DOUBLE)', 'CAST(t.lon AS DOUBLE)', 'c.latitude', 'c.longitude')} AS d,
                 row_number() OVER (PARTITION BY t.rid ORDER BY
                   {_haversine_sql('CAST(t.lat AS DOUBLE)', 'CAST(t.lon AS DOUBLE)', 'c.latitude', 'c.longitude')},
                   c.source_name, c.latitude, c.longitude) AS rn
          FROM t, cat c) WHERE rn = 1),
wnd AS (SELECT rid, source_name, d, elevation_m, is_volcano FROM (
          SELECT t.rid, c.source_name, c.elevation_m, c.is_volcano,
                 {_haversine_sql('t.source_lat', 't.source_lon', 'c.latitude', 'c.longitude')} AS d,
                 row_number() OVER (PARTITION BY t.rid ORDER BY
                   {_haversine_sql('t.source_lat', 't.source_lon', 'c.latitude', 'c.longitude')},
                   c.source_name, c.latitude, c.longitude) AS rn
          FROM t, cat c WHERE t.source_lat IS NOT NULL AND t.source_lon IS NOT NULL) WHERE rn = 1),
near AS (SELECT t.*, p.source_name AS pixel_source, p.d AS pixel_dist_km, p.elevation_m AS pixel_elev,
                p.is_volcano AS pixel_volcano, w.source_name AS wind_source, w.d AS wind_dist_km,
                w.elevation_m AS wind_elev, w.is_volcano AS wind_volcano
         FROM t LEFT JOIN pix p USING (rid) LEFT JOIN wnd w USING (rid))
"""

NEAREST_SOURCE_LOOKUP_SQL = f"""
WITH {_NEAREST_SQL}
SELECT lat, lon, time, source_lat, source_lon, pixel_source, pixel_dist_km, wind_source, wind_dist_km FROM near
"""


def features_sql(variant: str) -> str:
    src, dist, elev, volc, dcol = (("wind_source", "wind_dist_km", "wind_elev", "wind_volcano", "wind_corrected_dist_km")
                                   if variant == "wind" else
                                   ("pixel_source", "pixel_dist_km", "pixel_elev", "pixel_volcano", "raw_pixel_dist_km"))
    return f"""
WITH {_NEAREST_SQL},
pairs AS (SELECT s.*, n.no2_vcd FROM near s LEFT JOIN no2 n
          ON s.date = n.date AND s.lat_cell = n.lat_cell AND s.lon_cell = n.lon_cell),
feat AS (
  SELECT {src} AS nearest_source_name,
         CAST(vcd AS DOUBLE) / CASE WHEN no2_vcd <> 0 THEN CAST(no2_vcd AS DOUBLE) END AS so2_no2_ratio,
         CAST(so2_vcd_7km AS DOUBLE) / CASE WHEN so2_vcd_1km <> 0 THEN CAST(so2_vcd_1km AS DOUBLE) END AS vcd_height_ratio,
         aerosol_index, CAST({dist} AS FLOAT) AS {dcol},
         sqrt(((CAST(lat AS DOUBLE) - source_lat) * 111.0) ^ 2
              + ((CAST(lon AS DOUBLE) - source_lon) * 111.0 * cos(radians(CAST(lat AS DOUBLE)))) ^ 2) AS raw_dist_km,
         {elev} AS source_elevation_m, wind_speed,
         wind_speed * (CAST(vcd AS DOUBLE) / CASE WHEN no2_vcd <> 0 THEN CAST(no2_vcd AS DOUBLE) END) AS wind_x_ratio,
         cloud_fraction, solar_zenith_angle, sensor_zenith_angle, surface_altitude,
         CAST(month(time) AS INTEGER) AS month, CAST(hour(time) AS INTEGER) AS hour_of_day,
         CAST({volc} AS INTEGER) AS label, date
  FROM pairs WHERE CAST({dist} AS FLOAT) <= 150)
SELECT * FROM feat
WHERE so2_no2_ratio IS NOT NULL AND NOT isnan(so2_no2_ratio)
  AND vcd_height_ratio IS NOT NULL AND NOT isnan(vcd_height_ratio) AND {dcol} IS NOT NULL
"""


LABELLED_FEATURES_WIND_SQL = f"SELECT * EXCLUDE (date) FROM ({features_sql('wind')})"
LABELLED_FEATURES_RAW_SQL = f"SELECT * EXCLUDE (date) FROM ({features_sql('raw')})"

LABELLED_SUMMARY_SQL = f"""
WITH {_NEAREST_SQL},
pairs AS (SELECT s.*, n.no2_vcd FROM near s LEFT JOIN no2 n
          ON s.date = n.date AND s.lat_cell = n.lat_cell AND s.lon_cell = n.lon_cell),
feat AS ({LABELLED_FEATURES_WIND_SQL})
SELECT (SELECT count(*) FROM pixels WHERE product = 'SO2') AS so2_input_rows,
       (SELECT count(*) FROM pixels WHERE product = 'NO2') AS no2_input_rows,
       (SELECT count(*) FROM so2) AS so2_masked_rows,
       (SELECT count(*) FROM pairs) AS coloc_rows,
       (SELECT count(*) FROM pairs WHERE u_wind_850 IS NULL) AS missing_wind_rows,
       (SELECT count(*) FROM pairs WHERE CAST(wind_dist_km AS FLOAT) <= 150) AS within_radius_rows,
       (SELECT count(*) FROM feat) AS labelled_rows,
       (SELECT count(*) FROM feat WHERE label = 1) AS volcanic_rows,
       (SELECT count(*) FROM feat WHERE label = 0) AS industrial_rows
"""

SOURCE_OVERLAP_REPORT_SQL = f"""
WITH {_TRAJECTORY_SQL},
cat AS ({CATALOGUE_CLEAN_SQL}),
t AS (SELECT *, row_number() OVER () AS rid FROM traj),
cnt AS (SELECT t.rid, count(*) AS n, count(*) FILTER (WHERE c.is_volcano = 1) AS nv
        FROM t, cat c
        WHERE t.source_lat IS NOT NULL AND t.source_lon IS NOT NULL
          AND {_haversine_sql('t.source_lat', 't.source_lon', 'c.latitude', 'c.longitude')} <= 150.0
        GROUP BY t.rid),
per AS (SELECT t.date, CASE WHEN t.source_lat IS NOT NULL AND t.source_lon IS NOT NULL
                            THEN coalesce(cnt.n, 0) END AS n, coalesce(cnt.nv, 0) AS nv
        FROM t LEFT JOIN cnt USING (rid))
SELECT date, CAST(count(*) AS BIGINT) AS so2_pixels, CAST(count(n) AS BIGINT) AS positioned_pixels,
       CAST(count(*) FILTER (WHERE n >= 1) AS BIGINT) AS with_source,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS multi_source,
       CAST(count(*) FILTER (WHERE nv >= 1 AND nv < n) AS BIGINT) AS mixed_class,
       CAST(max(n) AS INTEGER) AS max_sources,
       CASE WHEN count(*) FILTER (WHERE n >= 1) > 0
            THEN count(*) FILTER (WHERE n >= 2) / count(*) FILTER (WHERE n >= 1) END AS multi_source_share
FROM per GROUP BY date
"""
