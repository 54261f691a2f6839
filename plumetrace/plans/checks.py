"""Data-quality checks and profiles of the pixel, wind and catalogue tables, as result tables.

Every check is one aggregation pass: rules become conditional counts inside a grouped
aggregate (partial aggregation map-side), then the wide result is unpivoted into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumetrace.functions.geo import COLOCATION_CELL_DEG
from plumetrace.operators.catalogue import catalogue_conflicts as conflicts_of, clean_catalogue
from plumetrace.operators.colocate import with_cells
from plumetrace.operators.quality import CLOUD_MAX, PIXEL_COLUMNS, qa_threshold, quality_mask
from plumetrace.operators.wind import (JOIN_KEYS, collapse_wind, wind_by_index,
                                       with_wind_keys)
from plumetrace.plans.labelling import masked_by_product
from plumetrace.session import append_partitioned, attach_scalars, path_exists, read_table, work_path

MEASURED_COLUMNS = ["lat", "lon", "vcd", "qa_value", "cloud_fraction", "solar_zenith_angle",
                    "sensor_zenith_angle", "so2_vcd_1km", "so2_vcd_7km", "aerosol_index",
                    "surface_altitude"]

# Columns each input table must hold (product is optional for pixels: one file per product).
REQUIRED_COLUMNS = {
    "pixels": ["lat", "lon", "time", "date", "orbit", "vcd", "qa_value", "cloud_fraction",
               "solar_zenith_angle", "sensor_zenith_angle", "so2_vcd_1km", "so2_vcd_7km",
               "aerosol_index", "surface_altitude"],
    "wind": ["date", "hour", "era5_lat", "era5_lon", "u_wind_850", "v_wind_850"],
}

RANGE_RULES = ["lat_range", "lon_range", "qa_threshold", "cloud_threshold", "no_layer_height"]


def _out_of(c: str, lo: float, hi: float):
    x = F.col(c)
    return x.isNull() | F.isnan(x) | (x < lo) | (x > hi)


def _unpivot(df: DataFrame, keys: list[str], items: list[tuple[str, list]], name_col: str,
             value_names: list[str]) -> DataFrame:
    """Turn per-item column groups of a wide aggregate into one row per item."""
    arr = F.array(*[F.struct(F.lit(item).alias(name_col),
                             *[c.alias(v) for c, v in zip(cols, value_names)]) for item, cols in items])
    return df.select(*keys, F.inline(arr))


def pixel_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and rule: pixel rows breaking the ingestion's value rules (repeats counted)."""
    px = read_table(spark, data_dir, "pixels")
    rules = {
        "lat_range": _out_of("lat", -90.0, 90.0),
        "lon_range": _out_of("lon", -180.0, 180.0),
        "qa_threshold": F.col("qa_value").isNull() | (F.col("qa_value") < qa_threshold()),
        "cloud_threshold": F.col("cloud_fraction").isNull() | (F.col("cloud_fraction") >= CLOUD_MAX),
        "no_layer_height": (F.col("product") == "SO2") & F.col("so2_vcd_1km").isNull()
                           & F.col("so2_vcd_7km").isNull(),
    }
    wide = px.groupBy("product").agg(F.count(F.lit(1)).alias("rows"),
                                     *[F.count_if(F.coalesce(c, F.lit(False))).alias(r) for r, c in rules.items()])
    return _unpivot(wide, ["product"], [(r, [F.col(r), F.col("rows")]) for r in RANGE_RULES],
                    "rule", ["violations", "rows"])


def grid_completeness(wind: DataFrame) -> DataFrame:
    """Per date: rows, distinct keys and hours, null winds against the full-grid expectation."""
    per_key = wind.groupBy("date", "hour", "era5_lat", "era5_lon").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("u_wind_850").isNull() | F.col("v_wind_850").isNull()).alias("nulls"))
    per_date = per_key.groupBy("date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
        F.count_distinct("hour").alias("hours"), F.sum("nulls").alias("null_wind"))
    cells = per_key.select("era5_lat", "era5_lon").distinct().agg(F.count(F.lit(1)).alias("cells"))
    out = attach_scalars(per_date, cells).withColumn("expected", F.col("cells") * 24)
    complete = ((F.col("distinct_keys") == F.col("expected")) & (F.col("rows") == F.col("expected"))
                & (F.col("null_wind") == 0))
    return out.select("date", F.col("rows").cast("bigint"), "distinct_keys", "hours",
                      F.col("null_wind").cast("bigint"), F.col("expected").cast("bigint"),
                      complete.alias("complete"))


def grid_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, whether the wind grid holds every cell for all 24 hours once, with winds."""
    return grid_completeness(read_table(spark, data_dir, "wind"))


def schema_contract(tables: dict[str, DataFrame]) -> list[tuple]:
    rows = []
    for name, required in REQUIRED_COLUMNS.items():
        fields = {f.name: f.dataType.simpleString() for f in tables[name].schema.fields}
        for col in required:
            rows.append((name, col, col in fields, fields.get(col)))
    return rows


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required column of pixels and wind: present or not, and its type name."""
    tables = {t: read_table(spark, data_dir, t) for t in REQUIRED_COLUMNS}
    return spark.createDataFrame(schema_contract(tables),
                                 "table_name string, column_name string, present boolean, actual_type string")


def pixel_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, date and measured column: non-null count, min and max (NaN ignored)."""
    px = read_table(spark, data_dir, "pixels")
    aggs = []
    for c in MEASURED_COLUMNS:
        x = F.col(c)
        value = F.when(~F.isnan(x), x).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(value).alias(f"{c}__min"), F.max(value).alias(f"{c}__max")]
    wide = px.groupBy("product", "date").agg(*aggs)
    return _unpivot(wide, ["product", "date"],
                    [(c, [F.col(f"{c}__n"), F.col(f"{c}__min"), F.col(f"{c}__max")]) for c in MEASURED_COLUMNS],
                    "column_name", ["non_null", "min_value", "max_value"])


def distinct_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: sorted distinct hours, orbits and products (sets are bounded by the day)."""
    px = read_table(spark, data_dir, "pixels")
    return px.groupBy("date").agg(
        F.array_sort(F.collect_set(F.hour("time"))).alias("hours"),
        F.array_sort(F.collect_set("orbit")).alias("orbits"),
        F.array_sort(F.collect_set("product")).alias("products"))


def missing_wind_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked SO2 pixels without wind, per date and reason (grid edge, missing hour, missing cell,
    null value)."""
    pixels, wind = read_table(spark, data_dir, "pixels"), read_table(spark, data_dir, "wind")
    so2, _ = masked_by_product(pixels)
    keyed = with_wind_keys(so2)
    grid = wind_by_index(wind).withColumn("__cell_row", F.lit(True))
    hours = wind.select("date", F.col("hour").cast("int").alias("hour")).distinct().withColumn("__hour_row", F.lit(True))
    joined = keyed.join(grid, JOIN_KEYS, "left").join(hours, ["date", "hour"], "left")
    missing = joined.where(F.col("u_wind_850").isNull())
    reason = (F.when(F.col("wind_lon_idx") == 1440, "lon_360")
              .when(F.col("__hour_row").isNull(), "no_grid_hour")
              .when(F.col("__cell_row").isNull(), "no_cell")
              .otherwise("null_value"))
    return missing.groupBy("date", reason.alias("reason")).agg(F.count(F.lit(1)).alias("pixels"))


def cell_daily_means(masked: DataFrame) -> DataFrame:
    """Per product, date and 0.1 degree cell: pixel count and mean / min / max column."""
    cells = with_cells(masked).where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
    vcd = F.col("vcd").cast("double")
    out = cells.groupBy("product", "date", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("n_pixels"), F.avg(vcd).alias("mean_vcd"),
        F.min(vcd).alias("min_vcd"), F.max(vcd).alias("max_vcd"))
    return out.select("product", "date", "lat_cell", "lon_cell",
                      (F.col("lat_cell") * COLOCATION_CELL_DEG).alias("cell_lat"),
                      (F.col("lon_cell") * COLOCATION_CELL_DEG).alias("cell_lon"),
                      "n_pixels", "mean_vcd", "min_vcd", "max_vcd")


def cell_daily_mean_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 0.1 degree maps of the mean masked column per product."""
    return cell_daily_means(quality_mask(read_table(spark, data_dir, "pixels")))


def hotspot_cells(cell_map: DataFrame, k: int = 20, min_pixels: int = 5) -> DataFrame:
    """Per date, the k SO2 cells with the highest mean column among cells with enough pixels.

    ``row_number() <= k`` lets Spark cut each task's rows to k per date before the shuffle.
    """
    w = Window.partitionBy("date").orderBy(F.col("mean_vcd").desc(), "lat_cell", "lon_cell")
    ranked = (cell_map.where((F.col("product") == "SO2") & (F.col("n_pixels") >= min_pixels))
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "lat_cell", "lon_cell", "n_pixels", "mean_vcd")


def hotspot_cells_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the 20 strongest SO2 hotspot cells (at least 5 pixels)."""
    return hotspot_cells(cell_daily_mean_map(spark, data_dir))


# Groups whose estimate is below this are recounted exactly.
EXACT_BELOW = 150


def approx_distinct_cells_of(masked: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per product and date: HyperLogLog estimate of distinct cells and exact pixel count.

    Groups with few cells are recounted exactly from their (few) distinct cells, so small
    counts are exact; large groups keep the sketch estimate.
    """
    cells = with_cells(masked).withColumn("cell", F.struct("lat_cell", "lon_cell"))
    est = cells.groupBy("product", "date").agg(
        F.approx_count_distinct("cell", rsd).alias("n_cells_approx"),
        F.count(F.lit(1)).alias("n_pixels"))
    small = est.where(F.col("n_cells_approx") < EXACT_BELOW).select("product", "date")
    exact = (cells.join(small, ["product", "date"], "left_semi")
             .select("product", "date", "cell").distinct()
             .groupBy("product", "date").agg(F.count(F.lit(1)).alias("exact")))
    out = est.join(exact, ["product", "date"], "left")
    return out.select("product", "date",
                      F.coalesce("exact", "n_cells_approx").cast("bigint").alias("n_cells_approx"),
                      "n_pixels")


def approx_distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct 0.1 degree cells observed per product and date."""
    return approx_distinct_cells_of(quality_mask(read_table(spark, data_dir, "pixels")))


def duplicate_granules(pixels: DataFrame) -> DataFrame:
    """Granules (product, orbit, time) with repeated pixel rows, and the extra rows they add.

    The first aggregation hashes whole rows (no hot key); the second is partial-aggregated.
    """
    copies = pixels.select(*PIXEL_COLUMNS).groupBy(*PIXEL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per = copies.groupBy("product", "orbit", "time").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").alias("max_copies"))
    return per.where(F.col("max_copies") > 1).select(
        "product", "orbit", "time", F.col("rows").cast("bigint"), "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra_rows"))


def duplicate_granule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granules whose pixel rows were written more than once."""
    return duplicate_granules(read_table(spark, data_dir, "pixels"))


def catalogue_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emission-source catalogue with trimmed names, canonical types and repeats removed."""
    return clean_catalogue(read_table(spark, data_dir, "emission_sources"))


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue names that occur with more than one position or type."""
    return conflicts_of(catalogue_clean(spark, data_dir))


def scan_pixels(pixels: DataFrame, product: str = "SO2", first_date=None, last_date=None) -> DataFrame:
    """Pixel rows of one product for an inclusive date range; no quality mask.

    On a table partitioned by product and date the filters prune partitions; on flat files
    they are pushed to the Parquet reader.
    """
    cond = F.col("product") == product
    if first_date is not None:
        cond = cond & (F.col("date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        cond = cond & (F.col("date") <= F.lit(last_date).cast("date"))
    return pixels.where(cond).select(*PIXEL_COLUMNS)


def scan_pixels_by_day(spark: SparkSession, data_dir: str, product: str = "SO2",
                       first_date=None, last_date=None) -> DataFrame:
    """Pixel rows of one product between two dates (default: all dates)."""
    return scan_pixels(read_table(spark, data_dir, "pixels"), product, first_date, last_date)


def load_wind(spark: SparkSession, wind: DataFrame, out_path: str) -> DataFrame:
    """Load collapsed wind into a date-partitioned table, skipping dates already stored.

    Returns the stored table; the completeness check of the newly loaded dates is appended to
    ``<out_path>_completeness``.
    """
    collapsed = collapse_wind(wind)
    if path_exists(spark, out_path):
        done = spark.read.parquet(out_path).select("date").distinct()
        collapsed = collapsed.join(done, "date", "left_anti")
    new_dates = collapsed.select("date").distinct()
    append_partitioned(collapsed, out_path, "date")
    stored = spark.read.parquet(out_path)
    check = grid_completeness(stored).join(new_dates, "date", "left_semi")  # a date needs the cells of all dates
    check.write.mode("append").parquet(f"{out_path}_completeness")
    return stored.select("date", "hour", "era5_lat", "era5_lon", "u_wind_850", "v_wind_850")


def load_wind_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly wind as a date-partitioned table, one row per date, hour and grid cell."""
    return load_wind(spark, read_table(spark, data_dir, "wind"),
                     work_path(spark, "wind_days", data_dir))


# ------------------------------------------------- reference SQL (DuckDB, over the raw tables)

PIXEL_RANGE_CHECK_SQL = """
WITH p AS (SELECT * FROM pixels),
r AS (SELECT unnest(['lat_range', 'lon_range', 'qa_threshold', 'cloud_threshold', 'no_layer_height']) AS rule)
SELECT p.product, r.rule,
       CAST(count(*) FILTER (WHERE CASE r.rule
         WHEN 'lat_range' THEN lat IS NULL OR NOT (isfinite(lat) OR isinf(lat)) OR lat < -90 OR lat > 90
         WHEN 'lon_range' THEN lon IS NULL OR NOT (isfinite(lon) OR isinf(lon)) OR lon < -180 OR lon > 180
         WHEN 'qa_threshold' THEN qa_value IS NULL OR qa_value < CASE product WHEN 'SO2' THEN 0.5 WHEN 'NO2' THEN 0.75 END
         WHEN 'cloud_threshold' THEN cloud_fraction IS NULL OR cloud_fraction >= 0.3
         ELSE product = 'SO2' AND so2_vcd_1km IS NULL AND so2_vcd_7km IS NULL END) AS BIGINT) AS violations,
       CAST(count(*) AS BIGINT) AS rows
FROM p, r GROUP BY p.product, r.rule
"""

GRID_COMPLETENESS_CHECK_SQL = """
WITH cells AS (SELECT count(*) AS c FROM (SELECT DISTINCT era5_lat, era5_lon FROM wind)),
d AS (SELECT date, count(*) AS rows, count(DISTINCT (hour, era5_lat, era5_lon)) AS distinct_keys,
             count(DISTINCT hour) AS hours,
             count(*) FILTER (WHERE u_wind_850 IS NULL OR v_wind_850 IS NULL) AS null_wind
      FROM wind GROUP BY date)
SELECT date, CAST(rows AS BIGINT) AS rows, CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CAST(hours AS BIGINT) AS hours, CAST(null_wind AS BIGINT) AS null_wind,
       CAST(c * 24 AS BIGINT) AS expected,
       distinct_keys = c * 24 AND rows = c * 24 AND null_wind = 0 AS complete
FROM d, cells
"""

PIXEL_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT product, date, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null,
       CAST(min({c}) FILTER (WHERE isfinite({c}) OR isinf({c})) AS DOUBLE) AS min_value,
       CAST(max({c}) FILTER (WHERE isfinite({c}) OR isinf({c})) AS DOUBLE) AS max_value
FROM pixels GROUP BY product, date""" for c in MEASURED_COLUMNS)

DISTINCT_VALUES_REPORT_SQL = """
SELECT date, list_sort(list(DISTINCT CAST(hour(time) AS INTEGER))) AS hours,
       list_sort(list(DISTINCT orbit)) AS orbits, list_sort(list(DISTINCT product)) AS products
FROM pixels GROUP BY date
"""

_MASK_SQL = """
SELECT DISTINCT lat, lon, time, date, orbit, product, vcd, qa_value, cloud_fraction,
       solar_zenith_angle, sensor_zenith_angle, so2_vcd_1km, so2_vcd_7km, aerosol_index, surface_altitude
FROM pixels
WHERE qa_value >= CASE product WHEN 'SO2' THEN 0.5 WHEN 'NO2' THEN 0.75 END
  AND cloud_fraction < 0.3 AND isfinite(vcd) AND isfinite(lat) AND isfinite(lon)
"""

MISSING_WIND_REPORT_SQL = f"""
WITH s AS (SELECT date, CAST(hour(time) AS INTEGER) AS hour,
                  TRY_CAST(round(CAST(lat AS DOUBLE) / 0.25) AS INTEGER) AS li,
                  TRY_CAST(round(((CAST(lon AS DOUBLE) + 360) % 360) / 0.25) AS INTEGER) AS lo
           FROM ({_MASK_SQL}) WHERE product = 'SO2'),
w AS (SELECT date, CAST(hour AS INTEGER) AS hour, TRY_CAST(round(CAST(era5_lat AS DOUBLE) / 0.25) AS INTEGER) AS li,
             TRY_CAST(round(CAST(era5_lon AS DOUBLE) / 0.25) AS INTEGER) AS lo, avg(u_wind_850) AS u
      FROM wind GROUP BY ALL),
h AS (SELECT DISTINCT date, CAST(hour AS INTEGER) AS hour FROM wind)
SELECT s.date, CASE WHEN s.lo = 1440 THEN 'lon_360'
                    WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.date = s.date AND h.hour = s.hour) THEN 'no_grid_hour'
                    WHEN NOT EXISTS (SELECT 1 FROM w WHERE w.date = s.date AND w.hour = s.hour AND w.li = s.li AND w.lo = s.lo) THEN 'no_cell'
                    ELSE 'null_value' END AS reason,
       CAST(count(*) AS BIGINT) AS pixels
FROM s LEFT JOIN w ON s.date = w.date AND s.hour = w.hour AND s.li = w.li AND s.lo = w.lo
WHERE w.u IS NULL GROUP BY ALL
"""

CELL_DAILY_MEAN_MAP_SQL = f"""
WITH c AS (SELECT *, TRY_CAST(round(CAST(lat AS DOUBLE) / 0.1) AS INTEGER) AS lat_cell,
                  TRY_CAST(round(CAST(lon AS DOUBLE) / 0.1) AS INTEGER) AS lon_cell FROM ({_MASK_SQL}))
SELECT product, date, lat_cell, lon_cell, lat_cell * 0.1::DOUBLE AS cell_lat, lon_cell * 0.1::DOUBLE AS cell_lon,
       CAST(count(*) AS BIGINT) AS n_pixels, avg(CAST(vcd AS DOUBLE)) AS mean_vcd,
       CAST(min(vcd) AS DOUBLE) AS min_vcd, CAST(max(vcd) AS DOUBLE) AS max_vcd
FROM c WHERE lat_cell IS NOT NULL AND lon_cell IS NOT NULL GROUP BY product, date, lat_cell, lon_cell
"""

HOTSPOT_CELLS_TOPK_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, lat_cell, lon_cell, n_pixels, mean_vcd FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY mean_vcd DESC, lat_cell, lon_cell) AS rank
  FROM ({CELL_DAILY_MEAN_MAP_SQL}) WHERE product = 'SO2' AND n_pixels >= 5) WHERE rank <= 20
"""

DUPLICATE_GRANULE_REPORT_SQL = """
WITH c AS (SELECT lat, lon, time, date, orbit, product, vcd, qa_value, cloud_fraction, solar_zenith_angle,
                  sensor_zenith_angle, so2_vcd_1km, so2_vcd_7km, aerosol_index, surface_altitude, count(*) AS n
           FROM pixels GROUP BY ALL)
SELECT product, orbit, time, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM c GROUP BY product, orbit, time HAVING max(n) > 1
"""

LOAD_WIND_DAYS_SQL = """
SELECT date, hour, era5_lat, era5_lon, CAST(avg(u_wind_850) AS FLOAT) AS u_wind_850,
       CAST(avg(v_wind_850) AS FLOAT) AS v_wind_850
FROM wind GROUP BY date, hour, era5_lat, era5_lon
"""

SCAN_PIXELS_BY_DAY_SQL = """
SELECT lat, lon, time, date, orbit, product, vcd, qa_value, cloud_fraction, solar_zenith_angle,
       sensor_zenith_angle, so2_vcd_1km, so2_vcd_7km, aerosol_index, surface_altitude
FROM pixels WHERE product = 'SO2'
"""
