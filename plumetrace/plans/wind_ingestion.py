"""Ingestion of decoded wind blocks into an hourly wind table, partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumetrace.operators.by_date import MARK_SCHEMA, follow_input
from plumetrace.operators.stats import not_nan
from plumetrace.operators.wind import WIND_KEYS
from plumetrace.plans.checks import grid_completeness
from plumetrace.session import on_dates, path_exists, read_table, work_path
from plumetrace.sources.cubes import VALUES, grid_to_rows, rejection

WIND_SCHEMA = "date date, hour tinyint, era5_lat float, era5_lon float, u_wind_850 float, v_wind_850 float"
DATES_PER_STEP = 31


def _append_new(rows: DataFrame, key: str, path: str) -> None:
    """Append the rows whose key the table at ``path`` doesn't hold yet."""
    if path_exists(rows.sparkSession, path):
        rows = rows.join(rows.sparkSession.read.parquet(path).select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)


def ingest_blocks(spark: SparkSession, blocks: DataFrame, wind: DataFrame, store: str) -> DataFrame:
    """Load the days of ``blocks`` that neither ``wind`` nor an earlier run holds; returns all days loaded so far.

    A cell and hour that several blocks hold gets the mean of its known values; a block delivered again counts
    once. ``store`` has the rows by date, ``store``_rejected each unreadable block with the reason, and
    ``store``_status one line for each loaded date: its rows, and whether the grid is complete.
    """
    judged = blocks.withColumn("reason", rejection())
    _append_new(judged.where("reason IS NOT NULL").select("block_path", "reason"), "block_path", f"{store}_rejected")
    good = judged.where("reason IS NULL").drop("reason")
    content = [F.xxhash64(F.lit(seed), *[c for c in good.columns if c != "block_path"]) for seed in (1, 2)]
    once = good.groupBy(*content).agg(F.min("block_path").alias("block_path"))
    good = good.join(once.select("block_path"), "block_path", "left_semi")

    def rows_of(dates: list) -> DataFrame:
        touched = good.where(F.exists("times", lambda t: F.to_date(t).isin(dates))) if dates else good.limit(0)
        known = [F.avg(not_nan(v)).cast("float").alias(v) for v in VALUES]
        return on_dates(grid_to_rows(touched), dates).groupBy(*WIND_KEYS).agg(*known)

    dates = good.select(F.explode("times").alias("t")).select(F.to_date("t").alias("date")).distinct()
    dates = dates.join(wind.select("date").distinct(), "date", "left_anti")
    if path_exists(spark, f"{store}/finished"):
        dates = dates.union(spark.read.schema(MARK_SCHEMA).parquet(f"{store}/finished").select("date")).distinct()
    # A loaded day stays as it is, so the mark of its input never changes.
    stored = follow_input(spark, dates.withColumn("input_mark", F.lit(0)), rows_of, StructType.fromDDL(WIND_SCHEMA), store, DATES_PER_STEP)
    _append_new(grid_completeness(stored), "date", f"{store}_status")
    return stored


def ingest_wind_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly wind of the delivered blocks, for the days that the wind table lacks."""
    return ingest_blocks(spark, read_table(spark, data_dir, "wind_cubes"), read_table(spark, data_dir, "wind"),
                         work_path(spark, "wind_blocks", data_dir))


def decoded_wind_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element of every readable wind block as a row, loaded days and repeated blocks included."""
    return grid_to_rows(read_table(spark, data_dir, "wind_cubes").where(rejection().isNull()))


_GOOD_BLOCKS_SQL = """
SELECT * FROM wind_cubes
WHERE len(u_wind_850) = len(times) * len(latitude) * len(longitude) AND len(v_wind_850) = len(u_wind_850)
  AND len(list_filter(times, lambda x: x IS NULL)) = 0
  AND len(list_filter(latitude || longitude, lambda x: x IS NULL OR isnan(x))) = 0
"""

_ELEMENTS_SQL = """
SELECT CAST(t AS DATE) AS date, CAST(hour(t) AS TINYINT) AS hour, era5_lat, era5_lon, u_wind_850, v_wind_850 FROM (
  SELECT times[i // (len(latitude) * len(longitude)) + 1] AS t, latitude[(i // len(longitude)) % len(latitude) + 1] AS era5_lat,
         longitude[i % len(longitude) + 1] AS era5_lon, u_wind_850[i + 1] AS u_wind_850, v_wind_850[i + 1] AS v_wind_850
  FROM (SELECT *, unnest(range(len(u_wind_850))) AS i FROM blocks))
"""

DECODED_WIND_ROWS_SQL = f"WITH blocks AS ({_GOOD_BLOCKS_SQL}) {_ELEMENTS_SQL}"

INGEST_WIND_CUBES_SQL = f"""
WITH blocks AS (SELECT DISTINCT * EXCLUDE (block_path) FROM ({_GOOD_BLOCKS_SQL}))
SELECT date, hour, era5_lat, era5_lon, CAST(avg(u_wind_850) FILTER (NOT isnan(u_wind_850)) AS FLOAT) AS u_wind_850,
       CAST(avg(v_wind_850) FILTER (NOT isnan(v_wind_850)) AS FLOAT) AS v_wind_850
FROM ({_ELEMENTS_SQL}) WHERE date NOT IN (SELECT date FROM wind) GROUP BY ALL
"""
