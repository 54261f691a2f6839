"""Upkeep of the labelled feature table: new granules in, and only the dates they touch computed again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumetrace.operators.by_date import follow_input
from plumetrace.operators.quality import PIXEL_COLUMNS
from plumetrace.plans import ingestion
from plumetrace.plans.labelling import FEATURE_COLUMNS, FEATURE_SCHEMA, Inputs, features_sql, labelled_features
from plumetrace.session import on_dates, read_table, work_path
from plumetrace.sources import granules as G

DATES_PER_STEP = 8


def pixel_marks(pixels: DataFrame, status: DataFrame) -> DataFrame:
    """(date, input_mark) from the number of delivered pixels and the names of the granules ingested since.

    Both are cheap next to reading the pixels: one narrow column, and a log with one line for each granule.
    """
    name = G.file_name(F.col("file_path"))
    added = (status.where(F.col("rows_out") > 0).select("file_path", F.to_date(G.start_time_of(name)).alias("date")).distinct()
             .groupBy("date").agg(F.bit_xor(F.xxhash64("file_path")).alias("files"), F.count(F.lit(1)).alias("n_files")))
    delivered = pixels.groupBy("date").agg(F.count(F.lit(1)).alias("n_pixels"))
    return delivered.join(added, "date", "full").select("date", F.xxhash64("n_pixels", "files", "n_files").alias("input_mark"))


def update_features(spark: SparkSession, inputs: Inputs, files: DataFrame, granule_vars: DataFrame, log: DataFrame,
                    store: str) -> DataFrame:
    """Ingest the granules that no run has finished, then bring the feature table in ``store`` up to date.

    Delivered pixels stay where they are; those of new granules are appended to ``store``/ingest/pixels, with
    one status line for each granule in ``store``/ingest/status. Only dates that got new pixels of either product
    are computed and written again. Returns the whole table; a run without new granules returns it as it was.
    """
    added = ingestion.ingest(spark, files, granule_vars, log, f"{store}/ingest")
    status = spark.read.schema(ingestion.STATUS_LINES).parquet(f"{store}/ingest/status")

    def features_of(dates: list) -> DataFrame:
        pixels = on_dates(inputs.pixels.select(*PIXEL_COLUMNS), dates).unionByName(on_dates(added, dates))
        return labelled_features(Inputs(pixels, on_dates(inputs.wind, dates), inputs.sources), "wind", keep=("date",))

    schema = StructType.fromDDL(f"date date, {FEATURE_SCHEMA['wind']}")
    return follow_input(spark, pixel_marks(inputs.pixels, status), features_of, schema, f"{store}/features", DATES_PER_STEP)


def update_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table, by date, after the pending granules have been taken in."""
    tables = [read_table(spark, data_dir, t) for t in ("granule_files", "granule_vars", "ingest_log")]
    return update_features(spark, Inputs.load(spark, data_dir), *tables, work_path(spark, "feature_updates", data_dir))


UPDATE_LABELLED_FEATURES_SQL = f"""
WITH new_pixels AS ({ingestion.INGEST_GRANULES_SQL}),
pixels AS (SELECT {', '.join(PIXEL_COLUMNS)} FROM main.pixels UNION ALL SELECT {', '.join(PIXEL_COLUMNS)} FROM new_pixels)
SELECT date, {', '.join(FEATURE_COLUMNS['wind'])} FROM ({features_sql('wind')})
"""
