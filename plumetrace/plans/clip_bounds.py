"""Clipping bounds of the heavy-tailed features over the latest days, from one stored summary for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from plumetrace.operators.by_date import follow_input
from plumetrace.operators.stats import not_nan
from plumetrace.plans.evaluation import HEAVY_TAILED
from plumetrace.plans.labelling import Inputs, input_marks, labelled_features
from plumetrace.session import on_dates, work_path

WINDOW_DAYS = 5
DATES_PER_STEP = 8
# A summary holds the values at this many evenly spaced ranks. Bounds of several days are then off by at most
# two of these steps, 0.0005 of all ranks.
POINTS = 4000
# Rank error of each point: one part in this number.
POINT_ACCURACY = 100_000
PERCENTS = {"p01": 1, "p25": 25, "p50": 50, "p75": 75, "p99": 99}
SUMMARY_SCHEMA = "date date, column_name string, n bigint, points array<double>"


def daily_summaries(features: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each date and column: the number of known values, and those at ``POINTS`` even ranks."""
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), not_nan(c).cast("double").alias("value")) for c in columns])
    ranks = [i / POINTS for i in range(1, POINTS + 1)]
    return features.select("date", F.inline(named)).groupBy("date", "column_name").agg(
        F.count("value").alias("n"), F.percentile_approx("value", ranks, POINT_ACCURACY).alias("points"))


def bounds_of_latest_days(summaries: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """For each date and column the count and percentiles of the values of that date and the ``days`` - 1 before it.

    A point of a day stands for an equal share of the day's values. The percentile is the first point that the
    wanted share of all values lies at or below. Sums are whole numbers, so the same summaries always give the same
    bounds; a random sketch would move the bounds of earlier dates.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    reached = summaries.select("column_name", "n", "points", "date", later.alias("later")).withColumn("date", F.date_add("date", F.col("later")))
    reached = reached.join(summaries.select("date", "column_name"), ["date", "column_name"], "left_semi")
    counts = reached.groupBy("date", "column_name").agg(F.sum("n").alias("n"))
    weights = reached.select("date", "column_name", F.col("n").alias("weight"), F.explode("points").alias("value"))
    weights = weights.groupBy("date", "column_name", "value").agg(F.sum("weight").alias("weight"))
    # At most days * POINTS rows for each date and column.
    up_to = F.sum("weight").over(Window.partitionBy("date", "column_name").orderBy("value"))
    ranked = weights.withColumn("up_to", up_to).join(counts, ["date", "column_name"])
    found = ranked.groupBy("date", "column_name").agg(
        *[F.min(F.when(F.col("up_to") * 100 >= F.col("n") * POINTS * percent, F.col("value"))).alias(p) for p, percent in PERCENTS.items()])
    return counts.join(found, ["date", "column_name"], "left").select("date", "column_name", "n", *PERCENTS)


def rolling_bounds(spark: SparkSession, inputs: Inputs, store: str) -> DataFrame:
    """Bring the daily summaries in ``store`` up to date and return the bounds of every date.

    Features are computed only for dates whose pixels, winds or catalogue are new or changed.
    """
    columns = HEAVY_TAILED["wind"]

    def summaries_of(dates: list) -> DataFrame:
        some = Inputs(on_dates(inputs.pixels, dates), on_dates(inputs.wind, dates), inputs.sources)
        return daily_summaries(labelled_features(some, "wind", keep=("date",)), columns)

    summaries = follow_input(spark, input_marks(inputs), summaries_of, StructType.fromDDL(SUMMARY_SCHEMA), store, DATES_PER_STEP)
    return bounds_of_latest_days(summaries)


def rolling_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipping bounds of the heavy-tailed features for each date, over that day and the four before it."""
    return rolling_bounds(spark, Inputs.load(spark, data_dir), work_path(spark, "daily_summaries", data_dir))
