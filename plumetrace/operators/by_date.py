"""Derived tables that are kept date by date and follow their input.

Each stored date carries a mark of the input it was computed from. A run computes the dates whose mark is new
and reads back the rows whose mark is current. A date's rows count only once its mark is written, after them,
so a run may stop at any point: the next one computes what was left open, and writes it in the same place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from plumetrace.session import path_exists

MARK_SCHEMA = StructType([StructField("date", DateType()), StructField("input_mark", LongType())])


class StopRequested(RuntimeError):
    """Raised when a run is asked to stop after a number of steps."""


def content_marks(table: DataFrame) -> DataFrame:
    """(date, mark): changes when rows of the date are added, removed or altered, not with their order."""
    row = F.xxhash64(*table.columns)
    content = F.xxhash64(F.count(F.lit(1)), F.bit_xor(row), F.sum(row % F.lit(1_000_003)))
    return table.groupBy("date").agg(content.alias("mark"))


def follow_input(spark: SparkSession, marks: DataFrame, compute: Callable[[list], DataFrame], schema: StructType, store: str,
                 dates_per_step: int, stop_after_steps: int | None = None) -> DataFrame:
    """The rows of ``compute`` for all dates of ``marks`` (date, input_mark), of which finished ones are reused.

    ``compute`` gets some dates and returns their rows with a date column. There is one mark for each day, so the
    driver holds a short list. Rows of earlier marks stay in ``store`` but are not read.
    """
    current = marks.select("date", F.col("input_mark").cast("long")).collect()
    rows_path, marks_path = f"{store}/rows", f"{store}/finished"
    finished = set()
    if path_exists(spark, marks_path):
        finished = {tuple(r) for r in spark.read.schema(MARK_SCHEMA).parquet(marks_path).collect()}
    todo = sorted(tuple(r) for r in current if tuple(r) not in finished)
    for step, start in enumerate(range(0, len(todo), dates_per_step)):
        if stop_after_steps is not None and step >= stop_after_steps:
            raise StopRequested(f"stopped after {step} steps")
        some = spark.createDataFrame(todo[start:start + dates_per_step], MARK_SCHEMA)
        rows = compute([date for date, _ in todo[start:start + dates_per_step]]).join(F.broadcast(some), "date")
        (rows.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "input_mark").parquet(rows_path))
        some.coalesce(1).write.mode("append").parquet(marks_path)
    columns = [f.name for f in schema.fields]
    if not current or not path_exists(spark, rows_path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([*(f for f in schema.fields if f.name != "date"), *MARK_SCHEMA.fields])).parquet(rows_path)
    return stored.join(F.broadcast(spark.createDataFrame(current, MARK_SCHEMA)), MARK_SCHEMA.names, "left_semi").select(*columns)
