"""Intermediate tables in the shared folder, and joins that bear hot keys."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, stored where all executors can read it, and read back.

    Later steps don't repeat its work, also when executors are lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with a grouped table that has one row for each key; a key may hold most of the rows.

    A grouped table lies dealt out by its key already, and Spark would bring the rows to it as they
    are. The second join key makes Spark deal out both sides for this join, and such partitions may
    be split at run time when one key is hot.
    """
    second = "__second_key"
    joined = rows.withColumn(second, F.hash(key)).join(per_key.withColumn(second, F.hash(key)), [key, second], how)
    return joined.drop(second)
