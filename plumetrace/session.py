"""Session helpers: reading the input tables, recommended settings and the job work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job of this library is written for. Adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed join partitions, which the
# pixel co-location join needs (a hot orbit or cell can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to a session (settings are session scoped, not cluster wide)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table by name from a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate and output tables.

    This is the folder that ``spark.checkpoint.dir`` names, the same in every session, so that a job
    finds what an earlier session has finished. On a cluster it must be storage that all executors
    reach. A local session without the setting gets a fresh folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured and not re.match(r"local(\[|$)", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="plumetrace-"))
    return (configured or sc.getCheckpointDir()).rstrip("/")


def work_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Path of a named table of this library inside the shared folder.

    ``source`` (for example the input folder) keeps tables derived from different inputs apart,
    so resumable jobs never mix results of other inputs.
    """
    base = f"{shared_dir(spark)}/plumetrace/{name}"
    if source is None:
        return base
    return f"{base}/src={hashlib.sha1(source.encode()).hexdigest()[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly remote) file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a new place in the shared folder and read back.

    Cuts the lineage like a checkpoint. In loops it is the better choice: Spark knows the size of a written
    table, but multiplies its guesses for a checkpointed one from round to round.
    """
    path = f"{shared_dir(df.sparkSession)}/plumetrace/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The one-row side is a global aggregate, so its broadcast size is fixed; the join is an
    equi-join on a constant key.
    """
    key = "__one"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))


def append_partitioned(df: DataFrame, path: str, *keys: str) -> None:
    """Append rows to a table partitioned by ``keys``; large partitions are spread over more tasks by their size."""
    df.hint("rebalance", *keys).write.mode("append").partitionBy(*keys).parquet(path)


def on_dates(df: DataFrame, dates: list) -> DataFrame:
    """Rows of ``df`` whose date is one of ``dates`` (None standing for a null date)."""
    known = [d for d in dates if d is not None]
    keep = F.col("date").isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        keep = keep | F.col("date").isNull()
    return df.where(keep)
