"""Distributed statistics: prefix sums, ranks, quantiles and column summaries.

Prefix sums over a global order run without a single-partition window: rows are range
partitioned by the order (a distributed sort), each partition computes its local running sums,
and per-partition totals (one row per partition) give every partition its offset. The sorted
rows are checkpointed with their partition id, so the running sums and the totals read the same
stored ids however adaptive execution coalesces the two reads of the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumetrace.session import shared_dir

# Accuracy parameter of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def prefix_sums(df: DataFrame, order: list[Column], sums: list[str], prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums of ``sums`` along the global ``order`` (ties ordered arbitrarily,
    so callers order by a unique key)."""
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.withColumns({f"__local_{c}": F.sum(c).over(local_w) for c in sums})
    totals = ordered.groupBy("__pid").agg(*[F.sum(c).alias(f"__tot_{c}") for c in sums])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__tot_{c}").over(before), F.lit(0)).alias(f"__off_{c}")
                                       for c in sums])
    out = local.join(F.broadcast(offsets), "__pid")
    return out.select(*df.columns, *[(F.col(f"__local_{c}") + F.col(f"__off_{c}")).alias(f"{prefix}{c}") for c in sums])


def not_nan(c: str) -> Column:
    x = F.col(c)
    return F.when(~F.isnan(x), x)


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: for each column an array of approximate quantiles of its non-null, non-NaN values."""
    return df.agg(*[F.percentile_approx(not_nan(c).cast("double"), probs, accuracy).alias(c) for c in columns])


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count of non-null non-NaN values, mean, sample stddev, min, max (double)."""
    aggs = []
    for c in columns:
        x = not_nan(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                             F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("stddev"),
                             F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in columns])
    return wide.select(F.inline(arr))
