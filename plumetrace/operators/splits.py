"""Repeatable train / test splits that do not depend on partitioning.

Sides come from a hash of row content (or of the source name), never from partition order, so
the same input gives the same split on any cluster. Counts are exact: rows are ranked by hash
within their label with a distributed prefix count, and the first round(0.8 n) go to train.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plumetrace.operators.stats import prefix_sums

TRAIN_FRACTION = 0.8
SEED = 42


def _row_hash(cols: list[str]) -> F.Column:
    return F.xxhash64(F.lit(SEED), *cols)


def stratified_split(df: DataFrame, label: str = "label", fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Row-level split within each label: exactly round(fraction * n) train rows per label.

    Rows equal in every column are interchangeable, so ordering by (label, hash, all columns)
    makes the assignment independent of input order and partitioning.
    """
    cols = df.columns
    keyed = df.withColumns({"__h": _row_hash(cols), "__one": F.lit(1)})
    order = [F.col(label).asc_nulls_first(), F.col("__h").asc(), *[F.col(c).asc_nulls_first() for c in cols]]
    ranked = prefix_sums(keyed, order, ["__one"], prefix="__rank")
    sizes = ranked.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(label, "__n", F.coalesce(F.sum("__n").over(
        Window.orderBy(F.col(label).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    out = ranked.join(F.broadcast(offsets), ranked[label].eqNullSafe(offsets[label])).drop(offsets[label])
    within = F.col("__rank__one") - F.col("__before")
    side = F.when(within <= F.round(F.col("__n") * fraction), "train").otherwise("test")
    return out.select(*cols, side.alias("side"))


def source_sides(df: DataFrame, name: str = "nearest_source_name", label: str = "label",
                 fraction: float = TRAIN_FRACTION) -> DataFrame:
    """(name, side) for every distinct source: whole sources go to one side.

    A name's class is its smallest label; within a class, names are ranked by hash and the first
    round(fraction * s) go to train; a class of two sources or more keeps one for test. The table
    has one row per catalogue source, so the per-class window is small.
    """
    names = df.groupBy(name).agg(F.min(label).alias("__cls"))
    w = Window.partitionBy("__cls").orderBy(F.xxhash64(F.lit(SEED), F.col(name)), F.col(name))
    ranked = names.withColumns({"__r": F.row_number().over(w), "__s": F.count(F.lit(1)).over(Window.partitionBy("__cls"))})
    n_train = F.least(F.round(F.col("__s") * fraction), F.greatest(F.lit(1), F.col("__s") - 1))
    side = F.when(F.col("__r") <= n_train, "train").otherwise("test")
    return ranked.select(name, side.alias("side"))


def source_group_split(df: DataFrame, name: str = "nearest_source_name", label: str = "label",
                       fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Every row with the side of its source (joined from the per-source table)."""
    sides = source_sides(df, name, label, fraction)
    return df.join(sides, name, "left").select(*df.columns, "side")


def source_folds(df: DataFrame, folds: int, name: str = "nearest_source_name", label: str = "label") -> DataFrame:
    """(name, fold) for every distinct source: all its rows lie in one fold, numbered from 0.

    Sources are dealt out in the order of a hash, those that have both labels first and the others of each
    label after them. So a label that occurs with ``folds`` sources or more has rows in every fold. The table has
    one row per catalogue source, so the windows are small.
    """
    names = df.groupBy(name).agg(F.min(label).alias("__low"), F.max(label).alias("__high"))
    both = F.col("__low") != F.col("__high")
    group = Window.partitionBy(F.when(both, -1).otherwise(F.col("__low")))
    place = F.row_number().over(group.orderBy(F.xxhash64(F.lit(SEED), F.col(name)), F.col(name))) - 1
    after = F.when(both, 0).otherwise(F.sum(both.cast("int")).over(Window.partitionBy(F.lit(0))))
    return names.select(name, ((place + after) % folds).cast("int").alias("fold"))
