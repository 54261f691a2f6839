"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumetrace.llm.storage import join_per_key, written


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node around it: the larger ones, or the smaller ones."""
    if larger_only:
        links = links.union(links.select("low", "high"))
    smallest = links.groupBy("high").agg(F.min("low").alias("around"))
    smallest = smallest.select("high", F.least("high", "around").alias("root"))
    around = join_per_key(links, smallest, "high")
    if larger_only:
        return around.filter("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
    own = smallest.select("high", F.col("root").alias("low"))
    return around.filter("low > root").select(F.col("low").alias("high"), F.col("root").alias("low")).union(own).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, for all nodes of ``links`` but those smallest ones.

    ``links`` has one row (high, low) for each link, with high > low; the result has the same
    columns. Alternates between two rewrites that keep the components and bring every node closer
    to the smallest of its own, until nothing changes: a number of rounds that grows with the
    logarithm of the longest path.
    """
    links = written(links.select("high", "low").distinct(), "links")
    state = None
    while True:
        links = written(_towards_smallest(_towards_smallest(links, True), False), "links")
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if new == state:
            return links
        state = new
