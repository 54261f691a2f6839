"""Exact search for the vectors with the greatest inner products with given queries.

Each task goes through its vectors from the longest to the shortest. Both sides are turned so that the
queries lie mostly along the first few axes: the sum over these, and the lengths of what is left on either
side, bound an inner product (Cauchy-Schwarz). Only pairs whose bound reaches the results found so far are
computed in full, and a task ends once the lengths alone rule out all that follows.

Vectors are arrays of whole numbers, so that scores are exact; ``quantized`` makes them from fractions.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumetrace.llm.storage import new_folder
from plumetrace.session import read_table

TOP = 5
SCALE = 256
# Every vec_id divisible by this is a query of ``top_matches``.
QUERY_STEP = 50

# Queries sent to all tasks at once; more of them take several passes over the vectors.
QUERY_BLOCK = 16_384
# The longest vectors of the table, which give each query a score to reach from the start.
LEADING = 1024
# Pairs held at once, and the share of the queries' squared lengths that the first axes hold.
PAIRS = 1 << 20
HEAD_SHARE = 0.7
# Vectors with a greater sum of squares are left out: their scores may not fit a 64-bit number.
MOST_SQUARES = 2.0**62


def quantized(vector: Column | str, scale: int = SCALE) -> Column:
    """Whole-number components: ``floor(scale * x)``. Null for vectors with a null or non-finite component."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < 2.0**62))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x)))


def _usable(rows: DataFrame) -> DataFrame:
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return rows.select("vec_id", F.col("vector").cast("array<long>"), squares.alias("squares")).filter(
        F.col("vec_id").isNotNull() & (F.col("squares") < MOST_SQUARES))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    matrix = np.zeros((len(sizes), width), dtype=np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width  # beyond it, all queries are zero
    matrix[np.repeat(np.arange(len(sizes)), sizes)[inside], place[inside]] = flat[inside]
    return matrix


def _exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows; floating point is exact, and faster, as long as they stay below 2**52."""
    most = np.sqrt((a.astype(float) ** 2).sum(1).max(initial=0) * (b.astype(float) ** 2).sum(1).max(initial=0))
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if most < 2.0**52 else a @ b.T


class Searcher:
    """Keeps the best ``top`` (score, smaller id first) of all vectors shown to it, for each of its queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, top: int):
        self.ids, self.queries, self.top = ids, queries, top
        energy, axes = np.linalg.eigh(queries.T.astype(float) @ queries)
        self.axes = axes[:, ::-1]
        share = np.cumsum(energy[::-1]) / max(energy.sum(), 1e-300)
        self.head = int(np.searchsorted(share, HEAD_SHARE)) + 1
        self.turned, self.lengths, self.rest = self._turn(queries)
        self.least = np.full(len(ids), np.iinfo(np.int64).min)
        self.found = np.empty((0, 3), dtype=np.int64)  # place of the query, vec_id, score

    def _turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = vectors @ self.axes
        return turned[:, :self.head], np.linalg.norm(turned, axis=1), np.linalg.norm(turned[:, self.head:], axis=1)

    def start_from(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Let some vectors set the score to reach, without keeping them."""
        self.show(ids, vectors)
        self.found = self.found[:0]

    def show(self, ids: np.ndarray, vectors: np.ndarray) -> bool:
        """Take in vectors sorted by descending length; false if shorter ones can't matter any more."""
        step = max(1, PAIRS // max(1, len(self.ids)))
        for start in range(0, len(ids), step):
            own_ids, own = ids[start:start + step], vectors[start:start + step]
            turned, lengths, rest = self._turn(own)
            reach = self.lengths * lengths.max() * (1 + 1e-9) + 0.5
            live = np.flatnonzero(reach >= self.least)
            if not len(live):
                return False
            bound = self.turned[live] @ turned.T + np.outer(self.rest[live], rest)
            near = bound + 0.5 + 1e-9 * np.outer(self.lengths[live], lengths) >= self.least[live, None]
            near &= self.ids[live, None] != own_ids
            some, which = near.any(axis=1), near.any(axis=0)
            places = live[some]
            scores = _exact_products(self.queries[places], own[which])
            query, vector = np.nonzero(near[np.ix_(some, which)] & (scores >= self.least[places, None]))
            self._keep(np.column_stack([places[query], own_ids[which][vector], scores[query, vector]]))
        return True

    def _keep(self, more: np.ndarray) -> None:
        found = np.concatenate([self.found, more])
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        rank = np.arange(len(found)) - first
        self.found = found[rank < self.top]
        last = found[rank == self.top - 1]
        self.least[last[:, 0]] = np.maximum(self.least[last[:, 0]], last[:, 2])


def _search(searcher: Searcher) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not searcher.show(batch["vec_id"].to_numpy(), _matrix(batch["vector"], searcher.queries.shape[1])):
                break
        query, vector, score = searcher.found.T
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, searcher.ids[query], vector, score)],
                                         ["query", "query_id", "vec_id", "score"])

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """For each query the ``top`` vectors with the greatest inner products: query_id, rank from 1, vec_id, score.

    Both tables have a long ``vec_id`` and whole-number ``vector``; shorter vectors count as filled up with
    zeros. Ties go to the smaller vec_id. A query isn't matched with rows of its own vec_id; other repeated
    rows count each. Repeated queries count once, and a vec_id with several vectors gets a ranking for each.
    Rows with a null vec_id, vector or component take no part.
    """
    spark = vectors.sparkSession
    vectors, queries = _usable(vectors), _usable(queries).distinct()
    blocks = -(-queries.count() // QUERY_BLOCK)
    leading = vectors.orderBy(F.desc("squares"), "vec_id").limit(LEADING).toArrow().combine_chunks()
    path = new_folder(spark, "inner_products")
    kind = "query long, query_id long, vec_id long, score long"
    spark.createDataFrame([], f"block int, {kind}").write.parquet(path)
    for block in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        width = max(1, max(own["vector"].combine_chunks().value_lengths().to_pylist()))
        searcher = Searcher(own["vec_id"].to_numpy(), _matrix(own["vector"].combine_chunks(), width), top)
        searcher.start_from(leading["vec_id"].to_numpy(), _matrix(leading["vector"].combine_chunks(), width))
        found = vectors.sortWithinPartitions(F.desc("squares")).select("vec_id", "vector").mapInArrow(_search(searcher), kind)
        found.select(F.lit(block).alias("block"), "*").write.mode("append").parquet(path)
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.parquet(path).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every fiftieth embedding among all others, to judge approximate indexes by."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
