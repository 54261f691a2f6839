"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints within the distance agree in at least one of ``distance + 1`` runs of bits, and in at
least one of as many runs of the rest. Rows are dealt out by both runs, so all links are found and
no task sees the whole table. Within such a group a hierarchical index over the Gray order finds
the links. Equal fingerprints are one row throughout, however many documents share them.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.llm.components import components
from plumetrace.llm.storage import join_per_key, written
from plumetrace.session import read_table

SHINGLE = 3
DISTANCE = 3
SEED = 42
BITS = 64


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text: each bit is the majority over the hashes of its shingles; 0 without words.

    A-Z is lower-cased and words end at ASCII white space.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 15):
        octets = hashes[part:part + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """Column of a text column's fingerprints, as signed 64-bit numbers."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the binary-reflected Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """Hierarchical index over different fingerprints in Gray order.

    Every ``FANOUT`` neighbours share a parent, which holds the bits that all of them have in common.
    A node keeps only what its parent lacks. A search adds up the differences on its way down and
    leaves a whole group as soon as they exceed the distance.
    """

    FANOUT = 8
    STEP = 1 << 21  # pairs of query and node looked at together

    def __init__(self, values: np.ndarray):
        self.values = values = values[np.argsort(gray_rank(values))]
        self.root = np.arange(len(values))
        shared = np.full(len(values), ~np.uint64(0))
        levels = [(values, shared)]
        while len(values) > self.FANOUT:
            firsts = np.arange(0, len(values), self.FANOUT)
            parent = values[firsts]
            differ = values ^ np.repeat(parent, self.FANOUT)[:len(values)]
            shared = ~np.bitwise_or.reduceat(differ | ~shared, firsts)
            values = parent
            levels.append((values, shared))
        self.levels = []
        above = np.zeros(len(values), dtype=np.uint64)
        for values, shared in reversed(levels):
            self.levels.append((values, shared & ~above[:len(values)]))
            above = np.repeat(shared, self.FANOUT)

    def _uniform_roots(self) -> list[np.ndarray]:
        """For each level, the component that all members of a node belong to, or -1."""
        low = high = self.root
        found = [low]
        while len(low) > self.FANOUT:
            firsts = np.arange(0, len(low), self.FANOUT)
            low, high = np.minimum.reduceat(low, firsts), np.maximum.reduceat(high, firsts)
            found.append(np.where(low == high, low, -1))
        return found[::-1]

    def _search(self, level: int, query: np.ndarray, node: np.ndarray, spent: np.ndarray, distance: int, uniform: list):
        """Links of the given pairs of query and node, without those that are known to be connected."""
        if len(query) > self.STEP:
            for part in range(0, len(query), self.STEP):
                cut = slice(part, part + self.STEP)
                yield from self._search(level, query[cut], node[cut], spent[cut], distance, uniform)
            return
        values, own = self.levels[level]
        spent = spent + np.bitwise_count((self.values[query] ^ values[node]) & own[node])
        keep = (spent <= distance) & (uniform[level][node] != self.root[query])
        query, node, spent = query[keep], node[keep], spent[keep]
        if level == len(self.levels) - 1:
            yield query, node
        elif len(query):
            child = (node[:, None] * self.FANOUT + np.arange(self.FANOUT)).ravel()
            real = child < len(self.levels[level + 1][0])
            query, spent = np.repeat(query, self.FANOUT)[real], np.repeat(spent, self.FANOUT)[real]
            yield from self._search(level + 1, query, child[real], spent, distance, uniform)

    def _connect(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(further := self.root[self.root], self.root):
                self.root = further

    def connect(self, distance: int) -> np.ndarray:
        """Components of the fingerprints (in ``values``) under links of at most ``distance`` bits.

        Queries come in growing batches: what the first ones connect, later ones needn't visit again.
        """
        done, size = 0, 64
        while done < len(self.values):
            queries = np.arange(done, min(done + size, len(self.values)))
            tops = np.arange(len(self.levels[0][0]))
            query, node = np.repeat(queries, len(tops)), np.tile(tops, len(queries))
            uniform = self._uniform_roots()
            for a, b in list(self._search(0, query, node, np.zeros(len(query), np.int64), distance, uniform)):
                self._connect(a, b)
            done, size = done + size, size * 2
        return self.root


def _runs(free: list[int], parts: int) -> list[int]:
    """Masks that split the given bit places into equal runs."""
    return [sum(1 << int(bit) for bit in run) for run in np.array_split(free, parts)]


def agreement_masks(distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under at least one of them."""
    masks = []
    for run in _runs(list(range(BITS)), distance + 1):
        rest = [bit for bit in range(BITS) if not run >> bit & 1]
        masks += [run | second for second in _runs(rest, distance + 1)]
    return masks


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask


def _group_links(keys: np.ndarray, values: np.ndarray, ids: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links of whole groups; rows of a group lie together."""
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else np.empty(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    first = starts[sizes == 2]
    near = first[np.bitwise_count(values[first] ^ values[first + 1]) <= distance]
    found = [(ids[near], ids[near + 1])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        own, own_ids = values[start:start + size], ids[start:start + size]
        index = GrayIndex(own)
        own_ids = own_ids[np.argsort(gray_rank(own))]
        root = index.connect(distance)
        linked = root != np.arange(size)
        found.append((own_ids[linked], own_ids[root[linked]]))
    a, b = (np.concatenate(side) for side in zip(*found))
    yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["high", "low"])


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (high, low) that connect all fingerprints within ``distance``, but not all pairs of them.

    ``distinct`` has one row (id, fingerprint) for each different fingerprint.
    """
    keys = [F.struct(F.lit(i).alias("run"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
            for i, mask in enumerate(agreement_masks(distance))]
    dealt = (distinct.select("id", "fingerprint", F.explode(F.array(*keys)).alias("key"))
             .select("key.run", "key.bits", "fingerprint", "id").repartition("run", "bits")
             .sortWithinPartitions("run", "bits"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), dtype=np.int64)
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            held = np.concatenate([held, rows])
            last = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1)) if len(held) else []
            whole = last[-1] + 1 if len(last) else 0
            if whole:
                yield from _group_links(held[:whole, :2], held[:whole, 2].astype(np.uint64), held[:whole, 3], distance)
                held = held[whole:]
        yield from _group_links(held[:, :2], held[:, 2].astype(np.uint64), held[:, 3], distance)

    return dealt.mapInArrow(links, "high long, low long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint and group of every row (doc_id, text): ``component_id`` is the smallest doc_id that it reaches.

    ``keep`` names further columns to carry along.

    Null and empty texts have fingerprint 0 and are linked like any other. A row with a null doc_id
    joins the group of the rows with its fingerprint; its group is null if those are all null.
    """
    rows = written(documents.select("doc_id", *keep, fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    roots = components(fingerprint_links(distinct.filter("id IS NOT NULL"), distance))
    groups = distinct.join(roots, distinct["id"] == roots["high"], "left").select(
        "fingerprint", F.coalesce("low", "id").alias("component_id"))
    return join_per_key(rows, groups, "fingerprint").select("doc_id", *keep, "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group, that with the smallest doc_id; rows without doc_id stay.

    A doc_id may repeat: each of its rows is judged by its own text. Of several rows of a group with its
    smallest doc_id, one stays.
    """
    key = "__text_key"
    keyed = documents.withColumn(key, F.xxhash64("text"))
    found = near_duplicates(keyed, keep=(key,))
    first = found.filter("doc_id = component_id").groupBy("doc_id").agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("n"))
    later = found.filter("doc_id > component_id").select("doc_id", key)
    also = found.filter("doc_id = component_id").join(first.filter("first < last"), "doc_id").filter(f"{key} > first").select("doc_id", key)
    again = first.filter("n > 1").select("doc_id", F.col("first").alias(key))
    once = keyed.join(later.union(also).union(again).distinct(), ["doc_id", key], "left_anti")
    repeated = keyed.join(again, ["doc_id", key], "left_semi").dropDuplicates(["doc_id", key])
    return once.unionByName(repeated).select(documents.columns)


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
