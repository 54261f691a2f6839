"""The trie of conversation openings, to see what a cache of shared prefixes saves.

A node stands for a sequence of first turns, and its members are the conversations that start with it.
Prefixes are named by the recursion of van Emde Boas trees: sequences are cut at half their depth, the upper
trie and the forest of lower ones are built at the same time in the same way, and the names of the cut
prefixes go into the lower forest. Totals of subtrees are grafted upward along the same cuts. A depth of n
thus takes log n steps instead of n, for all conversations of a batch at once.

Longer conversations are cut into pieces of ``PIECE`` turns first, so that no row grows with them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumetrace.llm.hashing import combine
from plumetrace.llm.storage import written
from plumetrace.llm.turns import joined_digests, with_position

PIECE = 4096


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) with two hashes and the number of words in the place of role and text.

    A null role or text counts as empty. Words are separated by ASCII white space.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), role, text).alias("b"),
                                F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def name_prefixes(names: np.ndarray, place: np.ndarray, height: int) -> np.ndarray:
    """From hashes of turns the names of the prefixes that they end.

    Sequences lie one after the other; ``place`` counts from 0 in each, below ``height``, a power of two.
    """
    if height == 1:
        return names.copy()
    half = height // 2
    names = name_prefixes(names, place, half)  # both halves are sequences of half the height
    lower = np.flatnonzero(place & half)
    cut = lower - (place[lower] & (half - 1)) - 1
    names[lower] = combine(names[cut], names[lower])
    return names


def graft_totals(values: np.ndarray, place: np.ndarray, size: np.ndarray, height: int) -> np.ndarray:
    """The sum of each place's value and all below it in its sequence of ``size`` places."""
    if height == 1:
        return values.copy()
    half = height // 2
    totals = graft_totals(values, place, size, half)
    down = half - (place & (half - 1))
    upper = np.flatnonzero((place & half == 0) & (place + down < size))
    totals[upper] += totals[upper + down[upper]]
    return totals


def _layout(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Place of each element in its list, size of that list, and a power of two that holds the longest."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return place, np.repeat(sizes, sizes), 1 << max(0, int(sizes.max(initial=1)) - 1).bit_length()


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place, _, height = _layout(batch["a"])
        ends = np.append(0, np.cumsum(batch["a"].value_lengths().to_numpy(zero_copy_only=False))).astype(np.int32)
        lanes = [name_prefixes(batch[lane].flatten().to_numpy().astype(np.uint64), place, height).astype(np.int64) for lane in "ab"]
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(lane)) for lane in lanes]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["piece"], *lists, batch["words"]], ["conv_id", "piece", "a", "b", "words"])


def _named_pieces(turns: DataFrame) -> DataFrame:
    """Pieces of conversations: prefix names ``a`` and ``b``, ``words`` by depth, and the name above the piece."""
    piece = F.floor(F.col("depth") / PIECE).alias("piece")
    pieces = turns.groupBy("conv_id", piece).agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", "words"))).alias("t"))
    kind = "conv_id long, piece long, a array<long>, b array<long>, words array<long>"
    named = written(pieces.select("conv_id", "piece", "t.a", "t.b", "t.words").mapInArrow(_name, kind), "prefixes")
    none = F.lit(None).cast("long")
    if not named.agg(F.max("piece")).first()[0]:
        return named.select("*", none.alias("above_a"), none.alias("above_b"))
    # The names in a piece also depend on all pieces before it.
    so_far = Window.partitionBy("conv_id").orderBy("piece")
    ends = named.filter(F.size("a") == PIECE).select("conv_id", "piece", F.element_at("a", -1).alias("end_a"), F.element_at("b", -1).alias("end_b"))
    for lane in "ab":
        mixed = F.bit_xor(F.xxhash64(F.lit(lane), "piece", "end_a", "end_b"))
        ends = ends.withColumn(f"from_{lane}", mixed.over(so_far))
        before = F.coalesce(F.lag(f"from_{lane}").over(so_far), F.lit(0).cast("long"))
        ends = ends.withColumn(f"above_{lane}", F.col(f"end_{lane}").bitwiseXOR(before))
    starts = ends.select("conv_id", (F.col("piece") + 1).alias("piece"), "from_a", "from_b", "above_a", "above_b")
    joined = named.join(starts, ["conv_id", "piece"], "left")
    lanes = [F.expr(f"transform({lane}, x -> x ^ coalesce(from_{lane}, 0L))").alias(lane) for lane in "ab"]
    return written(joined.select("conv_id", "piece", *lanes, "words", "above_a", "above_b"), "prefixes")


def _last_prefixes(named: DataFrame) -> DataFrame:
    """The node (a, b) at which each conversation ends."""
    last = F.max_by(F.struct(F.element_at("a", -1).alias("a"), F.element_at("b", -1).alias("b")), "piece")
    return named.groupBy("conv_id").agg(last.alias("last")).select("conv_id", "last.a", "last.b")


def _nodes(named: DataFrame, ends: DataFrame) -> DataFrame:
    """One row for each node, with its smallest member ``conv_id`` and what it adds to totals."""
    above = [F.concat(F.array(f"above_{lane}"), F.expr(f"slice({lane}, 1, size({lane}) - 1)")).alias(f"above_{lane}") for lane in "ab"]
    steps = named.select("conv_id", "piece", F.posexplode(F.arrays_zip("a", "b", "words", *above)).alias("place", "t"))
    steps = steps.select("conv_id", (F.col("piece") * PIECE + F.col("place")).alias("depth"), "t.*", F.lit(0).alias("ends"))
    none = F.lit(None).cast("long")
    ending = ends.select(none.alias("conv_id"), none.alias("depth"), "a", "b", *[none.alias(c) for c in ("words", "above_a", "above_b")], F.lit(1).alias("ends"))
    nodes = steps.union(ending).groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.sum("ends").alias("ends"),
        *[F.max(c).alias(c) for c in ("depth", "words", "above_a", "above_b")])
    return nodes.select("a", "b", "conv_id", "depth", "above_a", "above_b", "n_convs", (F.col("ends") == F.col("n_convs")).cast("long").alias("leaves"),
                        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place, size, height = _layout(batch["a"])
        own = batch["leaves"].value_lengths().to_numpy(zero_copy_only=False)
        ends = np.cumsum(batch["a"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        # Nodes whose smallest member is this conversation are the last ones of its path.
        owned = place >= size - np.repeat(own, np.diff(ends, prepend=0))
        columns = []
        for name in ("leaves", "saved"):
            values = np.zeros(len(place), dtype=np.int64)
            values[owned] = batch[name].flatten().to_numpy()
            values[ends - 1] += batch[f"later_{name}"].to_numpy()
            columns.append(graft_totals(values, place, size, height))
        some = np.flatnonzero(columns[0] | columns[1])
        names = [batch[lane].flatten().to_numpy()[some] for lane in "ab"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*names, columns[0][some], columns[1][some])], ["a", "b", "leaves", "saved"])


def _totals(named: DataFrame, nodes: DataFrame) -> DataFrame:
    """What each conversation's own nodes add to the totals of every node on its path."""
    piece = F.floor(F.col("depth") / PIECE).alias("piece")
    own = nodes.groupBy("conv_id", piece).agg(F.sort_array(F.collect_list(F.struct("depth", "leaves", "saved"))).alias("t"))
    paths = named.select("conv_id", "piece", "a", "b")
    none, zero = F.array().cast("array<long>"), F.lit(0).cast("long")
    if named.agg(F.max("piece")).first()[0]:
        sums = nodes.groupBy("conv_id", piece).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        below = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
        later = named.select("conv_id", "piece").join(sums, ["conv_id", "piece"], "left").select(
            "conv_id", "piece", *[F.coalesce(F.sum(c).over(below), zero).alias(f"later_{c}") for c in ("leaves", "saved")])
        paths = paths.join(later, ["conv_id", "piece"]).join(own, ["conv_id", "piece"], "left")
    else:
        paths = paths.join(own, ["conv_id", "piece"]).select("*", zero.alias("later_leaves"), zero.alias("later_saved"))
    values = [F.coalesce(f"t.{c}", none).alias(c) for c in ("leaves", "saved")]
    return paths.select("a", "b", *values, "later_leaves", "later_saved").mapInArrow(_total, "a long, b long, leaves long, saved long")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie over ``hashed_turns``, the root included.

    A node is known by its smallest member ``conv_id`` and its ``depth``; ``parent_conv_id`` is that of the node
    above. ``n_leaves`` and ``saved_tokens`` are sums over its subtree: childless nodes, and the words that needn't
    be read again when each node's last turn is kept for its other members. ``ends_sha256`` is the digest of the
    conv_ids that end at the node, in ascending order with commas between.

    ``conv_ids`` may name conversations without turns, which end at the root. Turns with equal numbers are
    ordered by their hashes; repeated rows count as turns. Rows without a conv_id are left out.
    """
    ids = turns.select("conv_id") if conv_ids is None else turns.select("conv_id").union(conv_ids.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.filter("conv_id IS NOT NULL").distinct().select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("words"))
    placed = with_position(turns, "a", "b").select("conv_id", F.col("position") + 1, "a", "b", "words")
    named = _named_pieces(roots.union(placed))
    ends = _last_prefixes(named)
    nodes = written(_nodes(named, ends), "nodes")
    digests = joined_digests(ends.select("a", "b", "conv_id", F.col("conv_id").cast("string").alias("text"))
                             .repartition("a", "b").sortWithinPartitions("a", "b", "conv_id"), ["a", "b"], "text", ",")
    children = nodes.filter("depth > 0").select(F.col("above_a").alias("a"), F.col("above_b").alias("b"), zero, zero, F.lit(1))
    sums = _totals(named, nodes).withColumn("children", F.lit(0)).union(children).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("leaves", "saved", "children")])
    parents = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("leaves", "saved").join(sums, ["a", "b"], "left").join(digests, ["a", "b"], "left").join(parents, ["above_a", "above_b"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
