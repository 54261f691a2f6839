"""Removal of long passages that occur more than once in a corpus, byte by byte.

Every string of ``LENGTH`` bytes has an anchor: of the ``GRAM``-byte strings in it, the one with the
smallest hash. Equal strings have equal anchors, so only strings around an anchor that occurs again can
be repeated. Strings in a row with the same anchor form a region. Regions that occur again as a whole are
repeated; of the others around one anchor, a suffix array tells which strings they share. Regions are
dealt out to shards by anchor. An anchor with very many regions has several shards; digests of their strings
are merged by binary search, one range of digests at a time.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.llm.hashing import combine, running_hash, text_chunks
from plumetrace.llm.storage import join_per_key, written
from plumetrace.session import read_table

LENGTH = 200
GRAM = 40

# Bytes sorted at once, and the regions around one anchor that go to one shard: as many as one sort holds.
SORT_BYTES = 1 << 21
SHARD_REGIONS = SORT_BYTES // 256

# Stretches of the data whose common prefixes are counted side by side.
SCANS = 2048
# Digests of one merge of shards.
MERGE_DIGESTS = 1 << 20

_PLACE_BITS = np.uint64(28)


def find_regions(texts: list[bytes]) -> pd.DataFrame:
    """The regions of all texts: ``text`` (its place in the list), ``start``, number of strings ``n``, ``anchor``, ``region``.

    The last two are hashes of the anchor and of all bytes of the region.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    firsts = np.cumsum(sizes) - sizes
    text = np.flatnonzero(sizes >= LENGTH)
    if not len(text):
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("text", "start", "n", "anchor", "region")})
    hash_between = running_hash(data)
    grams = hash_between(np.arange(len(data) - GRAM + 1), GRAM)
    below = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    ranked = grams & ~below | np.arange(len(grams), dtype=np.uint64)

    width = LENGTH - GRAM + 1  # grams in a string; their minimum comes from those of blocks cut at every width-th place
    blocks = np.append(ranked, np.full(-len(ranked) % width, ~np.uint64(0))).reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(onwards[:len(data) - LENGTH + 1], up_to[width - 1:len(data) - LENGTH + width]) & below).astype(np.int64)

    strings = sizes[text] - LENGTH + 1
    owner = np.repeat(text, strings)
    starts = np.arange(len(owner)) + np.repeat(firsts[text] - np.cumsum(strings) + strings, strings)
    anchor = anchors[starts]
    begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    n = np.diff(np.append(begins, len(starts)))
    start, anchor, owner = starts[begins], anchor[begins], owner[begins]
    region = combine(hash_between(start, n + LENGTH - 1), n.astype(np.uint64), (anchor - start).astype(np.uint64))
    return pd.DataFrame({"text": owner, "start": start - firsts[owner], "n": n, "anchor": grams[anchor].view(np.int64),
                         "region": region.view(np.int64)})


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All suffixes in order, the shorter of two first where one begins with the other.

    Larsson and Sadakane's refinement: suffixes are sorted by their first 8 bytes; each further round sorts only the
    groups that are still alike, by the ranks of what follows, and doubles the depth.
    """
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(data)]
    order = np.argsort(words)
    new = np.append(True, words[order][1:] != words[order][:-1])
    rank, reached = np.empty(len(data), dtype=np.int64), 8
    while True:
        alike = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(alike):
            return order
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
        members = order[alike]
        # The end of the data comes before everything else; the nearer it is, the shorter the suffix.
        follows = np.where(members + reached < len(data), rank[np.minimum(members + reached, len(data) - 1)], len(data) - members - reached - 1)
        within = np.argsort(rank[members] * (len(data) + reached + 1) + follows)
        order[alike] = members[within]
        follows = follows[within]
        new[alike[1:]] |= (follows[1:] != follows[:-1]) & (alike[1:] == alike[:-1] + 1)
        reached *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int = LENGTH) -> np.ndarray:
    """For each suffix, by its place in the data, how many bytes it shares with the one before it in ``order``.

    Kasai's scan: a suffix shares at most one byte less than the suffix that starts one byte earlier, so the comparison
    goes on where that one ended. Here many stretches of the data are scanned side by side. Counting stops at ``most``.
    """
    size = len(data)
    width = max(most, -(-size // SCANS))
    scans = -(-size // width)
    # Beyond the data lies a value that no byte has, so that no comparison runs past the end.
    symbols = np.append(data.astype(np.int16), np.full(scans * width - size + most + 2, -1, np.int16))
    before = np.full(scans * width + 1, size, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(scans * (width + 1), dtype=np.int16)
    start = np.arange(scans) * width
    cell = np.arange(scans) * (width + 1)
    done, length = np.zeros(scans, dtype=np.int64), np.zeros(scans, dtype=np.int64)
    other = before[start]
    while done.min() < width:
        for _ in range(64):
            longer = (symbols[start + done + length] == symbols[np.minimum(other + length, len(symbols) - 1)]) & (length < most) & (other < size)
            length += longer
            shared[cell + done] = length
            onwards = ~longer & (done < width)
            done += onwards
            length = np.maximum(length - onwards, 0)
            other = before[start + done]
    return shared.reshape(scans, width + 1)[:, :width].ravel()[:size]


def repeated_strings(regions: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each region, which of its strings occur at another place in any of them, and which are the first of their kind."""
    data = np.frombuffer(b"".join(regions), dtype=np.uint8)
    sizes = np.array([len(r) for r in regions])
    firsts = np.cumsum(sizes) - sizes
    order = suffix_array(data)
    # Suffixes that begin with the same LENGTH bytes lie together and get one number.
    kind = np.cumsum(common_prefixes(data, order)[order] < LENGTH)
    is_string = np.ones(len(data), dtype=bool)
    is_string[(np.repeat(firsts + sizes, LENGTH - 1).reshape(-1, LENGTH - 1) - np.arange(1, LENGTH)).ravel()] = False
    kept = is_string[order]
    order, kind = order[kept], kind[kept]
    same = kind[1:] == kind[:-1]
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    is_first = np.ones(len(data), dtype=bool)
    is_first[order[1:][same]] = False
    return [(repeated[a:b], is_first[a:b]) for a, b in zip(firsts, firsts + sizes - LENGTH + 1)]


def met_in_other_shards(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For sorted digests of each shard, without repeats, which of them another shard has too.

    Two shards at a time are merged: a binary search finds the place of each digest of one in the other.
    """
    firsts = np.cumsum([0, *map(len, shards)])
    met = np.zeros(firsts[-1], dtype=bool)
    merged = [(digests, np.arange(first, first + len(digests))) for digests, first in zip(shards, firsts)]
    while len(merged) > 1:
        pairs = zip(merged[::2], merged[1::2])
        rest = merged[len(merged) // 2 * 2:]
        merged = []
        for (one, own), (two, others) in pairs:
            place = np.searchsorted(one, two)
            equal = np.append(one, b"")[place] == two
            met[own[place[equal]]] = met[others[equal]] = True
            merged.append((np.insert(one, place[~equal], two[~equal]), np.insert(own, place[~equal], others[~equal])))
        merged += rest
    return [met[a:b] for a, b in zip(firsts, firsts[1:])]


def _runs(marks: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans (first, end) of repeated strings of each region (anchor, shard, shards, region, data); anchors lie together.

    Where an anchor has several shards, a digest of each different string goes with it, for the others to compare.
    """
    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row, (repeated, is_first) in zip(rows.itertuples(), repeated_strings(list(rows["data"]))):
            places = np.flatnonzero(is_first) if row.shards > 1 else ()
            digests = [{"first": int(i), "digest": xxhash.xxh3_128_digest(row.data[i:i + LENGTH])} for i in places]
            out.append((row.anchor, row.shard, row.region, [{"first": a, "end": b} for a, b in _runs(repeated)], digests))
        return pd.DataFrame(out, columns=["anchor", "shard", "region", "spans", "digests"])

    held, size = [], 0
    for batch in batches:
        for _, group in batch.groupby(["anchor", "shard"], sort=False):
            last = held[-1].iloc[-1] if held else None
            if size > SORT_BYTES and (last["anchor"], last["shard"]) != tuple(group.iloc[0][["anchor", "shard"]]):
                yield sort(pd.concat(held))
                held, size = [], 0
            held.append(group)
            size += group["data"].str.len().sum()
    if held:
        yield sort(pd.concat(held))


def _with_keys(documents: DataFrame) -> DataFrame:
    """Adds two hashes that tell texts apart, 96 bits together."""
    return documents.withColumn("key", F.xxhash64("text")).withColumn("check", F.hash("text"))


def _regions(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for part in text_chunks(batch["text"]):
                found = find_regions([text.encode("utf-8", "replace") for text in part])
                rows = batch.iloc[done + found.pop("text").to_numpy()]
                yield found.assign(key=rows["key"].to_numpy(), check=rows["check"].to_numpy())
                done += len(part)

    return texts.select("key", "check", "text").mapInPandas(find, "start int, n int, anchor long, region long, key long, check int")


def _shared_strings(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Spans of strings that regions share with others around their anchor: (anchor, region, first, end)."""
    several = regions.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    compared = join_per_key(regions, several, "anchor").select("place.*", "anchor", "region", "kinds")
    by_text = written(compared.groupBy("key", "check").agg(
        F.collect_list(F.struct("start", "n", "anchor", "region", "kinds")).alias("compared")), "compared")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(r["anchor"], r["region"], -(-r["kinds"] // SHARD_REGIONS), data[r["start"]:r["start"] + r["n"] + LENGTH - 1])
                    for text, compared in zip(batch["text"], batch["compared"]) for data in [text.encode("utf-8", "replace")]
                    for r in compared]
            yield pd.DataFrame(rows, columns=["anchor", "region", "shards", "data"])

    # one row for each different text, so that copies don't send their regions again
    different = texts.groupBy("key", "check").agg(F.first("text").alias("text"))
    pieces = (different.join(by_text, ["key", "check"]).select("text", "compared")
              .mapInPandas(cut, "anchor long, region long, shards long, data binary")
              .withColumn("shard", F.expr("pmod(region, shards)")).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard"))
    found = written(pieces.mapInPandas(_compare, "anchor long, shard long, region long, spans array<struct<first: int, end: int>>, "
                                             "digests array<struct<first: int, digest: binary>>"), "spans")
    across = _merged(found.select("anchor", "shard", "region", F.inline("digests")))
    return found.select("anchor", "region", F.inline("spans")).union(across)


def _merged(strings: DataFrame) -> DataFrame:
    """Of strings (anchor, shard, region, first, digest) those that several shards have, as spans."""
    ranges = strings.count() // MERGE_DIGESTS + 1

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            for number, rows in batch.groupby("range", sort=False):
                if held is not None and held["range"].iloc[0] != number:
                    yield shared(held)
                    held = None
                held = rows if held is None else pd.concat([held, rows])
        if held is not None:
            yield shared(held)

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anchor", "shard", "digest"])
        digests = rows["digest"].to_numpy().astype("S16")
        edges = np.flatnonzero((rows[["anchor", "shard"]].diff() != 0).any(axis=1))[1:]
        found = rows[np.concatenate(met_in_other_shards(np.split(digests, edges)))]
        return found[["anchor", "region", "first"]].assign(end=found["first"] + 1)

    dealt = strings.withColumn("range", F.pmod(F.xxhash64("digest"), F.lit(ranges))).repartition("range").sortWithinPartitions("range")
    return dealt.mapInPandas(merge, "anchor long, region long, first int, end int")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Bytes that lie in repeated strings: (key, check, spans) for each different text that has some.

    ``documents`` has the hashes of ``_with_keys``. Spans (start, end) may overlap.
    """
    found = written(_regions(documents), "regions")
    again = found.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1").select("anchor")
    found = written(join_per_key(found, again, "anchor"), "regions")
    regions = written(found.groupBy("anchor", "region").agg(
        F.count("*").alias("times"), F.min(F.struct("key", "check", "start", "n")).alias("place")), "regions")
    shared = _shared_strings(regions, documents)
    whole = regions.filter("times > 1").select("anchor", "region", F.lit(0).alias("first"), F.col("place.n").alias("end"))
    strings = written(whole.union(shared).groupBy("region", "anchor").agg(F.collect_set(F.struct("first", "end")).alias("strings")), "strings")
    spans = found.join(strings, ["region", "anchor"]).select("key", "check", "start", F.inline("strings"))
    return spans.groupBy("key", "check").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("end") + LENGTH - 1).alias("end"))).alias("spans"))


def without_spans(text: str, spans: list[dict]) -> tuple[bytes, int, int]:
    """The bytes of a text outside of ``spans``, how many went, and in how many pieces."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    depth = np.zeros(len(data) + 1, dtype=np.int64)
    for span in spans:
        depth[span["start"]] += 1
        depth[span["end"]] -= 1
    removed = np.cumsum(depth[:-1]) > 0
    return data[~removed].tobytes(), int(removed.sum()), len(_runs(removed))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed, as sizes and a digest."""
    documents = _with_keys(read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    spans = written(repeated_spans(documents), "spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, removed, pieces, hashlib.sha256(kept).hexdigest(), len(kept) + removed)
                    for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"])
                    for kept, removed, pieces in [without_spans(text, () if spans is None else spans)]]
            yield pd.DataFrame(rows, columns=["doc_id", "n_removed", "n_spans", "kept_sha256", "n_bytes"])

    joined = documents.join(spans, ["key", "check"], "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(cut, "doc_id long, n_removed long, n_spans long, kept_sha256 string, n_bytes long").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
