"""Benchmark decontamination: which documents repeat passages of evaluation items, and how much of them.

An item is looked for by its windows, runs of ``WINDOW`` words. A document holds a window only if it
holds all of its shingles, runs of ``SHINGLE`` words, so it is enough to look for one of them: the
rarest in the corpus. Where that shingle occurs, the window's length and the shingle's place in it
bound where the window can lie, and the words there are compared.

Everything runs as DataFrame expressions. Documents are read where they lie and never shuffled; only
the places where a rare shingle occurs are.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.llm.storage import join_per_key, written
from plumetrace.session import read_table

WINDOW = 13
SHINGLE = 3

# Windows looked for in one pass over the documents. For each of them a pass sends at most WINDOW
# numbers to every executor.
BLOCK = 100_000

# Words are runs of digits, letters and non-ASCII characters; this is what lies between them once A-Z
# are in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _passage(words: str, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _shingle(words: str, at: Column, width: int) -> Column:
    """Hash of the ``width`` words from a place (counted from 0) on."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(width)])


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The different windows of items (item_id, text): ``passage``, its ``words`` and the ``items`` with it.

    An item of fewer words is one window; one without words has none.
    """
    words = items.select("item_id", _words("text").alias("words")).filter(F.size("words") > 0)
    starts = words.withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))))
    return (starts.groupBy(_passage("words", F.col("start"), F.lit(window)).alias("passage"))
            .agg(F.collect_set("item_id").alias("items")).withColumn("words", F.split("passage", " ")))


def _blocks(windows: DataFrame, shingle: int) -> Iterator[tuple[int, DataFrame]]:
    """The windows in blocks of about ``BLOCK``, each with the width of its shingles."""
    width = F.least(F.size("words"), F.lit(shingle))
    for row in windows.groupBy(width.alias("width")).count().collect():
        parts = -(-row["count"] // BLOCK)
        for part in range(parts):
            yield row["width"], windows.filter((width == row["width"]) & (F.pmod(F.xxhash64("passage"), F.lit(parts)) == part))


def _places(documents: DataFrame, width: int) -> DataFrame:
    """Every word's place in its document (from 0) and the shingle that starts there."""
    return documents.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word").withColumn(
        "shingle", _shingle("words", F.col("at"), width))


def _rarest(windows: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """The shingle to look for, for each window that the documents may hold."""
    shingles = windows.select("passage", "words", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("offset"))
    shingles = shingles.select("passage", F.size("words").alias("size"), "offset",
                               _shingle("words", F.col("offset"), width).alias("shingle"))
    wanted = F.broadcast(shingles.select("shingle").distinct())  # at most WINDOW numbers for each window of a block
    counts = _places(documents, width).join(wanted, "shingle").groupBy("shingle").count()
    first = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset", "size")).alias("first")
    return (shingles.join(counts, "shingle", "left").groupBy("passage").agg(first).filter("first.count > 0")
            .select("first.shingle", "first.offset", "first.size", F.xxhash64("passage").alias("hash")))


def contained_windows(documents: DataFrame, windows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Where texts hold windows: (text_key, start, end, items), once for all copies of a text.

    ``documents`` has ``text_key``, which is the same for equal texts, and ``words``.
    """
    found = None
    for width, block in _blocks(windows, shingle):
        rarest = F.broadcast(written(_rarest(block, documents, width), "shingles"))  # four numbers for each window of a block
        start = F.col("at") - F.col("offset")
        near = (_places(documents, width).join(rarest, "shingle")
                .filter((start >= 0) & (start + F.col("size") <= F.size("words")))
                .select("text_key", start.alias("start"), (start + F.col("size")).alias("end"), "hash",
                        _passage("words", start + 1, F.col("size")).alias("passage"))
                .filter(F.xxhash64("passage") == F.col("hash")).drop("hash").distinct())
        held = near.join(block.select("passage", "items"), "passage").drop("passage")
        found = held if found is None else found.union(held)
    if found is None:
        return documents.sparkSession.createDataFrame([], "text_key string, start int, end int, items array<string>")
    return found


def _covered(spans: str) -> Column:
    """Number of places in a sorted array of spans (start, end) that may overlap."""
    step = lambda done, span: F.struct(
        (done["n"] + F.greatest(span["end"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
        F.greatest(span["end"], done["end"]).alias("end"))
    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)["n"]


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row (doc_id, text): its words, those within windows of items, and the items.

    Returns doc_id, text_key, n_words, n_hit and ``items``, the sorted ids as strings. A null text
    has no words, an item with a null id counts towards ``n_hit`` only, and repeated rows stay.
    """
    keyed = documents.select("doc_id", F.sha1(F.coalesce("text", F.lit(""))).alias("text_key"), _words("text").alias("words"))
    windows = written(item_windows(items.select(F.col("item_id").cast("string"), "text"), window), "windows")
    found = contained_windows(keyed.drop("doc_id"), windows).groupBy("text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hits = written(found.select("text_key", _covered("spans").alias("n_hit"), "items"), "hits")
    sizes = keyed.select("doc_id", "text_key", F.size("words").alias("n_words"))
    return join_per_key(sizes, hits, "text_key", "left").select(
        "doc_id", "text_key", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """Whether a twentieth of a document's words or more lie within windows of items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that are contaminated; null and empty texts stay."""
    bad = written(contamination(documents, items).filter(is_contaminated()).select("text_key").distinct(), "contaminated")
    return documents.join(bad, F.sha1("text") == bad["text_key"], "left_anti").select(documents.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of ``benchmark``, with a digest of the items' ids."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
