"""Toxicity score of texts: logistic regression trained online by FTRL-proximal.

Features are the words of a text, its word pairs and its pairs with one word skipped, hashed into
``2**FEATURE_BITS`` slots; a text either has a feature or not. Each weight has its own learning
rate, and an L1 penalty leaves most weights at zero, so the model stays a few kilobytes and is
broadcast to score any number of texts.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.llm.hashing import combine, text_chunks, word_hashes
from plumetrace.session import read_table

FEATURE_BITS = 20
THRESHOLD = 0.7

# Training learns from at most about this many labelled texts, drawn by a hash of their keys.
TRAINING_ROWS = 20_000
EPOCHS = 3

# Parameters of the FTRL-proximal update: learning rate, its damping, L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 0.0
# Toxic texts are the rarer class; each counts this many times.
TOXIC_WEIGHT = 3.0


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts and the row that each belongs to; a feature may come several times."""
    hashes, offsets = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    found, rows = [hashes], [row]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        found.append(combine(hashes[:-gap][same], hashes[gap:][same]) + np.uint64(gap))
        rows.append(row[gap:][same])
    slots = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)
    return slots.astype(np.int64), np.concatenate(rows)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FtrlProximal:
    """Online logistic regression over sets of feature slots. The last slot is the intercept, free of penalties."""

    def __init__(self):
        self.z = np.zeros(2**FEATURE_BITS + 1)
        self.n = np.zeros(2**FEATURE_BITS + 1)

    def weights(self, slots: np.ndarray) -> np.ndarray:
        z, free = self.z[slots], slots == 2**FEATURE_BITS
        l1, l2 = np.where(free, 0, L1), np.where(free, 0, L2)
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((BETA + np.sqrt(self.n[slots])) / ALPHA + l2)

    def learn(self, slots: np.ndarray, label: int) -> None:
        weights = self.weights(slots)
        gradient = (_sigmoid(weights.sum()) - label) * (TOXIC_WEIGHT if label else 1.0)
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * weights
        self.n[slots] = n + gradient**2


def fit_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Learn from rows (text, label) in the order given; returns the weights that aren't zero."""
    rows = []
    for batch in batches:
        labels = iter(batch["label"])
        for texts in text_chunks(batch["text"]):
            slots, row = text_features(texts)
            order = np.argsort(row, kind="stable")
            for own in np.split(slots[order], np.cumsum(np.bincount(row, minlength=len(texts)))[:-1]):
                rows.append((np.append(np.unique(own), 2**FEATURE_BITS).astype(np.int32), next(labels)))
    model = FtrlProximal()
    for _ in range(EPOCHS):
        for slots, label in rows:
            model.learn(slots, label)
    weights = model.weights(np.arange(2**FEATURE_BITS + 1))
    used = np.flatnonzero(weights)
    yield pd.DataFrame({"slot": used, "weight": weights[used]})


def fit(labelled: DataFrame) -> pd.DataFrame:
    """Weights learned from ``labelled``, a bounded table of ``key``, ``text`` and ``label`` (0 or 1).

    Texts are visited in the order of a hash of their keys, so the same rows give the same model.
    Rows with a null label are left out. Without any row the model is empty and scores 0.5.
    """
    ordered = (labelled.filter(F.col("label").isNotNull()).withColumn("__order", F.xxhash64("key"))
               .repartition(1).sortWithinPartitions("__order", "key", "text", "label").select("text", "label"))
    return ordered.mapInPandas(fit_weights, "slot long, weight double").toPandas()


def score(spark: SparkSession, text: Column, weights: pd.DataFrame) -> Column:
    """Probability, 0 to 1, that a text is toxic. Null and empty texts get the score of no words."""
    model = spark.sparkContext.broadcast((weights["slot"].to_numpy(), weights["weight"].to_numpy()))

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots, values = model.value
        dense = np.zeros(2**FEATURE_BITS + 1)
        dense[slots] = values
        for batch in batches:
            scores = [np.empty(0)]
            for texts in text_chunks(batch):
                found, row = text_features(texts)
                used = dense[found] != 0
                pairs = np.unique(row[used] << FEATURE_BITS | found[used])
                sums = np.bincount(pairs >> FEATURE_BITS, dense[pairs & (2**FEATURE_BITS - 1)], len(texts))
                scores.append(_sigmoid(sums + dense[-1]))
            yield pd.Series(np.concatenate(scores))

    return toxicity(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(spark: SparkSession, data_dir: str, rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """Weights learned from the labelled documents that aren't held out, ``rows`` of them at most."""
    labels = (read_table(spark, data_dir, "labels").filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").alias("key")).agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    texts = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    return fit(texts.join(F.broadcast(labels), "key"))  # the labels are at most ``rows`` pairs of numbers


def without_toxic(documents: DataFrame, weights: pd.DataFrame) -> DataFrame:
    """``documents`` whose text scores below ``THRESHOLD``."""
    return documents.filter(score(documents.sparkSession, F.col("text"), weights) < THRESHOLD)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with a mark on those that training never saw."""
    weights = fit_on_labels(spark, data_dir)
    documents = read_table(spark, data_dir, "documents")
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             score(spark, F.col("text"), weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
