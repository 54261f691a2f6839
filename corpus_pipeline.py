"""Prepares a text corpus for training: from raw documents to the token ids of those worth keeping.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept. All but the last
return rows of the same columns as ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.llm import bpe, decontamination, private_data, simhash, toxicity
from plumetrace.llm.storage import written
from plumetrace.session import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for toxic. It learns from the labels in ``data_dir``."""
    return toxicity.without_toxic(docs, toxicity.fit_on_labels(spark, data_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats items of the benchmark in ``data_dir``."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    replaced = private_data.with_surrogates(docs)
    return replaced.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else replaced


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, packed, and whether decoding them gives the text again."""
    return bpe.tokenized(spark, docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("private_data", replace_private_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of each is stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
