"""Turns of conversations: their order, and digests of what belongs together.

A conversation may hold a large share of all turns, so nothing here gathers one whole.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
# Turns of a conversation are numbered in parts that span this many turn numbers.
SPAN = 4096


def with_position(turns: DataFrame, *ties: str) -> DataFrame:
    """Adds each row's ``position`` in its conversation, from 0: by ``turn`` (nulls first), then by ``ties``.

    Rows without a conv_id belong to no conversation and are left out.
    """
    part = F.floor(F.col("turn") / SPAN)
    turns = turns.filter("conv_id IS NOT NULL").withColumn("__part", F.coalesce(part, F.lit(-2**63)))
    own = Window.partitionBy("conv_id", "__part").orderBy(F.asc_nulls_first("turn"), *ties)
    before = Window.partitionBy("conv_id").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv_id", "__part").agg(F.count("*").alias("n"))
    offsets = sizes.withColumn("__before", F.sum("n").over(before)).filter("__before > 0").drop("n")
    placed = turns.withColumn("position", F.row_number().over(own) - F.lit(1)).join(offsets, ["conv_id", "__part"], "left")
    position = (F.col("position") + F.coalesce("__before", F.lit(0))).cast("long")
    return placed.withColumn("position", position).drop("__part", "__before")


def joined_digests(rows: DataFrame, keys: list[str], text: str, separator: str) -> DataFrame:
    """SHA-256 (``sha256``, hexadecimal) of each key's texts, joined in the order in which they lie.

    Rows of a key must lie together in one partition; they are hashed as they pass, never held together.
    """
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()

        def record(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*[(*key, digest) for key, digest in found])
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*keys, "sha256"])

        for batch in batches:
            own, texts, found = np.column_stack([batch[k].to_numpy() for k in keys]), batch[text].to_pylist(), []
            starts = np.flatnonzero(np.append(True, (own[1:] != own[:-1]).any(axis=1))) if len(own) else []
            for start, end in zip(starts, [*starts[1:], len(own)]):
                key, joined = tuple(own[start].tolist()), separator.join(texts[start:end])
                if key == current:
                    joined = separator + joined
                else:
                    if current is not None:
                        found.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(joined.encode("utf-8", "replace"))
            if found:
                yield record(found)
        if current is not None:
            yield record([(current, state.hexdigest())])

    return rows.select(*keys, text).mapInArrow(digests, ", ".join([*kinds, "sha256 string"]))
