"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch holds the ``SIZE`` smallest different hashes of a text's shingles (runs of ``SHINGLE``
words; a shorter text is one shingle). Sketches of parts merge into the sketch of the whole, and
two sketches tell how much their texts share. As a column, a sketch is base64 text of big-endian
64-bit numbers in ascending order; a text without words has the empty sketch.
"""

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumetrace.llm.hashing import combine, text_chunks, word_hashes

SHINGLE = 5
SIZE = 128
# Characters hashed at once; a longer text is hashed alone.
CHUNK_CHARS = 1 << 18

# Scripts written without blanks (South-East Asian, Tibetan, kana, Chinese characters): each character is a word.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def sketch_texts(texts: list[str], shingle: int = SHINGLE, size: int = SIZE) -> list[np.ndarray]:
    """The sketch of each text."""
    hashes, offsets = word_hashes([text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text) for text in texts])
    count = max(0, len(hashes) - shingle + 1)
    shingles = combine(*(hashes[i:i + count] for i in range(shingle)))
    sketches = []
    for first, end in zip(offsets[:-1], offsets[1:]):
        if end - first >= shingle:
            own = shingles[first:end - shingle + 1]
        else:
            own = combine(*(hashes[i:i + 1] for i in range(first, end))) if end > first else hashes[:0]
        sketches.append(np.unique(own)[:size])
    return sketches


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def from_text(text: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text or ""), dtype=">u8").astype(np.uint64)


def merge(sketches: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The sketch of all texts together."""
    return np.unique(np.concatenate([np.empty(0, np.uint64), *sketches]))[:size]


def distinct_shingles(sketch: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of different shingles; exact below ``size``."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * 2.0**64 / float(sketch[size - 1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of either text that both have; 1 for two texts without words."""
    both = merge([a, b], size)
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True)).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    if not len(a):
        return 1.0
    shared = resemblance(a, b, size) * distinct_shingles(merge([a, b], size), size)
    return min(1.0, shared / distinct_shingles(a, size))


def fingerprint(text: Column | str) -> Column:
    """Column of a text column's sketches; null counts as empty."""
    @F.pandas_udf("string")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([to_text(s) for texts in text_chunks(batch, CHUNK_CHARS) for s in sketch_texts(texts)], dtype=object)

    return sketched(text)


def fingerprints_and_likeness(*texts: Column | str) -> Column:
    """Sketches of several text columns (array ``fingerprints``) and the first one's ``resemblance`` to each (``likeness``).

    All in one step, so that a task needs one Python worker; null counts as empty.
    """
    @F.pandas_udf("fingerprints array<string>, likeness array<double>")
    def compared(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = [[s for part in text_chunks(column, CHUNK_CHARS) for s in sketch_texts(part)] for column in batch]
            rows = list(zip(*columns))
            yield pd.DataFrame({"fingerprints": [[to_text(s) for s in row] for row in rows],
                                "likeness": [[resemblance(row[0], s) for s in row] for row in rows]})

    return compared(*texts)


def _estimate(measure: Callable[[np.ndarray, np.ndarray], float], a: Column | str, b: Column | str) -> Column:
    @F.pandas_udf("double")
    def estimated(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([measure(from_text(x), from_text(y)) for x, y in zip(a, b)], dtype=float)

    return estimated(a, b)


def resemblance_of(a: Column | str, b: Column | str) -> Column:
    """``resemblance`` of two sketch columns."""
    return _estimate(resemblance, a, b)


def containment_of(a: Column | str, b: Column | str) -> Column:
    """``containment`` of the first of two sketch columns in the second."""
    return _estimate(containment, a, b)


def merged_fingerprints(df: DataFrame, keys: list[str], sketch: str, parts: int = 64) -> DataFrame:
    """One sketch for each group of rows, over all their texts.

    Groups are merged in ``parts`` parts first, so a group may hold most of the rows.
    """
    @F.pandas_udf("string")
    def merged(sketches: pd.Series) -> str:
        return to_text(merge([from_text(s) for s in sketches]))

    part = F.pmod(F.xxhash64(sketch), F.lit(parts)).alias("__part")
    by_part = df.groupBy(*keys, part).agg(merged(F.col(sketch)).alias(sketch))
    return by_part.groupBy(*keys).agg(merged(F.col(sketch)).alias(sketch))
