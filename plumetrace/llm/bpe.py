"""Byte-level BPE encoding and decoding with a public rank file.

Texts are split by the tokenizer's own pattern and merged by its ranks with the tiktoken library.
Token ids are kept packed, four little-endian bytes each, the layout that training loaders map into
memory; ``numpy.frombuffer(ids, "<u4")`` gives the numbers.
"""

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.session import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in parts of about this many characters.
PART_CHARS = 100_000
# No match of the split pattern goes on from a word character to white space, so a text may be cut here.
_SAFE_CUT = re.compile(r"\w(?=[ \n])")
# White space of this length and more is kept from the split pattern, which can't look ahead that far.
LONG_SPACE = 10_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text where the split pattern cuts it anyway, into parts of ``size`` characters or little more."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size - 1)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """Packed token ids of a text; none for null."""
    text, start, parts = text or "", 0, []
    for space in _LONG_SPACE.finditer(text):
        # The pattern takes white space as one match, but leaves its last character to a word that follows.
        end = space.end() - (space.end() < len(text))
        parts += [encoding.encode_ordinary(part) for part in safe_parts(text[start:space.start()])]
        parts.append(encoding._encode_single_piece(text[space.start():end]))
        start = end
    parts += [encoding.encode_ordinary(part) for part in safe_parts(text[start:])]
    return np.concatenate([np.array(part, dtype="<u4") for part in parts]).tobytes()


def _rank_bytes(spark: SparkSession, rank_path: str):
    """The rank file's content for all executors; its size is that of the vocabulary."""
    with open(rank_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def decode_ids(encoding: tiktoken.Encoding, ids: bytes | None) -> bytes:
    """The bytes that packed token ids stand for; ids cut within a character give its bytes so far."""
    return encoding.decode_bytes(np.frombuffer(ids or b"", dtype="<u4").tolist())


def encode_and_decode(spark: SparkSession, text: Column, rank_path: str) -> Column:
    """A text column's packed token ids (``ids``) and the bytes that they decode to (``decoded``).

    Both in one step, so that a task holds the vocabulary once. Null and empty texts give empty values.
    """
    ranks = _rank_bytes(spark, rank_path)

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks.value)
        for texts in batches:
            ids = [encode_text(encoding, text) for text in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [decode_ids(encoding, packed) for packed in ids]}, dtype=object)

    return both(text)


def _rank_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def tokenized(spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Rows (doc_id, n_tokens, ids, is_exact) of ``documents``; the last tells whether the ids decode to the text."""
    both = encode_and_decode(spark, F.col("text"), _rank_path(tokenizer_dir)).alias("both")
    same = F.col("both.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return documents.select("doc_id", "text", both).select(
        "doc_id", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"), "both.ids", same.alias("is_exact"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes, to verify a tokenized corpus.

    The last digest equals that of the text itself when the round trip is exact. Rows follow
    ``documents``: repeated rows stay, a null text counts as empty.
    """
    both = encode_and_decode(spark, F.col("text"), _rank_path(tokenizer_dir)).alias("both")
    return read_table(spark, data_dir, "documents").select("doc_id", both).select(
        "doc_id", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("both.ids", 256).alias("ids_sha256"), F.sha2("both.decoded", 256).alias("decoded_sha256"))
