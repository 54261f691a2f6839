"""Languages of texts, word by word.

Each word gets a score for every language, from the frequencies of its short byte sequences in labelled
texts. The script of a word, told from the ranges of its characters, narrows the languages down. The best
labelling of all words, where each switch between languages costs ``SWITCH``, splits a text into spans of
one language each; the language with most of the text is the text's own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumetrace.llm.hashing import text_chunks
from plumetrace.session import read_table

UNKNOWN = "und"
SWITCH = 12.0

# Learned from about this many texts of each language, drawn by a hash of their ids.
TRAINING_TEXTS = 2_000
GRAMS = (2, 4)
SLOT_BITS = 17

# First bytes in UTF-8 from which a script's characters start; what lies before them is Latin.
SCRIPTS = {"Greek": 0xCD, "Cyrillic": 0xD0, "Armenian or Hebrew": 0xD5, "Arabic": 0xD8, "Indic or Thai": 0xE0,
           "Georgian or others": 0xE1, "Latin again": 0xE2, "Chinese or Japanese": 0xE3, "Korean": 0xEA, "rare": 0xEE}
_SCRIPT = np.searchsorted(list(SCRIPTS.values()), np.arange(256), side="right").astype(np.uint8)
_SCRIPT[_SCRIPT == list(SCRIPTS).index("Latin again") + 1] = 0  # accented letters and punctuation marks
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


@dataclass
class Words:
    """The words of several texts: first byte, end, script and text of each, and the slots of all bytes."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray
    slots: list[np.ndarray]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value for each byte, and the byte behind it, for each word."""
        if not len(self.starts):
            return values[:0]
        return np.add.reduceat(values, np.column_stack([self.starts, self.ends + 1]).ravel())[::2]


def find_words(texts: list[str]) -> Words:
    """Runs of letters, A-Z in lower case."""
    encoded = [text.encode("utf-8", "replace").lower() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b"\n"]), dtype=np.uint8)
    inside = _LETTER[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    scripts = np.maximum.reduceat(_SCRIPT[data], np.column_stack([starts, ends]).ravel())[::2] if len(starts) else starts
    letters = np.where(inside, data, 0).astype(np.uint32)
    slots, gram = [], np.zeros(len(data), dtype=np.uint32)
    for back in range(max(GRAMS)):
        gram = gram * np.uint32(0x01000193)
        gram[back:] += letters[:len(letters) - back] + np.uint32(1)
        if back + 1 in GRAMS:
            mixed = (gram ^ gram >> np.uint32(15)) * np.uint32(0x9E3779B1)
            slots.append((mixed >> np.uint32(32 - SLOT_BITS)).astype(np.int64) + (len(slots) << SLOT_BITS))
    first_bytes = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return Words(starts, ends, scripts, np.searchsorted(starts, first_bytes), first_bytes, slots)


class LanguageModel:
    """Scores of byte sequences for each language, learned from counts (lang, slot, n).

    Slots behind those of the sequences count the words of each script.
    """

    SLOTS = len(GRAMS) << SLOT_BITS

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        table = np.zeros((self.SLOTS + len(SCRIPTS) + 1, len(self.languages)))
        np.add.at(table, (counts["slot"].to_numpy(), np.searchsorted(self.languages, counts["lang"])), counts["n"].to_numpy())
        grams, scripts = table[:self.SLOTS], table[self.SLOTS:]
        self.scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * self.SLOTS)).astype(np.float32)
        used = scripts >= 0.01 * scripts.sum(axis=0)  # a language's scripts hold a hundredth of its words each
        used[~used.any(axis=1)] = True
        self.narrowed = np.where(used, 0, -1e6)

    def label(self, words: Words) -> np.ndarray:
        """The language of each word, by Viterbi's algorithm on all texts at once."""
        scores = words.sums(sum(self.scores[slots] for slots in words.slots)) + self.narrowed[words.scripts]
        counts = np.diff(words.offsets)
        order = np.argsort(-counts, kind="stable")
        firsts, counts = words.offsets[order], counts[order]
        active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")  # texts with a word at each place
        best = np.zeros((len(counts), len(self.languages)))
        switched, top = np.zeros(scores.shape, dtype=bool), np.zeros(len(scores), dtype=np.int64)
        for place, n in enumerate(active):
            at, before = firsts[:n] + place, best[:n]
            top[at] = before.argmax(axis=1)
            after_switch = before.max(axis=1, keepdims=True) - SWITCH
            switched[at] = before < after_switch
            best[:n] = np.maximum(before, after_switch) + scores[at]
        labels, current = np.zeros(len(scores), dtype=np.int64), best.argmax(axis=1)
        for place in range(len(active) - 1, -1, -1):
            at = firsts[:active[place]] + place
            labels[at] = now = current[:len(at)]
            current[:len(at)] = np.where(switched[at, now], top[at], now)
        return labels

    def spans(self, texts: list[str]) -> Iterator[list[tuple[int, int, str]]]:
        """For each text its spans (start, end, language), as places in its UTF-8 bytes."""
        words = find_words(texts)
        labels = self.label(words)
        for i, (first, end) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
            own = labels[first:end]
            begins = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else []
            lasts = np.append(begins[1:], len(own)) - 1 if len(own) else []
            yield [(int(words.starts[first + a] - words.first_bytes[i]), int(words.ends[first + b] - words.first_bytes[i]),
                    self.languages[own[a]]) for a, b in zip(begins, lasts)]


def _chunk_chars(languages: int) -> int:
    return (1 << 23) // max(4, languages)


def count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts (lang, slot, n) of the byte sequences and scripts in rows (lang, text)."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for part in text_chunks(texts):
                words = find_words(part)
                inside = np.zeros(words.first_bytes[-1] + 2, dtype=bool)
                inside[words.ends] = True
                inside |= np.cumsum(np.bincount(words.starts, minlength=len(inside)) - np.bincount(words.ends, minlength=len(inside))) > 0
                slots = [s[:len(inside)][inside[:len(s)]] for s in words.slots]
                slot, n = np.unique(np.concatenate([*slots, LanguageModel.SLOTS + words.scripts.astype(np.int64)]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "slot": slot, "n": n})


def fit(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from rows (key, text, lang), about ``texts`` of each language; rows with a null are left out."""
    labelled = labelled.select("key", "text", "lang").dropna()
    share = labelled.groupBy("lang").agg((F.lit(texts * 1_000_000) / F.count("*")).alias("share"))
    # One row for each language, as in the model: sent to the texts, which stay where they are.
    drawn = labelled.join(F.broadcast(share), "lang").filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.col("share"))
    counts = drawn.select("lang", "text").mapInPandas(count_sequences, "lang string, slot long, n long")
    return LanguageModel(counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())


def identify(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, spans>`` for a text column.

    ``score`` is the share of the text's spans in its language. Texts that are null or have no letter
    are ``und``, with score 0 and no spans.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<start: long, end: long, lang: string>>")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            rows = []
            for texts in text_chunks(batch, _chunk_chars(len(model.languages))):
                if not model.languages:
                    rows += [(UNKNOWN, 0.0, [])] * len(texts)
                    continue
                for text, spans in zip(texts, model.spans(texts)):
                    sizes: dict[str, int] = {}
                    for start, end, lang in spans if any(map(str.isalpha, text)) else ():
                        sizes[lang] = sizes.get(lang, 0) + end - start
                    lang = max(sizes, key=sizes.get, default=UNKNOWN)
                    rows.append((lang, sizes[lang] / sum(sizes.values()), spans) if sizes else (UNKNOWN, 0.0, []))
            yield pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return identified(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a mark on those that training never saw, and its spans."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents.filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", "lang"))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.size("found.spans").alias("n_spans"))
