"""Cheapest repair of damaged conversations, so that roles alternate and no faulty turn is left.

Each turn becomes one symbol of its role and fault. The sequences of many conversations share most of their
pairs of symbols, so Re-Pair gives frequent pairs a rule each, and pairs of rules in turn. What a symbol does to
a conversation is a small matrix: the cheapest edits that lead from one role to another. The matrix of a rule
follows from those of its two parts, and is made once for all conversations that use it. Edits are kept
as ropes, which share their parts.

A repaired conversation is empty, or an optional system turn and then one or more pairs of user and assistant.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumetrace.llm.turns import SPAN, WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for each truncated turn that stays

# A turn's letter stands for one of these roles, or another, and one of these faults, or none.
ROLES = ["system", "user", "assistant"]
FAULTS = ["truncated", "duplicate", "blank"]
_KINDS = len(ROLES) + 1
_FAULTY = 2 * _KINDS  # the symbol of all turns that must go: duplicates and blanks

# A pair of symbols that occurs less often in a batch gets no rule of its own.
LEAST_USES = 8
# Edits of up to this many letters are kept as plain text, longer ones as ropes.
PLAIN = 256

# States: the role of the last turn kept so far (none, system, user, assistant), and what may follow each.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {(_NONE, _SYSTEM), (_NONE, _USER), (_SYSTEM, _USER), (_ASSISTANT, _USER), (_USER, _ASSISTANT)}
# Fewest inserted turns that lead from one state to another.
_INSERTED = {(_NONE, _USER): 1, (_NONE, _ASSISTANT): 2, (_SYSTEM, _USER): 1, (_SYSTEM, _ASSISTANT): 2, (_USER, _ASSISTANT): 1, (_ASSISTANT, _USER): 1}

Rope = str | tuple
Best = tuple[int, Rope] | None


def _less(a: Rope, b: Rope) -> bool:
    """Whether the text of one rope comes before that of another; parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += x[::-1] if isinstance(x, tuple) else (x,)
            right += y[::-1] if isinstance(y, tuple) else (y,)
            continue
        size = min(len(x), len(y))
        if x[:size] != y[:size]:
            return x < y
        left += [x[size:]] if x[size:] else []
        right += [y[size:]] if y[size:] else []
    return bool(right)


def _text(rope: Rope) -> str:
    parts, open_parts = [], [rope]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, tuple):
            open_parts += part[::-1]
        else:
            parts.append(part)
    return "".join(parts)


def _better(a: Best, b: Best) -> Best:
    if a is None or b is None:
        return a or b
    return b if b[0] < a[0] or b[0] == a[0] and _less(b[1], a[1]) else a


def _then(a: Best, b: Best) -> Best:
    if a is None or b is None:
        return None
    plain = isinstance(a[1], str) and isinstance(b[1], str) and len(a[1]) + len(b[1]) <= PLAIN
    return a[0] + b[0], a[1] + b[1] if plain else (a[1], b[1])


def _product(rows: list[list[Best]], matrix: list[list[Best]]) -> list[list[Best]]:
    """The cheapest edits over both parts; of equally cheap ones, the first in the order of their letters."""
    result = []
    for row in rows:
        best: list[Best] = [None] * len(matrix)
        for middle, first in enumerate(row):
            if first is not None:
                for end, second in enumerate(matrix[middle]):
                    best[end] = _better(best[end], _then(first, second))
        result.append(best)
    return result


def _inserting() -> list[list[Best]]:
    """The matrix of turns inserted at one place."""
    none: list[list[Best]] = [[(0, "") if a == b else None for b in range(4)] for a in range(4)]
    for (a, b), count in _INSERTED.items():
        none[a][b] = (count * COST[INSERT], INSERT * count)
    return none


def _turn_matrix(symbol: int) -> list[list[Best]]:
    """The matrix of one turn, and of turns inserted before it."""
    own: list[list[Best]] = [[(COST[DELETE], DELETE) if a == b else None for b in range(4)] for a in range(4)]
    if symbol < _FAULTY:
        role, extra = symbol % _KINDS + 1, TRUNCATED_COST * (symbol // _KINDS)
        for a, b in _FOLLOWS:
            if b == role:
                own[a][b] = _better(own[a][b], (COST[KEEP] + extra, KEEP))
            if b != _SYSTEM:
                own[a][b] = _better(own[a][b], (COST[REROLE] + extra, REROLE))
    return _product(_inserting(), own)


def repair_grammar(symbols: np.ndarray, first_rule: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Rules for the most frequent pairs, one after the other, and the sequences written with them.

    Sequences are separated by -1. Rule ``i`` has the symbol ``first_rule + i``.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] << 32 | symbols[1:], -1)
        kinds, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(kinds) or counts.max() < LEAST_USES:
            break
        pair = kinds[counts.argmax()]
        places = np.flatnonzero(pairs == pair)
        runs = np.flatnonzero(np.diff(places, prepend=-2) != 1)  # in a run such as aaaa, every other pair is free
        places = places[(places - np.repeat(places[runs], np.diff(np.append(runs, len(places))))) % 2 == 0]
        symbols = symbols.copy()
        symbols[places] = first_rule + len(rules)
        symbols = np.delete(symbols, places + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    return rules, symbols


def cheapest_edits(sequences: list[np.ndarray]) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of turn symbols."""
    joined = np.concatenate([x for s in sequences for x in (s, [-1])] or [[]]).astype(np.int64)
    rules, written = repair_grammar(joined, _FAULTY + 1)
    matrices = [_turn_matrix(symbol) for symbol in range(_FAULTY + 1)]
    for left, right in rules:
        matrices.append(_product(matrices[left], matrices[right]))
    ends, start, found = np.flatnonzero(written == -1), 0, []
    for end in ends:
        state: list[list[Best]] = [[(0, ""), None, None, None]]
        for symbol in written[start:end]:
            state = _product(state, matrices[symbol])
        state = _product(state, _inserting())
        cost, edits = _better(state[0][_NONE], state[0][_ASSISTANT])
        found.append((cost, _text(edits)))
        start = end + 1
    return found


def _keyed(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    return conversations.filter("conv_id IS NOT NULL").select("conv_id", "turn", role, text).withColumn("text_key", F.xxhash64("text"))


def _letters(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: a letter for each turn (``turns``) and the number of missing turns (``gaps``)."""
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    role = F.lit(len(ROLES))
    for i, name in enumerate(ROLES):
        role = F.when(initial == name[0], i).otherwise(role)
    turns = _keyed(conversations).select("conv_id", "turn", "role", "text_key", F.xxhash64(F.lit("b"), "text").alias("also"),
                                         role.alias("kind"), (end == "").alias("blank"), (~end.isin(*".!?")).alias("truncated"))
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key", "also").orderBy(F.asc_nulls_first("turn")))
    fault = F.when(F.col("blank"), 3).when(same > 1, 2).when(F.col("truncated"), 1).otherwise(0)
    lettered = turns.withColumn("letter", F.char(F.lit(ord("A")) + fault * _KINDS + F.col("kind")))
    part = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-2**63)).alias("part")
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text_key", "letter"))), lambda t: t["letter"]), "")
    parts = lettered.groupBy("conv_id", part).agg(letters.alias("letters"), F.size(F.collect_set("turn")).alias("numbers"),
                                                  F.min("turn").alias("first"), F.max("turn").alias("last"))
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "letters"))), lambda t: t["letters"]), "")
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).cast("long")
    return parts.groupBy("conv_id").agg(whole.alias("turns"), gaps.alias("gaps"))


def _judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        place, different = pd.factorize(batch)
        rows, sequences = [], []
        for turns in different:
            codes = np.frombuffer(turns.encode(), dtype=np.uint8).astype(np.int64) - ord("A")
            faults, roles = np.divmod(codes, _KINDS)
            legal = [(int(a) + 1, int(b) + 1) in _FOLLOWS for a, b in zip(roles[:-1], roles[1:])]
            rows.append([int((faults == f).sum()) for f in (3, 2, 1)] + [len(legal) - sum(legal)])
            sequences.append(np.minimum(codes, _FAULTY))
        found = [(*row, *edits) for row, edits in zip(rows, cheapest_edits(sequences))]
        columns = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        yield pd.DataFrame([found[i] for i in place], columns=columns)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation of rows (conv_id, turn, role, text) and its cheapest repair.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault: no text; the role and text of an earlier turn; no full stop, question or exclamation mark at the end.
    ``illegal`` counts neighbours whose roles don't follow each other. ``cost`` and ``audit`` are those of the
    cheapest edits: K keeps a turn, R gives it another role, D deletes it, I inserts one without text. Of equally
    cheap edits the first in the order of these letters counts.

    Turns are ordered by number (nulls first), role and a hash of the text. A null role or text counts as empty,
    rows without a conv_id are left out.
    """
    judged = F.pandas_udf(_judged, "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    return _letters(conversations).select("conv_id", "gaps", judged("turns").alias("found")).select("conv_id", "gaps", "found.*")


class _Editor:
    """Applies the edits of one conversation after the other to turns as they pass."""

    def __init__(self) -> None:
        self.conv_id, self.edits, self.at, self.place, self.last = None, "", 0, 0, ""
        self.done: list[dict] = []

    def _add(self, role: str | None, text: str) -> None:
        self.last = role if role is not None else "assistant" if self.last[:1] == "u" else "user"
        self.done.append({"conv_id": self.conv_id, "place": self.place, "role": self.last, "text": text})
        self.place += 1

    def _insert(self) -> None:
        while self.edits[self.at:self.at + 1] == INSERT:
            self._add(None, "")
            self.at += 1

    def start(self, conv_id: int | None, edits: str) -> None:
        self._insert()  # at the end of the conversation before
        self.conv_id, self.edits, self.at, self.place, self.last = conv_id, edits, 0, 0, ""

    def turn(self, role: str, text: str) -> None:
        self._insert()
        edit = self.edits[self.at]
        if edit != DELETE:
            self._add(role if edit == KEEP else None, text)
        self.at += 1

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        done, self.done = self.done, []
        return pa.RecordBatch.from_pylist(done, schema=schema)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that ``repair_plans`` leaves, by its column ``audit``.

    Turns of a conversation lie together, in their order. They are edited as they pass, never held together.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    edits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                         F.lit(0).cast("long").alias("text_key"), "audit")
    rows = _keyed(conversations).withColumn("audit", F.lit(None).cast("string")).unionByName(edits)
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text_key")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = _Editor()
        for batch in batches:
            for conv_id, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
                if audit is None:
                    editor.turn(role, text)
                else:
                    editor.start(conv_id, audit)
            yield editor.take(schema)
        editor.start(None, "")
        yield editor.take(schema)

    return dealt.select("conv_id", "role", "text", "audit").mapInArrow(edited, "conv_id long, place long, role string, text string")
