"""The trie of conversation openings against a plain dictionary of prefixes."""

import hashlib
import random

import pytest

from plumetrace.llm import prefix_trie, turns


def brute_force(conversations):
    """``conversations`` maps a conv_id to its turns (role, text)."""
    members = {}
    for conv_id, own in conversations.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                  sum(len(n) == len(node) + 1 for n in below), len(childless), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("piece, span", [(4096, 4096), (4, 3)])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, piece, span):
    monkeypatch.setattr(prefix_trie, "PIECE", piece)
    monkeypatch.setattr(turns, "SPAN", span)
    rng = random.Random(3)
    # Made-up turns, few enough to give long common openings; some conversations are equal, one is long, two are empty.
    said = [("user", "a b"), ("assistant", "c"), ("", "")]
    conversations = {i: [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))] for i in range(60)}
    conversations |= {70 + i: conversations[5] for i in range(9)} | {90: conversations[7] * 4, 91: conversations[7] * 4, 100: [], 3000: []}
    rows = [(c, None if i == 0 and c % 3 else i, None if role == "" else role, None if text == "" else text, 0)
            for c, own in conversations.items() for i, (role, text) in enumerate(own)] + [(None, 1, "user", "x", 0)]
    rng.shuffle(rows)
    table = prefix_trie.hashed_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(table, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(conversations)


def test_trie_of_no_conversations(spark):
    table = prefix_trie.hashed_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert prefix_trie.prefix_trie(table).isEmpty()
    alone = prefix_trie.prefix_trie(table, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert {tuple(r) for r in alone} == brute_force({7: []})
