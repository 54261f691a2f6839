"""Repair of conversations against all possible edits, and against a plain loop over the turns."""

import itertools
import random
import re

import numpy as np
import pytest

from plumetrace.llm import conversation_repair as repair
from plumetrace.llm import turns as turns_module

LEGAL = re.compile("(s?(ua)+)?")


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        fault = "blank" if not text.strip(turns_module.WHITE_SPACE) else "duplicate" if (role, text) in seen else \
            "truncated" if text.strip(turns_module.WHITE_SPACE)[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append(fault)
    return found


def all_edits(turns):
    """The cheapest (cost, edits, repaired turns) of all edits with up to two turns inserted at each place."""
    inserted = [(5 * len(roles), "I" * len(roles), [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    places = [inserted]
    for (role, text), fault in zip(turns, faults_of(turns)):
        options = [(2, "D", [])]
        if fault in ("", "truncated"):
            extra = 5 * (fault != "")
            options += [(extra, "K", [(role, text)]), *[(1 + extra, "R", [(r, text)]) for r in ("user", "assistant")]]
        places += [options, inserted]
    found = []
    for chosen in itertools.product(*places):
        left = [turn for _, _, kept in chosen for turn in kept]
        if LEGAL.fullmatch("".join(role[:1] or "?" for role, _ in left)):
            found.append((sum(c for c, _, _ in chosen), "".join(e for _, e, _ in chosen), left))
    return min(found, key=lambda f: f[:2])


def by_loop(turns):
    """The same by keeping the best edits for each last role."""
    def better(states, role, option):
        if role not in states or option < states[role]:
            states[role] = option

    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(states):
        for _ in range(2):
            for last, (cost, edits) in list(states.items()):
                better(states, "a" if last == "u" else "u", (cost + 5, edits + "I"))
        return states

    states = with_inserts({"": (0, "")})
    for (role, _), fault in zip(turns, faults_of(turns)):
        after = {}
        for last, (cost, edits) in states.items():
            better(after, last, (cost + 2, edits + "D"))
            if fault in ("", "truncated"):
                extra = 5 * (fault != "")
                for to in follows[last]:
                    if to == role[:1]:
                        better(after, to, (cost + extra, edits + "K"))
                    if to != "s":
                        better(after, to, (cost + 1 + extra, edits + "R"))
        states = with_inserts(after)
    return min(states[last] for last in ("", "a") if last in states)


def table(spark, conversations):
    # Roles and texts are made up; the first turn has no number.
    rows = [(c, i or None, role or None, text or None, "x") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows + [(None, 1, "user", "x.", "x")], "conv_id long, turn long, role string, text string, audit string")


def made_up(rng, size):
    """Turns with increasing texts of one role, so that their order is certain, and some repeats."""
    own = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["", " \n", f"{i}.", f"{i}?\n", f"{i}", "same."])) for i in range(size)]
    return own


@pytest.mark.parametrize("span, least", [(4096, 8), (3, 2)])
def test_repair_is_the_cheapest_of_all(spark, monkeypatch, span, least):
    monkeypatch.setattr(repair, "SPAN", span)
    monkeypatch.setattr(repair, "LEAST_USES", least)
    rng = random.Random(8)
    conversations = {i: made_up(rng, rng.randint(1, 3)) for i in range(60)} | {100 + i: made_up(rng, rng.randint(5, 60)) for i in range(40)}
    given = table(spark, conversations)
    plans = repair.repair_plans(given)
    found = {r.conv_id: r for r in plans.collect()}
    left = {c: [] for c in conversations}
    for r in repair.repaired_turns(given, plans).collect():
        assert r.place == len(left[r.conv_id])
        left[r.conv_id].append((r.role, r.text))
    assert found.keys() == conversations.keys()
    for c, own in conversations.items():
        plan, faults, roles = found[c], faults_of(own), "".join(role[:1] or "?" for role, _ in own)
        assert [plan.blank, plan.duplicate, plan.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert plan.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])) and plan.gaps == 0
        assert (plan.cost, plan.audit) == by_loop(own)
        assert LEGAL.fullmatch("".join(role[:1] for role, _ in left[c]))
        if len(own) <= 3:
            assert (plan.cost, plan.audit, left[c]) == all_edits(own)


def test_grammar_gives_the_sequence_back():
    rng = np.random.default_rng(2)
    symbols = np.where(rng.random(4000) < 0.1, -1, rng.integers(0, 3, 4000)).astype(np.int64)
    symbols[:50] = 1
    rules, written = repair.repair_grammar(symbols, 9)

    def expanded(symbol):
        return [symbol] if symbol < 9 else expanded(rules[symbol - 9][0]) + expanded(rules[symbol - 9][1])

    assert [x for s in written.tolist() for x in expanded(s)] == symbols.tolist() and len(written) < len(symbols) / 2


def test_long_edits_are_compared_as_ropes(monkeypatch):
    rng = np.random.default_rng(3)
    sequences = [rng.integers(0, 9, n) for n in (900, 900, 3)] + [np.tile([1, 2, 8], 500)]
    plain = repair.cheapest_edits(sequences)
    monkeypatch.setattr(repair, "PLAIN", 3)
    assert repair.cheapest_edits(sequences) == plain and repair.cheapest_edits([]) == []


def test_gaps_and_no_conversations(spark):
    rows = [(1, 3), (1, 7), (1, 7), (1, 9000), (1, None), (2, None)]
    given = spark.createDataFrame([(c, t, "user", "x.") for c, t in rows], "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.gaps for r in repair.repair_plans(given).collect()} == {1: 8995, 2: 0}
    assert repair.repaired_turns(given.limit(0), repair.repair_plans(given.limit(0))).isEmpty()
