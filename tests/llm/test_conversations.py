"""Repairs of conversations against a plain search that tries every edit in turn.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from crease.llm import conversations
from crease.llm.conversations import repair, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def reachable(best: dict, rows: list, k: int) -> dict:
    """All cheapest ways on from ``best``, which maps output roles' state to (cost, audit, rows)."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    names = {"u": "user", "a": "assistant"}

    def better(to: dict, state: str, way: tuple) -> None:
        if state not in to or way[:2] < to[state][:2]:
            to[state] = way

    for _ in range(3):
        for state, (cost, audit, out) in list(best.items()):
            for role in "ua":
                if (state, role) in follows:
                    better(best, role, (cost + 2, audit + "I", [*out, f"{names[role]}:"]))
    if k == len(rows):
        return best
    role, text, fault = rows[k]
    after: dict = {}
    for state, (cost, audit, out) in best.items():
        better(after, state, (cost + 3, audit + "D", out))
        if fault in ("blank", "duplicate"):
            continue
        cost += fault == "truncated"
        if (state, role[:1]) in follows:
            better(after, role[:1], (cost, audit + "K", [*out, f"{role}:{text}"]))
        for new in "ua":
            if (state, new) in follows:
                better(after, new, (cost + 2, audit + "R", [*out, f"{names[new]}:{text}"]))
    return after


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    turns = {r[0] for r in rows} - {None}
    seen, marked = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        solid = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen
                 else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
        marked.append((role, text, fault))
    best = {"": (0, "", [])}
    for k in range(len(marked) + 1):
        best = reachable(best, marked, k)
    cost, audit, out = min((best[s] for s in ("", "a") if s in best), key=lambda w: w[:2])
    roles = [r[:1] for r, _, _ in marked]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(sum(f == kind for *_, f in marked) for kind in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None)


def random_conversation(rng: random.Random, size: int) -> list[tuple]:
    return [(rng.choice([None, rng.randrange(2 * size), k]),
             rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]),
             rng.choice(["Yes.", "No! \n", "why", " \t", "", None, f"Line {k}.", f"cut {k}"]))
            for k in range(size)]


def repaired(spark, table: dict) -> dict:
    rows = [(c, *r, 7) for c, own in table.items() for r in own]
    random.Random(1).shuffle(rows)
    report, messages = repair(spark.createDataFrame(rows, SCHEMA))
    digests = dict(map(tuple, transcript_digests(messages).collect()))
    return {r[0]: (*r[1:], digests.get(r[0])) for r in report.collect()}


def test_short_conversations(spark):
    rng = random.Random(5)
    table = {c: random_conversation(rng, rng.randrange(1, 9)) for c in [None, *range(300)]}
    found = repaired(spark, table)
    assert found == {c: expected(own) for c, own in table.items()}


@pytest.mark.parametrize("block", [1, 4])
def test_conversations_over_many_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(6)
    table = {c: random_conversation(rng, rng.randrange(5, 40)) for c in range(40)}
    assert repaired(spark, table) == {c: expected(own) for c, own in table.items()}


def test_empty_table(spark):
    assert repaired(spark, {}) == {}
