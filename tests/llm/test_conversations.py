"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

import hashlib
import heapq
import itertools
import random

import pytest

from fieldhouse.llm.conversations import cheapest, conversation_report, repair_conversations, repaired
from fieldhouse.llm.jobs import prepare_workers

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string"
WHITE = " \t\n\x0b\f\r"


def best_edits(turns):
    """The cheapest edits, ties to the first letters, tried in order of cost: (cost, audit, lines)."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, last, lines = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, lines
        role = "assistant" if last == "u" else "user"
        heapq.heappush(waiting, (cost + 5, audit + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(turns):
            name, text, fault = turns[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(waiting, (cost + more + 1, audit + "R", at + 1, role[0], (*lines, f"{role}:{text}")))
                if name[:1] == role[0] or (name[:1] == "s" and last == ""):
                    heapq.heappush(waiting, (cost + more, audit + "K", at + 1, name[:1], (*lines, f"{name}:{text}")))


def judged(rows):
    seen, found = set(), []
    for _, role, text in rows:
        shown = (text or "").strip(WHITE)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role or "", text or "", fault))
    return found


def expected(rows):
    rows = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), (r[1] is not None, r[1] or ""), (r[2] is not None, r[2] or "")))
    turns = judged(rows)
    cost, audit, lines = best_edits(turns)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    faults = [sum(f == kind for _, _, f in turns) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("length", range(5))
def test_every_short_conversation(length):
    names = ["system", "user", "assistant", "tool"]
    for kinds in itertools.product(range(12), repeat=length):
        turns = [(names[k // 3], "x", (None, "blank", "truncated")[k % 3]) for k in kinds]
        assert "".join(edit for _, edit, _ in repaired(bytes(kinds))) == best_edits(turns)[1]


def test_halves_of_a_long_conversation_meet():
    turns = bytes(random.Random(5).choices(range(12), k=3000))
    edits = "".join(cheapest(turns + bytes([12]), 0, 4))
    assert edits == best_edits([(("system", "user", "assistant", "tool")[k // 3], "", (None, "blank", "truncated")[k % 3]) for k in turns])[1]


def test_report_equals_search(spark):
    prepare_workers(spark)
    pick = random.Random(3)
    texts = ["Hello.", "Why?", "cut", " \t", "", None, "Ünï.\n", "Hello. ", "x" * 5000 + "!"]
    talks = {n: [(pick.choice([None, 1, 2, 3, 4, 9]), pick.choice(["system", "user", "assistant", None, "tool"]), pick.choice(texts))
                 for _ in range(pick.randint(1, 9))] for n in range(150)}
    talks[None] = [(1, "user", "Hi."), (2, "assistant", "Hi.")]
    rows = [(n, *turn, "other") for n, turns in talks.items() for turn in turns]
    found = conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {n: expected(turns) for n, turns in talks.items()}


def test_edits_keep_the_texts(spark):
    prepare_workers(spark)
    rows = [(7, 1, "user", "Hi.", ""), (7, 2, "user", "Yes!", ""), (7, 3, "user", "", "")]
    turns, edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [(r.edit, r.role, r.text, r.fault) for r in edits.orderBy("place").collect()] == [
        ("K", "user", "Hi.", None), ("R", "assistant", "Yes!", None), ("D", "user", "", "blank"),
    ]
    assert turns.count() == 3


def test_no_conversations(spark):
    prepare_workers(spark)
    assert conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []
