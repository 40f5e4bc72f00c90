"""Repair of conversations, against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from boxflow.llm import conversations
from boxflow.llm.conversations import INITIALS, cheapest_edits, repaired_turns, audit_conversations
from boxflow.llm.jobs import conversation_repairs

SOUND = re.compile(r"(s?(ua)+)?\Z")
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def best_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and audit by trying edits in the order of their cost, then of their initials."""
    heap, limit = [(0, "", 0, "")], 2 * len(turns) + 3
    while True:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(turns) and SOUND.match(roles):
            return cost, audit
        follows = "a" if roles.endswith("u") else "u"
        if len(roles) < limit:
            heapq.heappush(heap, (cost + 3, audit + "I", i, roles + follows))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles))
            if fault in (0, 3):
                if role == follows or (role == "s" and not roles):
                    heapq.heappush(heap, (cost + fault, audit + "K", i + 1, roles + role))
                heapq.heappush(heap, (cost + fault + 3, audit + "R", i + 1, roles + follows))


def plain_repair(turns: list[tuple]) -> tuple:
    """The whole report of one conversation of (turn, role, text) rows."""
    turns = [(t, r or " ", " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], sha256(t[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append(1 if not end else 2 if (role, text) in seen else 0 if end in ".!?" else 3)
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[0] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = best_edits(list(zip(initials, faults)))
    lines, left, last = [], iter(turns), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        lines.append(f"{role}:{text}")
        last = role[0]
    return gaps, faults.count(1), faults.count(2), faults.count(3), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def test_edits_are_the_cheapest_and_least(monkeypatch):
    rng = random.Random(5)
    turns = [[(rng.choice("suaaux"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 6))] for _ in range(600)]
    codes = [bytes(4 * INITIALS.get(r, 0) + f for r, f in t) for t in turns]
    expected = [best_edits(t) for t in turns]
    assert cheapest_edits(codes) == expected
    monkeypatch.setattr(conversations, "SEGMENT", 2)  # ranked in stretches, as very long conversations are
    assert cheapest_edits(codes) == expected


def test_a_long_conversation_is_ranked_in_stretches():
    sound, changed = 4 * INITIALS["u"], 4 * INITIALS["a"]
    assert cheapest_edits([bytes([sound, changed]) * 20_000]) == [(0, "K" * 40_000)]
    assert cheapest_edits([bytes([sound]) * 40_000]) == [(60_000, "KR" * 20_000)]


def test_reports_equal_a_plain_version(spark):
    rng = random.Random(11)
    texts = ["Yes.", "No", "Why?", "", " \t", None, "Well...", "Ja!\n", "no stop é"]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    rows = []
    for conv in [None, *range(60)]:
        numbers = [rng.choice([None, *range(9)]) if conv and conv % 5 == 0 else i for i in range(rng.randint(1, 7))]
        rows += [(conv, t, rng.choice(roles), rng.choice(texts), "x") for t in numbers]
    rows += [(99, 0, "user", "Hi.", "x")] * 4 + [(98, 7, "assistant", "", "x")]
    # A column named like one of the operator's own must not matter.
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string").repartition(5)
    ids = turns.select("conv_id").distinct().union(spark.createDataFrame([(1000,)], "conv_id long"))
    found = {r[0]: tuple(r[1:]) for r in conversation_repairs(turns, ids).collect()}
    convs = {c: [r[1:4] for r in rows if r[0] == c] for c in {r[0] for r in rows}}
    assert found == {c: plain_repair(t) for c, t in convs.items()} | {1000: (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())}


def test_repaired_turns_take_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Anyone?"), (2, 3, "assistant", "Sure."), (3, 0, "tool", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = repaired_turns(turns, audit_conversations(turns)).orderBy("conv", "position").collect()
    assert [tuple(r) for r in repaired] == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Anyone?"), (2, 0, "user", ""), (2, 1, "assistant", "Sure.")]


def test_no_turns_give_no_reports(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert audit_conversations(turns).count() == 0
    assert conversation_repairs(turns, turns.select(F.col("conv_id"))).count() == 0
