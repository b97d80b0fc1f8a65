"""Conversation repair against a search over whole edit strings."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import conversation_repair as repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost, then the least edits in ASCII order, by uniform-cost search."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        following = [role for role in "ua" if role in FOLLOWS[last]]
        for role in following:
            heapq.heappush(heap, (cost + 2, edits + "I", at, role))
        if at == len(turns):
            continue
        initial, fault = turns[at]
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, last))
        if fault in ("", "truncated"):
            cost += fault == "truncated"
            if initial in FOLLOWS[last]:
                heapq.heappush(heap, (cost, edits + "K", at + 1, initial))
            for role in following:
                heapq.heappush(heap, (cost + 2, edits + "R", at + 1, role))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(4)
    for _ in range(3000):
        turns = tuple(
            (rng.choice("suax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
            for _ in range(rng.randint(1, 12))
        )
        assert repair.audit(turns) == cheapest(turns)


# Made-up chat turns: sound, cut off, repeated, without a role or number, and one long conversation.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "Is it"), (2, 3, "user", "Is it late?"), (2, 3, "user", "Is it late?"), (2, 4, "assistant", " \t"),
    (3, None, None, None), (3, 5, "assistant", "Yes."), (3, None, "tool", "x.\n"),
    (4, 0, "user", ""), (None, 1, "assistant", "Who?"), (None, 2, "user", "Me."),
    *[(5, n, "user" if n % 3 else "assistant", f"Line {n % 40}.") for n in range(300)],
    (6, 0, "user", "word " * 50_000 + "."),
]


def expected(turns: list[tuple]) -> tuple:
    rows = [(n, role or " ", text or " ") if text != "" else (n, role, "") for _, n, role, text in turns]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip()
        fault = "" if end[-1:] in (".", "!", "?") else "truncated"
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else fault)
        seen.add((role, text))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = zip(rows, rows[1:], strict=False)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, *cheapest([(r[1][:1], f) for r, f in zip(rows, faults, strict=True)])


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_reports_do_not_depend_on_where_conversations_are_cut(spark, batch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, batch)
    try:
        rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
        repaired = repair.repair(rows.withColumns({"part": F.lit("x"), "edits": F.lit("y")}))
        found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(repaired).collect()}
        lines = {}
        for r in repair.repaired_turns(repaired).orderBy("part", "place").collect():
            lines.setdefault(r.conv_id, []).append((r.role, r.text))
    finally:
        spark.conf.set(name, before)
    for conversation in {turn[0] for turn in TURNS}:
        own = [turn for turn in TURNS if turn[0] == conversation]
        assert found[conversation][:7] == expected(own)
        left = lines.get(conversation, [])
        initials = "".join(role[0] for role, _ in left).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)
        text = "\n".join(f"{role}:{text}" for role, text in left)
        assert found[conversation][7] == sha256(text.encode()).hexdigest()
    assert repair.repair_report(repair.repair(rows.limit(0))).count() == 0
