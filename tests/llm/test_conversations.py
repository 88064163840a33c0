"""Conversation repair against a search through all edits of small conversations made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from termsmith.llm.conversations import conversation_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
TEXTS = ["Yes.", "No!", "Yes.", "cut off", "", " \n", None, "Why?  ", "Zoë."]


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The least cost, then the first audit, over every way to edit ``rows``."""
    best = None
    seen: set[tuple[str, str]] = set()
    options = []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        must = not bare or (role, text) in seen
        seen.add((role, text))
        stays = 5 * (bare[-1:] not in (".", "!", "?"))
        own = [(2, "D", None)]
        if not must:
            own += [(stays, "K", (role, text)), (1 + stays, "R", ("user", text)), (1 + stays, "R", ("assistant", text))]
        inserts = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
        options.append([(a + c, i + e, [*new, *([kept] if kept else [])]) for a, i, new in inserts for c, e, kept in own])
    ends = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    for choice in itertools.product(*options, ends):
        cost, audit = sum(c[0] for c in choice), "".join(c[1] for c in choice)
        if best is None or (cost, audit) < best[:2]:
            kept = [x for c in choice for x in c[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
                best = cost, audit, [f"{r}:{t}" for r, t in kept]
    return best


def test_repair_equals_a_search_through_all_edits(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for conv in range(60):
        turns = sorted((rng.choice([None, *range(6)]) for _ in range(rng.randint(1, 3))), key=lambda t: -1 if t is None else t)
        own = [(t, rng.choice(["system", "user", "assistant", "user", "tool", None, ""]), rng.choice(TEXTS)) for t in turns]
        own.sort(key=lambda r: (-1 if r[0] is None else r[0], r[1] or "", r[2] or ""))
        plain = [(r or "", t or "") for _, r, t in own]
        cost, audit, kept = cheapest(plain)
        known = {t for t in turns if t is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(plain, plain[1:]))
        expected[conv] = (gaps, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
        rows += [(conv, *r, "clash") for r in own]
    rng.shuffle(rows)
    found = conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.conv_id: (r.gaps, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in found} == expected


def test_first_fault_of_each_turn(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "assistant", " ", ""), (1, 2, "user", "Hi.", ""), (1, 3, "user", "cut", ""), (1, 4, "user", "cut", "")]
    (row,) = conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row.blank, row.duplicate, row.truncated) == (1, 2, 1)


def test_long_conversation_spans_batches(spark):
    """More turns than an Arrow batch holds, all fine but for a missing last answer."""
    n = 25_001
    rows = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    (row,) = conversation_report(rows).collect()
    assert (row.cost, row.audit) == (2, "K" * (n - 1) + "D")
    turns = [r.turn for r in repaired_turns(rows).collect()]
    assert turns == list(range(n - 1))


def test_no_conversations(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []
