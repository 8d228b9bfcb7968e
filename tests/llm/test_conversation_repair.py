"""Conversation repair against a search over all edits; all conversations are made up, with faults on purpose."""

import hashlib
import random

import pytest

from tablewright.llm import conversation_repair
from tablewright.llm.conversation_repair import conversation_audits, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
STEPS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def conversations():
    rng = random.Random(8)
    rows = []
    texts = ["Hello.", "Yes!", "Why?", "cut off", "", " \t\n", "so.\n ", None, *(f"text {i}." for i in range(30))]
    for conv in range(150):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "system", "tool", None]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            rows.append((conv, None if rng.random() < 0.05 else turn + 3 * (rng.random() < 0.1), role, rng.choice(texts), "x"))
    rows += [(500, t, ("user", "assistant")[t % 2], f"text {t}" + "." * (t % 9 > 0), "x") for t in range(150) if t % 11]
    rows += [(501, t, "assistant", f"no end {t}", "x") for t in range(40)] + [(502, t, "system", "same.", "x") for t in range(70)]
    return rows + [(503, None, "user", "One.", "x"), (503, None, "assistant", "Two.", "x"), (None, 0, "user", "lost", "x")]


def expected(rows):
    """Audits by dynamic programming over all edits, keeping each state's cheapest and first string of edits."""
    result = []
    for conv in sorted({r[0] for r in rows if r[0] is not None}):
        turns = [(t, " " if role is None else role, " " if x is None else x) for c, t, role, x, _ in rows if c == conv]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        seen, faults = set(), []
        for _, role, text in turns:
            bare = text.rstrip(" \t\n\v\f\r")
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "none" if bare[-1] in ".!?" else "truncated")
            seen.add((role, text))
        paths = {"": (0, "", ())}

        def insert(paths):
            best = dict(paths)
            for _ in range(4):
                for state, (cost, edits, out) in list(best.items()):
                    role = "a" if state == "u" else "u"
                    new = (cost + 2, edits + "I", (*out, ({"a": "assistant", "u": "user"}[role], "")))
                    best[role] = min(best.get(role, new), new)
            return best

        for (_, role, text), fault in zip(turns, faults):
            now = {}
            for state, (cost, edits, out) in insert(paths).items():
                options = [(state, 3, "D", ())]
                if fault in ("none", "truncated"):
                    extra = fault == "truncated"
                    want = "a" if state == "u" else "u"
                    if role[:1] in STEPS[state]:
                        options.append((role[:1], extra, "K", ((role, text),)))
                    options.append((want, 2 + extra, "R", (({"a": "assistant", "u": "user"}[want], text),)))
                for then, more, edit, added in options:
                    new = (cost + more, edits + edit, out + added)
                    now[then] = min(now.get(then, new), new)
            paths = now
        cost, edits, out = min(v for k, v in insert(paths).items() if k in ("", "a"))
        numbers = {t for t, *_ in turns if t is not None}
        initials = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        text = "\n".join(f"{role}:{text}" for role, text in out)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        result.append((conv, gaps, *counts, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()))
    return result


@pytest.mark.parametrize("piece", [32, 3])
def test_equals_searching_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rows = conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = sorted(map(tuple, conversation_audits(turns).collect()))
    assert found == expected(rows)


def test_repaired_turns_have_the_audited_digest(spark):
    turns = spark.createDataFrame(conversations(), SCHEMA)
    lines = {}
    for row in sorted(repaired_turns(turns).collect()):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_audits(turns).collect()}
    assert {i: hashlib.sha256("\n".join(lines.get(i, [])).encode()).hexdigest() for i in digests} == digests


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    (row,) = conversation_audits(spark.createDataFrame([], SCHEMA), ids).collect()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
