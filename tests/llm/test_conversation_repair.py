"""Conversation repair against an exhaustive table of all ways, with made-up messages."""

from __future__ import annotations

import hashlib
import random
import re

from batchguard.llm import conversation_repair as repair


def cheapest(messages):
    """Best (cost, edits) over all ways, kept for every last role."""
    def insert(ways):
        for _ in range(3):
            for role, (cost, edits) in list(ways.items()):
                to = repair.NEXT[role][0]
                ways[to] = min(ways.get(to, (9e9, "")), (cost + 3, edits + "I"))
        return ways

    ways = insert({"": (0, "")})
    for initial, fault in messages:
        new = {}
        for role, (cost, edits) in ways.items():
            steps = [(role, 4, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps.append((repair.NEXT[role][0], 3 + extra, "R"))
                if initial and initial in repair.FOLLOWS[role]:
                    steps.append((initial, extra, "K"))
            for to, more, edit in steps:
                new[to] = min(new.get(to, (9e9, "")), (cost + more, edits + edit))
        ways = insert(new)
    return min(ways[role] for role in ("", "a") if role in ways)


def test_search_finds_the_cheapest_and_first_edits():
    rng = random.Random(4)
    for _ in range(400):
        damage, messages = rng.choice([0.05, 0.4, 0.9]), []
        for i in range(rng.choice([0, 1, 2, 5, 9, 70, 140])):
            initial = rng.choice(["s", "u", "a", "x", " ", ""]) if rng.random() < damage else "ua"[i % 2]
            fault = rng.choice(["blank", "duplicate", "truncated", ""]) if rng.random() < damage else ""
            messages.append((initial, fault))
        one, edits = repair.Conversation(1), []
        for i, (initial, fault) in enumerate(messages):
            edits += one.add((i, initial, "text", fault))
        edits += one.advance(last=True)
        assert (sum(e[5] for e in edits), "".join(e[4] for e in edits)) == cheapest(messages)


def expected(rows):
    """Counts, edits and hash of one conversation in plain Python."""
    rows = sorted(((-1 if t is None else t, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    cost, audit = cheapest([(r[:1], f) for (_, r, _), f in zip(rows, faults)])
    out, left, last = [], list(rows), ""
    for edit in audit:
        role, text = (None, "") if edit == "I" else left.pop(0)[1:]
        if edit in "IR":
            role = repair.NEXT[last]
        if edit != "D":
            last = role[:1]
            out.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(o[0] for o in out))
    turns = [t for t, _, _ in rows if t >= 0]
    joints = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), sum(j not in ("su", "ua", "au") for j in joints),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_conversations_with_odd_messages(spark):
    rng = random.Random(8)
    texts = ["Fine.", "Fine.", "cut off", " \t\n", "", None, "Ends!\n", "ends ", "é" * 50_000 + "?", "a.b"]
    cases = {c: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["user", "assistant", "system", None, "", "Tool"]),
                  rng.choice(texts)) for _ in range(rng.choice([1, 3, 8]))] for c in range(40)}
    # One conversation holds a third of all messages, most of them equal.
    cases[99] = [(i // 3, ["user", "assistant"][i % 2], rng.choice(["Yes.", "No.", f"Reply {i}."])) for i in range(150)]
    rows = [(c, t, r, x, c, "extra") for c, messages in cases.items() for t, r, x in messages]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long, fault string")
    got = {r.conv_id: tuple(r)[1:] for r in repair.conversation_repairs(table.repartition(7)).collect()}
    assert got == {c: expected(messages) for c, messages in cases.items()}
    assert repair.conversation_repairs(table.limit(0)).count() == 0
