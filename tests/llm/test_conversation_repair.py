"""Conversation repair against a search over all repairs, on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tidewater.llm.conversation_repair import repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, cost long, edit string"


def cheapest(rows):
    """The least cost and then the first audit, by trying every edit; rows as (initial, must go, cut off)."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, audit, at, roles = heapq.heappop(waiting)
        state = (at, roles[-1:])
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        if state in done:
            continue
        done.add(state)

        def go(edit, price, role, step):
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + price, audit + edit, at + step, roles + role))

        for role in "ua":
            go("I", 2, role, 0)
        if at < len(rows):
            initial, gone, cut = rows[at]
            go("D", 3, "", 1)
            if not gone:
                go("K", cut, initial or "?", 1)
                for role in "ua":
                    go("R", 2 + cut, role, 1)


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    counts, seen, rows = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        body = text.rstrip(" \t\n\r\v\f")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        rows.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit, roles = cheapest(rows)
    left, texts = iter(turns), []
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            initial = roles[len(texts)]
            name = row[1] if edit == "K" else {"u": "user", "a": "assistant"}[initial]
            texts.append(f"{name}:{row[2]}")
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(texts).encode()).hexdigest()


def made_up(n):
    # Invented turns, broken in all ways that a repair must deal with.
    draw, talks = random.Random(11), {}
    for conv_id in range(n):
        talks[conv_id] = [(draw.choice([None, *range(12)]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
                           draw.choice(["Ja.", "No!", "What? ", "cut off", "é.", "", " \n", None, f"Text {draw.randint(0, 99)}."]))
                          for _ in range(draw.randint(1, 9))]
    talks[n] = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000)]
    talks[None] = [(1, "user", "No id."), (1, "user", "No id."), (2, "assistant", "None.")]
    return talks


def test_reports_equal_a_search_over_all_repairs(spark):
    talks = made_up(300)
    rows = [(c, *turn, -1, "clash") for c, turns in talks.items() for turn in turns]
    random.Random(1).shuffle(rows)
    # A limit of 2000 bytes sends the long conversation through the file.
    got = {r[0]: tuple(r)[1:] for r in repair_reports(spark.createDataFrame(rows, SCHEMA), most_bytes=2000).collect()}
    assert set(got) == set(talks)
    for conv_id, turns in talks.items():
        assert got[conv_id] == plain_report(turns), turns


def test_steps_hold_the_repaired_turns(spark):
    rows = [(1, 3, "user", "Why?", 0, ""), (1, 1, "system", "Be kind.", 0, ""), (1, 4, "user", "And how?", 0, ""), (1, 2, "tool", "x", 0, "")]
    steps = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(s["edit"], s["role"], s["text"]) for s in steps] == [
        ("keep", "system", "Be kind."), ("delete", None, "x"), ("keep", "user", "Why?"), ("rerole", "assistant", "And how?")]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
