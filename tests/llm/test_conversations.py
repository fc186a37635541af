"""Conversation repair against an exhaustive search.  All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tabscope.llm import conversations
from tabscope.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows: list[tuple[str, str]]) -> dict:
    """Faults and repair of one conversation by trying every edit of every row."""
    faults, seen = [], set()
    for row in rows:
        body = row[1].rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if row in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(row)
    ways = []
    for choice in itertools.product(["D", "K", "R"], repeat=len(rows)):
        if any(f in ("blank", "duplicate") and c != "D" for f, c in zip(faults, choice)):
            continue
        cost = sum({"D": 2, "K": 0, "R": 1}[c] + 5 * (f == "truncated" and c != "D") for f, c in zip(faults, choice))
        for inserts in itertools.product(range(3), repeat=len(rows) + 1):
            if sum(inserts) > 3:
                continue
            out, letters = [], ""
            for i, count in enumerate(inserts):
                for _ in range(count):
                    out.append(("?", ""))
                    letters += "I"
                if i < len(rows):
                    letters += choice[i]
                    if choice[i] != "D":
                        out.append((rows[i][0] if choice[i] == "K" else "?", rows[i][1]))
            system = bool(out) and out[0][0][:1] == "s"
            out = [("user" if (i - system) % 2 == 0 else "assistant", t) if r == "?" else (r, t)
                   for i, (r, t) in enumerate(out)]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in out)):
                ways.append((cost + 5 * sum(inserts), letters, "\n".join(f"{r}:{t}" for r, t in out)))
    cost, audit, text = min(ways)
    pairs = zip(rows[:-1], rows[1:])
    return {"blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
            "illegal": sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in pairs),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}


def random_chats(count: int) -> dict[int, list[tuple[str, str]]]:
    pick = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["Yes.", "Why?", "and then", " \n", "", "No! "]
    return {i: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 5))] for i in range(count)}


def test_repairs_are_the_cheapest_and_first(spark, monkeypatch):
    monkeypatch.setattr(conversations, "HELD_CHARS", 150)  # longer chats wait in files
    chats = random_chats(250)
    # One row a turn; turns are even numbers, so each step between rows leaves a gap.
    rows = [(c, 2 * t, role, text, None) for c, chat in chats.items() for t, (role, text) in enumerate(chat)]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r.asDict() for r in conversation_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == chats.keys()
    for key, chat in chats.items():
        want = cheapest(chat) | {"conv_id": key, "gaps": len(chat) - 1}
        assert got[key] == want, (chat, got[key], want)


def test_long_conversation_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.", None) for t in range(3000)]
        rows += [(1, 3000 + t, "tool", f"Result {t}.", None) for t in range(1001)]
        row = conversation_reports(spark.createDataFrame(rows, SCHEMA)).first()
        assert (row.gaps, row.cost, row.audit) == (0, 1002, "K" * 3000 + "D" + "R" * 1000)
        messages = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
        assert [m.text for m in messages] == [r[3] for r in rows if r[1] != 3000]
        assert [m.role for m in messages] == ["user", "assistant"] * 2000
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    rows = [(None, None, None, None, "x"), (None, 3, "user", "Hi.", "x"), (None, 3, "user", "Hi.", "x"), (None, 9, "assistant", "Ho.", "x"),
            (7, None, "user", "Hi.", "x"), (7, 4, "assistant", "Ho.", "x"), (7, 6, "user", "Hi.", "x")]
    got = {r.conv_id: r for r in conversation_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[None].gaps, got[None].blank, got[None].duplicate, got[None].audit) == (5, 1, 1, "DKDK")
    assert (got[7].gaps, got[7].duplicate, got[7].illegal, got[7].audit) == (1, 1, 0, "KKD")
    assert conversation_reports(spark.createDataFrame([], SCHEMA)).count() == 0
