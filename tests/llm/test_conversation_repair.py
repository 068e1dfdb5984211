"""Conversation repair against a search over all edits, on chat turns made up for the test."""

import hashlib
import random
import re

import pytest

from glyphdraw.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"
SPACE = " \t\n\v\f\r"


def brute_force(turns):
    """The cheapest repair over every sequence of edits with up to two insertions between turns."""
    faults, seen = [], set()
    for role, text in turns:
        end = text.strip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {}
    partial = {("", ()): 0}  # audit and output so far

    def inserted(options):
        for _ in range(2):
            options |= {(a + "I", out + ((r, ""),)): c + 5 for (a, out), c in options.items() for r in ("user", "assistant")}
        return options

    for (role, text), fault in zip(turns, faults):
        after = {}
        for (audit, out), cost in inserted(partial).items():
            after[audit + "D", out] = cost + 2
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                after[audit + "K", out + ((role, text),)] = cost + more
                for r in ("user", "assistant"):
                    after[audit + "R", out + ((r, text),)] = cost + more + 1
        # Costs above deleting all turns cannot win.
        partial = {k: c for k, c in after.items() if c <= 2 * len(turns)}
    for (audit, out), cost in inserted(partial).items():
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in out)):
            best[cost, audit] = out
    (cost, audit), out = min(best.items())
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(turns, turns[1:])]
    return (
        *[faults.count(f) for f in repair.FAULTS], sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def invented(n=120):
    r = random.Random(7)
    for conv in range(n):
        for turn in range(r.randint(1, 6)):
            role = r.choice(["user", "assistant"] * 3 + ["system", "tool", None])
            text = r.choice(["Yes.", "No!", "Why? ", "And then", "…", " \n", "", None, f"Turn {turn}.", "end.\x1f"])
            yield conv, r.choice([turn] * 6 + [None, turn + 3]), role, text, "clash"


@pytest.mark.parametrize("segment", [2, 400])
def test_cheapest_repair_of_every_conversation(spark, monkeypatch, segment):
    rows = list(invented())
    plans = repair.repair_plans
    monkeypatch.setattr(repair, "repair_plans", lambda turns: plans(turns, segment))
    got = {r.conv_id: r for r in repair.repair_report(spark.createDataFrame(rows + [(None, 1, "user", "Lost.", "")], SCHEMA).repartition(5)).collect()}
    conversations = {}
    for conv, turn, role, text, _ in rows:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        turns.sort()
        numbers = {t for known, t, *_ in turns if known}
        row = got[conv]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert tuple(row)[2:] == brute_force([turn[2:] for turn in turns]), turns


def test_long_conversation_is_searched_in_segments(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "") for i in range(3000) if i % 500 != 7]
    row = repair.repair_report(spark.createDataFrame(turns, SCHEMA)).first()
    assert (row.gaps, row.blank, row.illegal) == (6, 0, 6)
    assert (row.cost, len(row.audit), row.audit.count("D")) == (12, 2994, 6)


def test_no_turns(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
