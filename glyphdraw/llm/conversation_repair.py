"""Repair the turn order of conversations with the cheapest edits.

A conversation should be an optional system turn followed by pairs of a user
and an assistant turn.  Every way to bring it there is a derivation in a
weighted hypergraph, and the lightest one is found as Knuth generalised
Dijkstra's search: an agenda yields items by weight, ``(cost, audit)``, and an
item is final when it first comes up.  No deduction lowers a weight, since it
adds to the cost and appends to the audit.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.common import stored

ship_by_value(__name__)

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SEGMENT = 400  # turns
# What may follow each last role; "" is the start of a conversation.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")
SPACE = r"[\x20\x09-\x0D]"


def lightest(start, deductions: Callable, is_goal: Callable) -> Iterator[tuple[int, str, object]]:
    """Items in order of weight, each once; ends after the first goal.

    ``deductions(item)`` gives ``(cost, letters, next item)`` for each rule
    that has the item as an antecedent.  A rule's second antecedent comes from
    a table of items that are final already.
    """
    agenda, final = [(0, "", start)], set()
    while agenda:
        cost, audit, item = heapq.heappop(agenda)
        if item in final:
            continue
        final.add(item)
        yield cost, audit, item
        if is_goal(item):
            return
        for more, letters, following in deductions(item):
            if following not in final:
                heapq.heappush(agenda, (cost + more, audit + letters, following))


def segment_repairs(initials: str, faults: str) -> dict[tuple[str, str], tuple[int, str]]:
    """Lightest edits of a run of turns for every last role before it and every last role after it.

    ``faults`` has ``b``, ``d``, ``t`` or ``-`` for each turn.
    """
    size = len(initials)

    def deductions(item):
        at, last = item
        for role in FOLLOWS[last]:
            if role != "s":
                yield INSERT, "I", (at, role)
        if at == size:
            return
        yield DELETE, "D", (at + 1, last)
        if faults[at] in "bd":
            return
        extra = TRUNCATED if faults[at] == "t" else 0
        for role in FOLLOWS[last]:
            if role == initials[at]:
                yield extra, "K", (at + 1, role)
            elif role != "s":
                yield extra + REROLE, "R", (at + 1, role)

    return {
        (before, item[1]): (cost, audit)
        for before in FOLLOWS
        for cost, audit, item in lightest((0, before), deductions, lambda item: False)
        if item[0] == size
    }


def joined_repair(segments: list[dict]) -> tuple[int, str]:
    """Lightest edits of a conversation from those of its segments."""
    def deductions(item):
        at, last = item
        for found in segments[at:at + 1]:
            for (before, after), (cost, audit) in found.items():
                if before == last:
                    yield cost, audit, (at + 1, after)

    goal = lambda item: item[0] == len(segments) and item[1] in COMPLETE
    *_, (cost, audit, _) = lightest((0, ""), deductions, goal)
    return cost, audit


def repaired_order(audit: str, places: list[int]) -> tuple[list, list]:
    """Which turn, if any, each turn of the repaired conversation comes from, and its new role, if any."""
    length = len(audit) - audit.count("D")
    source, kept, roles = iter(places), [], []
    for letter in audit:
        place = None if letter == "I" else next(source)
        if letter != "D":
            roles.append(None if letter == "K" else ROLES["ua"[(len(kept) + length) % 2]])
            kept.append(place)
    return kept, roles


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    """The rows of all batches, one after the other."""
    for b in batches:
        yield from zip(*[b[c].tolist() for c in b.columns])


def _frames(rows: Iterable[tuple], columns: list[str], most: int = 1000) -> Iterator[pd.DataFrame]:
    """Rows gathered into frames."""
    rows = iter(rows)
    while held := list(itertools.islice(rows, most)):
        yield pd.DataFrame(held, columns=columns)


def marked(turns: DataFrame) -> DataFrame:
    """Turns in order, each with its first ``fault``: ``conv_id, place, turn, role, text, fault``.

    ``place`` numbers the rows of the table in the order of conversation and
    turn, a null turn first and equal turns by role and text.  Null roles and
    texts count as one space.  A range partitioning cuts long conversations;
    ``place`` holds the partition in its upper bits.
    """
    given = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role"]
    placed = stored(
        given.repartitionByRange(*order).sortWithinPartitions(*order, "text").select("*", F.monotonically_increasing_id().alias("place"), F.sha2("text", 256).alias("said")),
        "conversations")
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    repeated = placed.groupBy("conv_id", "role", "said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    fault = (
        F.when(blank, "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated"))
    return placed.join(repeated, ["conv_id", "role", "said"], "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repair_plans(turns: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """The cheapest repair of each conversation: ``conv_id, illegal, cost, audit, places, roles``.

    ``turns`` come from ``marked``.  ``audit`` has a letter for each edit:
    Keep, Rerole, Delete or Insert.  ``places`` and ``roles`` list the turns of
    the repaired conversation: the row that each comes from (null: inserted)
    and its new role (null: kept).  ``illegal`` counts neighbours whose roles
    may not follow each other.

    Segments of a conversation are searched apart, so that a conversation with
    a large share of all turns spreads over many tasks; only single letters
    and numbers meet in one place.
    """
    part = F.shiftright("place", 33)
    letter = F.coalesce(F.substr("fault", F.lit(1), F.lit(1)), F.lit("-"))
    narrow = turns.select("conv_id", part.alias("part"), "place", F.substr("role", F.lit(1), F.lit(1)).alias("initial"), letter.alias("fault"))

    def search(batches):
        for (conv, _), run in itertools.groupby(_rows(batches), key=lambda r: r[:2]):
            while some := list(itertools.islice(run, segment)):
                _, _, places, initials, faults = zip(*some)
                found = segment_repairs("".join(i or " " for i in initials), "".join(faults))
                ends = [f"{before or '-'}{after or '-'}" for before, after in found]
                costs, audits = zip(*found.values())
                yield conv, places[0], "".join(i or " " for i in initials), places, ends, costs, audits

    def join(batches):
        for conv, run in itertools.groupby(_rows(batches), key=lambda r: r[0]):
            _, _, initials, places, ends, costs, audits = zip(*run)
            tables = [{(e[0].strip("-"), e[1].strip("-")): (int(c), a) for e, c, a in zip(*some)} for some in zip(ends, costs, audits)]
            cost, audit = joined_repair(tables)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise("".join(initials)))
            yield conv, illegal, cost, audit, *repaired_order(audit, [int(p) for ps in places for p in ps])

    found = ["conv_id", "first", "initials", "places", "ends", "costs", "audits"]
    plan = ["conv_id", "illegal", "cost", "audit", "places", "roles"]
    segments = narrow.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "place").mapInPandas(
        lambda batches: _frames(search(batches), found),
        "conv_id long, first long, initials string, places array<long>, ends array<string>, costs array<long>, audits array<string>")
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInPandas(
        lambda batches: _frames(join(batches), plan), "conv_id long, illegal long, cost long, audit string, places array<long>, roles array<string>")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, role, text``, positions from 0, inserted turns without text."""
    steps = plans.select("conv_id", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "step")).select(
        "conv_id", "position", F.col("step.places").alias("place"), F.col("step.roles").alias("new_role"))
    return steps.join(turns.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def text_digests(turns: DataFrame, order: str = "position") -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines: ``conv_id, sha256``.

    A digest needs the turns in order, so one task reads a conversation, a
    batch of turns at a time.
    """
    def digest(batches):
        for conv, run in itertools.groupby(_rows(batches), key=lambda r: r[0]):
            state, joint = hashlib.sha256(), ""
            for _, line in run:
                state.update(f"{joint}{line}".encode("utf-8", "surrogatepass"))
                joint = "\n"
            yield conv, state.hexdigest()

    lines = turns.select("conv_id", order, F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", order).select("conv_id", "line").mapInPandas(
        lambda batches: _frames(digest(batches), ["conv_id", "sha256"]), "conv_id long, sha256 string")


def _counts(turns: DataFrame) -> DataFrame:
    """Turns missing within each conversation's range, and how many have each fault."""
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in FAULTS]
    numbered = turns.groupBy("conv_id", "turn").agg(*faults)
    missing: Column = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return numbered.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *[F.sum(f).alias(f) for f in FAULTS])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, the cheapest repair and a digest of its result.

    ``turns`` has ``conv_id, turn, role, text`` and any other columns, which are
    ignored.  Rows without ``conv_id`` belong to no conversation and are left
    out; repeated rows are turns of their own, and no rows give no report.
    """
    rows = stored(marked(turns), "conversations")
    plans = stored(repair_plans(rows), "conversations")
    digests = text_digests(repaired_turns(rows, plans))
    empty = F.sha2(F.lit(b""), 256)
    return _counts(rows).join(plans.drop("places", "roles"), "conv_id").join(digests, "conv_id", "left").select(
        "conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", F.coalesce("sha256", empty).alias("repaired_sha256"))
