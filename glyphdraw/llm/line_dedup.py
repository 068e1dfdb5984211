"""Remove later copies of runs of lines that occur more than once in a corpus."""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.llm.common import stored

ship_by_value(__name__)

LEAST_WORDS = 50
KEY = ["doc", "content"]


def shortest_runs(words: list[int], least: int) -> set[tuple[int, int]]:
    """The shortest runs of lines ``(first, last)`` with ``least`` words: one from each line on, one up to each line."""
    runs, last, total = set(), -1, 0
    for first in range(len(words)):
        while total < least and last + 1 < len(words):
            last += 1
            total += words[last]
        if total < least:
            break
        runs.add((first, last))
        total -= words[first]
    first, total = 0, 0
    for last, n in enumerate(words):
        total += n
        while total - words[first] >= least:
            total -= words[first]
            first += 1
        if total >= least:
            runs.add((first, last))
    return runs


def _lines(least: int):
    def split(batches):
        for b in batches:
            rows = []
            for doc, content, text in b.itertuples(index=False):
                lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.strip()]
                ends: dict[int, list[int]] = {}
                for first, last in shortest_runs([len(x.split()) for _, x in lines], least):
                    ends.setdefault(first, []).append(last - first + 1)
                rows += [(doc, content, k, i, xxhash.xxh64_intdigest(x) - (1 << 63), ends.get(k, [])) for k, (i, x) in enumerate(lines)]
            yield pd.DataFrame(rows, columns=["doc", "content", "at", "line", "name", "runs"])

    return split


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """Replace the columns ``by`` with ``rank``, their place in sorted order, and drop rows whose value is unique."""
    order = stored(
        rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(*by)
        .select(*by, F.monotonically_increasing_id().alias("rank")), "line-runs")
    return stored(rows.join(order, by).select(*KEY, "at", "rank"), "line-runs")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines inside a repeated run of at least ``least_words`` words: ``doc, content, lines, runs``.

    ``doc`` and ``content`` identify a document by id and text hash, ``lines``
    are the places (from 0) of its lines to delete.  The first copy of a run,
    by document id and then place, is kept.  Blank lines are passed over when
    runs are compared.

    The suffix array of the line sequences grows by prefix doubling: suffixes
    sorted by their first line, then by their first two, four and so on, each
    time from the ranks of two neighbouring halves.  A suffix whose beginning
    is unique shares nothing and leaves.  Doubling ends once the shortest runs
    with enough words fit twice the sorted length.  Suffixes that agree on
    such a run form an interval of the array.  Every maximal repeated run is
    the union of such shortest runs, so deleting them deletes exactly it.
    """
    text = F.coalesce("text", F.lit(""))
    source = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).alias("content"), text.alias("text"))
    lines = stored(source.mapInPandas(_lines(least_words), "doc long, content long, at int, line int, name long, runs array<int>"), "line-runs")
    runs = lines.select(*KEY, "at", F.explode(F.array_distinct("runs")).alias("length")).distinct()
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks, size, found = _ranked(lines.select(*KEY, "at", "name").distinct(), ["name"]), 1, None
    while size <= longest:
        # Runs of size to 2 * size - 1 lines: two overlapping sorted prefixes describe them.
        mine = runs.where(F.col("length").between(size, 2 * size - 1))
        head = mine.join(ranks.withColumnRenamed("rank", "head"), [*KEY, "at"])
        tail = ranks.select(*KEY, F.col("at").alias("from"), F.col("rank").alias("tail"))
        both = head.withColumn("from", F.col("at") + F.col("length") - size).join(tail, [*KEY, "from"])
        level = both.select(*KEY, "at", "length", "head", "tail")
        found = level if found is None else found.union(level)
        if 2 * size <= longest:
            next_half = ranks.select(*KEY, (F.col("at") - size).alias("at"), F.col("rank").alias("next"))
            ranks = _ranked(ranks.withColumnRenamed("rank", "half").join(next_half, [*KEY, "at"]), ["half", "next"])
        size *= 2
    if found is None:
        found = runs.select(*KEY, "at", "length", F.lit(0).cast("long").alias("head"), F.lit(0).cast("long").alias("tail")).where("false")
    found = stored(found, "line-runs")
    interval = ["length", "head", "tail"]
    first = found.groupBy(*interval).agg(F.min(F.struct(*KEY, "at")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = found.join(first, interval).where(F.struct(*KEY, "at") != F.col("first"))
    gone = later.select(*KEY, F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("at")).distinct()
    return gone.join(lines.select(*KEY, "at", "line").distinct(), [*KEY, "at"]).groupBy(*KEY).agg(F.collect_set("line").alias("lines"))


def cut_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS, count: str = "removed_lines") -> DataFrame:
    """Every document row with ``text`` less its later copies, and column ``count``, the number of lines removed.

    All other columns stay, whatever their names; a column already called
    ``count`` is replaced.  Null and empty texts stay as they are, and rows
    equal in id and text count as one document and are cut alike.
    """
    gone = repeated_lines(docs, least_words)
    same = (F.coalesce(docs["doc_id"], F.lit(-(1 << 63))) == gone["doc"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == gone["content"])
    lines = gone["lines"]

    def rest(parts):
        # Places that stay are found by hash, so the work is linear in the number of lines.
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), lines), lambda i: F.get(parts, i)), "\n")

    cut = F.transform(F.array(F.split(docs["text"], "\n")), rest)[0]  # splits the text once
    return docs.join(gone, same, "left").select(
        *[F.when(lines.isNull(), docs["text"]).otherwise(cut).alias("text") if c == "text" else docs[c] for c in docs.columns if c.lower() != count.lower()],
        F.when(lines.isNull(), 0).otherwise(F.size(lines)).alias(count))
