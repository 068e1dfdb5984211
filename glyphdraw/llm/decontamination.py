"""Find benchmark passages inside training documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphdraw.llm.common import ascii_lower

# ASCII characters that end a word once A-Z is lower-cased: all but digits and a-z.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
BROADCAST_BYTES = 64 << 20


def words(text: Column) -> Column:
    """The normalised words of a text (null: none)."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), BREAKS), "")


def _windows(tokens: Column, size: Column | int, first: Column | int = 0) -> Column:
    """Every run of ``size`` words as ``(at, gram)``, words joined by one space; ``first`` is the place of the first word."""
    last = F.size(tokens) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct((i + first).alias("at"), F.concat_ws(" ", F.slice(tokens, i + 1, size)).alias("gram")))


def _probes(tokens: Column, n: int) -> Column:
    """Blocks of half a window, spaced so that every window of ``n`` words holds one whole block.

    Each block comes with ``near``, the words of all windows around it, the
    first of them at ``first``.
    """
    block = (n + 1) // 2
    reach = n - block
    starts = F.when(F.size(tokens) >= n, F.sequence(F.lit(0), F.size(tokens) - block, F.lit(reach + 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        F.lit(n).alias("n"), F.concat_ws(" ", F.slice(tokens, i + 1, block)).alias("block"),
        F.greatest(i - reach, F.lit(0)).alias("first"),
        F.slice(tokens, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)) + n).alias("near")))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark items: ``gram, n, items``.

    An item with fewer words than ``window``, but not none, is one window.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    whole = F.array(F.struct(F.lit(0).alias("at"), F.concat_ws(" ", "w").alias("gram")))
    grams = F.when(F.size("w") >= window, _windows(F.col("w"), window)).otherwise(whole)
    return (
        items.select("item_id", F.least(F.size("w"), F.lit(window)).alias("n"), F.explode(F.array_distinct(grams["gram"])).alias("gram"))
        .groupBy("gram").agg(F.first("n").alias("n"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row, the words that lie inside any benchmark window.

    Returns ``doc_id, n_words, n_hit, items, spans``: ``items`` are the ids (as
    strings, sorted) of the benchmark items with a window in the document,
    ``spans`` the hit windows as ``(at, n)`` in words.  Every row of ``docs``
    gives one row, repeated ids included; a null or empty text has no words.
    An empty benchmark hits nothing.  Only ``doc_id, text`` and ``item_id,
    text`` are read, so further columns never clash.

    Each document spreads into blocks of half a window, about one for every
    six words.  They meet the blocks of the benchmark in a hash join, and only
    around those that match are whole windows formed and joined to the
    benchmark's windows, word for word.  The benchmark side is broadcast while
    its measured size is under ``BROADCAST_BYTES`` and shuffled beyond that.
    An empty block joins in for every document, which keeps documents without
    hits in the same pass.
    """
    known = benchmark_windows(benchmark, window).cache()
    bytes_, lengths = known.agg(F.coalesce(F.sum(F.length("gram") * 2 + F.size("items") * 16 + 64), F.lit(0)), F.collect_set("n")).first()
    held = F.broadcast if bytes_ * window <= BROADCAST_BYTES else lambda df: df
    marker = known.sparkSession.range(1).select(
        F.lit("").alias("gram"), F.lit(0).alias("n"), F.array().cast("array<string>").alias("items"))
    known = known.union(marker)
    tokens, half = F.split("gram", " "), F.floor((F.col("n") + 1) / 2).cast("int")
    blocks = known.select("n", F.explode(F.when(F.col("n") == 0, F.array(F.lit(""))).otherwise(_windows(tokens, half)["gram"])).alias("block")).distinct()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("w"))
    every = F.concat(
        F.array(F.struct(F.lit(0).alias("n"), F.lit("").alias("block"), F.lit(-1).alias("first"), F.array().cast("array<string>").alias("near"))),
        *[_probes(F.col("w"), n) for n in sorted(lengths)],  # at most `window` lengths
    )
    near = rows.select("row", "doc_id", F.size("w").alias("n_words"), F.inline(every)).join(held(blocks), ["n", "block"])
    around = near.select("row", "doc_id", "n_words", F.inline(_windows(F.col("near"), F.col("n"), F.col("first"))))
    met = around.join(held(known), "gram")
    found = met.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("at") >= 0, F.struct("at", "n")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))

    def covered(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["at"] + span["n"])
        return F.struct(end.alias("end"), (seen["hit"] + end - F.greatest(seen["end"], F.least(span["at"], end))).alias("hit"))

    return found.select("doc_id", "n_words", F.aggregate("spans", start, covered, lambda s: s["hit"]).alias("n_hit"), "items", "spans")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The document rows without any benchmark window, all columns kept.

    Rows are told apart by a hash of id and text, so each is judged by its own
    text even when ids repeat or are null.
    """
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark, window).where("n_hit > 0")
    return docs.join(leaks.select(F.col("doc_id").alias("__leak")).distinct(), key == F.col("__leak"), "left_anti")
