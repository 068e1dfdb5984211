"""Frequency-weighted draws and name assembly.

Models:

* the character model: ``(ch, lo, hi)`` over the non-empty entries of a
  stored distribution ``(machi_jp_char, frequency, ...)``;
* the length model: ``(name_length, lo, hi)`` over the code-point lengths of
  non-empty stored names, weighted by rows.

Every draw hashes ``(seed, purpose, request id, position)`` (see
``functions.hashing``), so names are reproducible for a seed whatever the
partitioning, and identical request texts still get independent names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.hashing import PURPOSE_CHAR, PURPOSE_LENGTH, PURPOSE_ROW, draw_hash, uniform_below
from glyphdraw.functions.text import code_points, counted
from glyphdraw.operators.intervals import IntervalModel, build_model, lookup, sampling_intervals
from glyphdraw.operators.vectorized_names import assemble_names_arrow

DEFAULT_SEED = 42


def char_model_intervals(weights: DataFrame, char_col: str = "machi_jp_char") -> DataFrame:
    """Sampling intervals of a stored character distribution; empty entries excluded."""
    drawable = weights.where(F.char_length(F.col(char_col)) > 0).select(char_col, "frequency")
    return sampling_intervals(drawable, char_col)


def char_model(weights: DataFrame, char_col: str = "machi_jp_char", write: bool = False) -> IntervalModel:
    """Character model with columns ``(ch, lo, hi)`` from a stored distribution.

    The stored distribution has one row per character, so the model is
    recomputed from it where used rather than written (``write`` forces a
    written copy, for a distribution computed from a large table).
    """
    iv = char_model_intervals(weights, char_col).select(F.col(char_col).alias("ch"), "lo", "hi")
    return build_model(iv, write)


def length_frequencies(names: DataFrame, text_col: str = "machi_jp") -> DataFrame:
    """``(name_length, frequency)`` over non-null, non-empty names, weighted by rows."""
    text = F.col(text_col)
    return names.where(counted(text)).groupBy(code_points(text).cast("int").alias("name_length")).agg(
        F.count(F.lit(1)).alias("frequency")
    )


def length_model_intervals(names: DataFrame, text_col: str = "machi_jp") -> DataFrame:
    """Sampling intervals of the name-length distribution (ties by length ascending)."""
    return sampling_intervals(length_frequencies(names, text_col), "name_length")


def length_model(names: DataFrame, text_col: str = "machi_jp") -> IntervalModel:
    """Length model with columns ``(name_length, lo, hi)``, written once (it aggregates the whole name table)."""
    return build_model(length_model_intervals(names, text_col).select("name_length", "lo", "hi"))


def _ids(id_cols: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in id_cols]


def draw_chars(requests: DataFrame, model: IntervalModel, id_cols: Sequence[str], seed: int = DEFAULT_SEED, position: Column | None = None, out_col: str = "ch", how: str = "inner") -> DataFrame:
    """One weighted character per request row (position 1 unless given).

    With ``how="left"`` rows whose position is null keep a null character.
    """
    pos = position if position is not None else F.lit(1).cast("long")
    u = F.when(pos.isNotNull(), uniform_below(draw_hash(seed, PURPOSE_CHAR, *_ids(id_cols), pos.cast("long")), model.total))
    drawn = lookup(requests.withColumn("_u", u), model, "_u", how=how).drop("_u")
    return drawn.withColumnRenamed("ch", out_col) if out_col != "ch" else drawn


def draw_lengths(requests: DataFrame, model: IntervalModel, id_cols: Sequence[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """One weighted name length per request row, column ``name_length``."""
    u = uniform_below(draw_hash(seed, PURPOSE_LENGTH, *_ids(id_cols), F.lit(0).cast("long")), model.total)
    return lookup(requests.withColumn("_u", u), model, "_u").drop("_u")


def assemble_names(requests: DataFrame, model: IntervalModel, id_cols: Sequence[str], length_col: str = "name_length", seed: int = DEFAULT_SEED, out_col: str = "name") -> DataFrame:
    """Names of ``length_col`` independent weighted characters per request row.

    Draws depend on ``id_cols`` alone, so requests that share an id share
    their characters, and repeated rows each get their name.  Positions 1..L are exploded (a
    request of length 0 or null keeps one row without a position), each draw
    is looked up in the broadcast model and the characters are regrouped by
    request in draw order.  Length 0 gives ``""`` and a null length a null
    name.  The regroup shuffles one small row per character keyed by the
    request; no request ever holds more than its own name.
    """
    ids = list(id_cols)
    others = [c for c in requests.columns if c not in ids]
    length = F.col(length_col)
    positions = F.when(length >= 1, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    exploded = requests.select(*ids, *others, F.explode_outer(positions).alias("_pos"))
    drawn = draw_chars(exploded, model, ids, seed, F.col("_pos"), "_ch", how="left")
    chars = F.filter(F.array_sort(F.collect_set(F.struct(F.col("_pos"), F.col("_ch")))), lambda s: s["_pos"].isNotNull())
    # Each copy of a repeated request brought one row per position.
    copies = (F.count(F.lit(1)) / F.greatest(F.coalesce(F.first(length), F.lit(1)), F.lit(1))).cast("int")
    grouped = drawn.groupBy(*ids, *others).agg(F.array_join(F.transform(chars, lambda s: s["_ch"]), "").alias(out_col), copies.alias("_copies"))
    grouped = grouped.select(*ids, *others, out_col, F.explode(F.sequence(F.lit(1), "_copies")))
    name = F.when(F.col(length_col).isNull(), F.lit(None).cast("string")).otherwise(F.col(out_col))
    return grouped.withColumn(out_col, name).select(*requests.columns, out_col)


def names_of_length(requests: DataFrame, model: IntervalModel, id_cols: Sequence[str], length_col: str = "name_length", seed: int = DEFAULT_SEED, out_col: str = "name", method: str = "auto") -> DataFrame:
    """Names of ``length_col`` weighted characters per request, by the fastest applicable form.

    ``arrow`` extends each request's hash in Arrow batches against the
    broadcast model (no shuffle); ``join`` explodes positions, joins them to
    the model and regroups (JVM only, works for any model size).  ``auto``
    takes the Arrow form when the model passes the broadcast size check.
    Both give identical names.
    """
    if method == "arrow" or (method == "auto" and model.broadcastable):
        return assemble_names_arrow(requests, model, id_cols, length_col, seed, out_col)
    return assemble_names(requests, model, id_cols, length_col, seed, out_col)


def generate_names(requests: DataFrame, lengths: IntervalModel, chars: IntervalModel, id_cols: Sequence[str], seed: int = DEFAULT_SEED, out_col: str = "name", method: str = "auto") -> DataFrame:
    """One invented name per request: a weighted length, then that many weighted characters."""
    with_len = draw_lengths(requests, lengths, id_cols, seed)
    named = names_of_length(with_len, chars, id_cols, "name_length", seed, out_col, method)
    return named.drop("name_length")


def random_rows(df: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``min(k, rows)`` rows chosen uniformly without replacement, reproducibly.

    The draw depends on content only, not on files or partitions: equal rows
    are counted, and each of their copies gets its own hash.  The ``k``
    smallest hashes win; every task keeps only ``k`` rows for that.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"))).alias("_copy"))
    content = F.to_json(F.struct(*cols))
    return copies.withColumn("_key", draw_hash(seed, PURPOSE_ROW, content, F.col("_copy"))).orderBy("_key", *cols).limit(int(k)).select(*cols)
