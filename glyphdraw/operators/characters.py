"""Character counting, running totals and rankings.

Counting first collapses equal texts to ``(text, rows)`` with a map-side
combined aggregate, then explodes the code points of each distinct text once
and sums the row counts per character, again combined map-side.  Town names
repeat heavily, so far fewer characters are exploded than stored, and a
character (or a text) that makes up a third of all rows costs no more than a
rare one: every shuffle carries at most one row per distinct key and task.  The distribution that comes out has one row per distinct code
point (at most 1,114,112), so the windows that rank it or accumulate it over
the whole alphabet run on a table whose size is bounded by Unicode, never by
the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.text import code_points, counted, is_astral, split_chars


def char_occurrences(df: DataFrame, text_col: str, char_col: str = "ch", keep: Sequence[str] = (), with_position: bool = False) -> DataFrame:
    """One row per code point of every non-null, non-empty ``text_col``; repeats kept.

    ``keep`` columns are carried along; ``with_position`` adds ``pos`` (1-based).
    """
    text = F.col(text_col)
    base = df.where(counted(text))
    if with_position:
        return base.select(*keep, F.posexplode(split_chars(text)).alias("pos0", char_col)).select(
            *keep, (F.col("pos0") + 1).cast("int").alias("pos"), char_col
        )
    return base.select(*keep, F.explode(split_chars(text)).alias(char_col))


def char_counts(df: DataFrame, text_col: str, char_col: str = "ch", keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., char_col, frequency)``: occurrences of each code point of ``text_col``.

    A stream allows one aggregation, so a streaming input is counted in one
    level (explode every row, then aggregate per character).
    """
    text = F.col(text_col)
    if df.isStreaming:
        occ = char_occurrences(df, text_col, char_col, keep=keys)
        return occ.groupBy(*keys, char_col).agg(F.count(F.lit(1)).alias("frequency"))
    texts = df.where(counted(text)).groupBy(*keys, text_col).agg(F.count(F.lit(1)).alias("_rows"))
    occ = texts.select(*keys, F.explode(split_chars(text)).alias(char_col), "_rows")
    return occ.groupBy(*keys, char_col).agg(F.sum("_rows").cast("long").alias("frequency"))


def multi_column_char_counts(df: DataFrame, columns: Sequence[str], name_col: str = "column_name", char_col: str = "ch") -> DataFrame:
    """Character counts of several text columns in one scan and one aggregation.

    Each row is unpivoted into ``(column_name, text)`` pairs, so the table is
    read once and every column shares a single shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).alias("t")) for c in columns]))
    long = df.select(pairs.alias("p")).select(F.col("p.n").alias(name_col), F.col("p.t").alias("text"))
    return char_counts(long, "text", char_col, keys=[name_col])


def with_running_total(freq: DataFrame, keys: Sequence[str] = (), out_col: str = "cumsum_frequency") -> DataFrame:
    """Add the sum of frequency over all rows (of the same keys) with frequency >= this row's.

    A RANGE frame over descending frequency, so tied rows share one total.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("frequency").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return freq.withColumn(out_col, F.sum("frequency").over(w))


def with_rank(freq: DataFrame, char_col: str, keys: Sequence[str] = (), out_col: str = "position") -> DataFrame:
    """Gap-free 1-based position by frequency descending, then code point ascending.

    Spark compares strings by UTF-8 bytes, which is code-point order.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("frequency").desc(), F.col(char_col).asc())
    return freq.withColumn(out_col, F.row_number().over(w).cast("int"))


def with_total(freq: DataFrame, keys: Sequence[str] = (), out_col: str = "total") -> DataFrame:
    """Add the sum of frequency over all rows (of the same keys) to every row.

    Without keys the total is a scalar subquery computed once, so the table
    keeps its partitioning instead of meeting in one window partition.
    """
    if keys:
        return freq.withColumn(out_col, F.sum("frequency").over(Window.partitionBy(*keys)))
    return freq.withColumn(out_col, freq.agg(F.sum("frequency").cast("long")).scalar())


def coverage_prefix(freq: DataFrame, char_col: str, coverage: float) -> DataFrame:
    """Shortest prefix of the frequency ranking whose frequencies reach ``coverage`` of the total.

    Columns ``char_col, position, frequency, covered``.
    """
    order = Window.orderBy(F.col("frequency").desc(), F.col(char_col).asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = freq.select(
        char_col,
        "frequency",
        F.row_number().over(order).cast("int").alias("position"),
        F.sum("frequency").over(running).alias("running"),
        F.sum("frequency").over(Window.partitionBy()).alias("total"),
    )
    target = F.lit(float(coverage)) * F.col("total")
    # A row belongs to the prefix when the running sum before it is still short.
    return ranked.where((F.col("running") - F.col("frequency")) < target).select(
        char_col,
        "position",
        "frequency",
        (F.col("running") / F.col("total")).cast("double").alias("covered"),
    )


def text_summary(df: DataFrame, text_col: str) -> DataFrame:
    """Rows counted and skipped, characters, alphabet size and astral characters of one text column.

    Equal texts are collapsed first; each distinct text explodes into its
    characters (a null or empty text into a single row without a
    character), a per-character aggregate keeps occurrence and row counters
    weighted by the text's row count, and the final one-row aggregate runs
    over that alphabet-sized table.
    """
    text = F.col(text_col)
    texts = df.groupBy(text.alias("t")).agg(F.count(F.lit(1)).alias("n"))
    rows = texts.select("t", "n", F.posexplode_outer(split_chars(F.col("t"))).alias("pos", "ch"))
    n = F.col("n")
    per_char = rows.groupBy("ch").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("pos") == 0, n)).alias("first_chars"),
        F.sum(F.when(F.col("t").isNull(), n)).alias("nulls"),
        F.sum(F.when(F.col("ch").isNull() & F.col("t").isNotNull(), n)).alias("empties"),
    )
    chars = F.col("ch").isNotNull()
    out = per_char.agg(
        F.sum(F.when(chars, F.col("first_chars")).otherwise(F.col("rows"))).alias("rows_total"),
        F.sum("nulls").alias("null_names"),
        F.sum("empties").alias("empty_names"),
        F.sum(F.when(chars, F.col("first_chars"))).alias("counted_names"),
        F.sum(F.when(chars, F.col("rows"))).alias("characters"),
        F.count_if(chars).alias("distinct_characters"),
        F.sum(F.when(chars & is_astral(F.col("ch")), F.col("rows"))).alias("astral_characters"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns])


def text_totals(df: DataFrame, text_col: str) -> DataFrame:
    """One row: total code points over all rows and the number of non-empty names."""
    text = F.col(text_col)
    return df.agg(
        F.coalesce(F.sum(code_points(text)), F.lit(0)).cast("long").alias("total"),
        F.count_if(counted(text)).alias("names"),
    )


def width_violations(weights: DataFrame, char_col: str) -> DataFrame:
    """Entries whose ``char_col`` is not exactly one code point, with their length."""
    n = code_points(F.col(char_col))
    return weights.where(n != 1).select(char_col, n.cast("int").alias("char_count"), "frequency")


def distribution_consistency(weights: DataFrame) -> DataFrame:
    """Check a stored ``(frequency, cumsum_frequency)`` table against its own frequencies.

    Running totals are recomputed per distinct frequency (tied rows share one
    value), so the window runs over the distinct frequencies only.
    """
    per_freq = weights.groupBy("frequency").agg(F.sum("frequency").alias("mass"))
    w = Window.orderBy(F.col("frequency").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = per_freq.select("frequency", F.sum("mass").over(w).alias("expected_cumsum"))
    checked = weights.join(expected, "frequency", "left")
    return checked.agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("frequency").cast("long").alias("total_frequency"),
        F.max("cumsum_frequency").alias("max_cumsum"),
        F.count_if(~F.col("cumsum_frequency").eqNullSafe(F.col("expected_cumsum"))).alias("bad_rows"),
    ).select(
        "entries",
        "total_frequency",
        "max_cumsum",
        (F.col("total_frequency") == F.col("max_cumsum")).alias("consistent"),
        "bad_rows",
    )
