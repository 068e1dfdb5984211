"""One-pass estimates: distinct counts, length quantiles and heavy characters.

Distinct names use a HyperLogLog sketch and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both merge per-task
sketches of fixed size, so memory does not grow with the data.  Distinct and
heavy characters come from the per-character hash aggregate, whose size is
bounded by the number of Unicode code points whatever the data size; its
counts are exact, which meets any error bound, and it is cheaper than a
high-precision sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.text import code_points, counted
from glyphdraw.operators.characters import char_counts

# The distinct-count sketch has 2^16 registers: a standard error near 0.4%.
DISTINCT_REGISTERS = 16
# Rank accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_chars(df: DataFrame, text_col: str) -> DataFrame:
    """Distinct code points, counted from the alphabet-bounded per-character aggregate."""
    return char_counts(df, text_col, "ch").agg(F.count(F.lit(1)).alias("distinct_characters"))


def approx_distinct_values(df: DataFrame, text_col: str, out_col: str = "distinct_names") -> DataFrame:
    """HyperLogLog estimate of the distinct non-null values of ``text_col`` (exact string equality).

    The sketch skips empty strings, so values enter it with a letter in front.
    """
    value = F.concat(F.lit("v"), F.col(text_col))
    return df.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, DISTINCT_REGISTERS)), F.lit(0)).cast("long").alias(out_col))


def approx_length_quantiles(df: DataFrame, text_col: str, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """``(q, name_length)``: code-point lengths of non-empty texts at each probability, from one summary."""
    lengths = df.where(counted(F.col(text_col))).select(code_points(F.col(text_col)).cast("int").alias("n"))
    probs = [float(p) for p in probabilities]
    qs = lengths.agg(F.percentile_approx("n", probs, QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("v").alias("name_length"))
    return qs.select(F.explode(pairs).alias("p")).select(F.col("p.q").cast("double").alias("q"), F.col("p.name_length").cast("int").alias("name_length"))


def heavy_characters(df: DataFrame, text_col: str, share: float = 0.01, char_col: str = "machi_jp_char") -> DataFrame:
    """Characters making up at least ``share`` of all counted characters, with their counts."""
    freq = char_counts(df, text_col, char_col)
    total = freq.agg(F.sum("frequency")).scalar()
    return freq.where(F.col("frequency") >= F.lit(float(share)) * total).select(char_col, "frequency")
