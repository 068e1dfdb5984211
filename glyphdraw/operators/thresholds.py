"""Threshold lookup in a stored running-total table.

The stored draw procedure picks, for a threshold ``t``, the row with the
smallest running total ``>= t``.  Distinct running totals ``c1 < c2 < ...``
split the integers into ranges ``[0, c1]``, ``(c1, c2]``, ...; each range maps
to the smallest character of its running total, so the lookup is the same
bucketed interval join as the sampler's with ``lo = c_prev + 1`` and
``hi = c + 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.operators.intervals import IntervalModel, build_model, lookup


def running_total_model(weights: DataFrame, char_col: str = "machi_jp_char") -> IntervalModel:
    """Ranges of thresholds answered by each distinct stored running total."""
    levels = weights.groupBy("cumsum_frequency").agg(F.min(char_col).alias(char_col))
    w = Window.orderBy("cumsum_frequency")
    ranges = levels.select(
        char_col,
        F.coalesce(F.lag("cumsum_frequency").over(w) + 1, F.lit(0)).cast("long").alias("lo"),
        (F.col("cumsum_frequency") + 1).cast("long").alias("hi"),
    )
    return build_model(ranges, write=False)


def char_at_threshold(thresholds: DataFrame, model: IntervalModel, threshold_col: str = "threshold") -> DataFrame:
    """Attach the character answering each threshold (inner join: thresholds above every total drop)."""
    return lookup(thresholds, model, threshold_col)
