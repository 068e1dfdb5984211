"""Sampling intervals and the range lookup that maps draws to values.

A discrete distribution ``(value, frequency)`` becomes half-open intervals
``[lo, hi)`` that tile ``[0, total)``; a uniform draw ``u`` picks the value
whose interval holds it.  Spark has no range join, so the lookup is an
equi-join on a bucket number followed by the bound check: every interval is
copied into the fixed-width buckets it overlaps (``width = ceil(total / n)``
gives at most ``2n`` copies) and a draw joins only the copies of its own
bucket — about two candidates per draw on average, whatever the skew of the
distribution.

Models are tiny next to the draws (one row per distinct character or length);
they are computed once (written out when derived from a large table) and
broadcast when their row count is under a checked limit; above it the same
join runs as a shuffle join on the bucket.  Buckets have equal width in draw
space, so each receives the same expected share of draws and the shuffle path
is as balanced as the broadcast one, however concentrated the distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.hashing import int_div
from glyphdraw.session import new_work_dir

# Broadcast a model only when it has at most this many bucket rows; the
# bucketed copy of a model has at most twice as many rows as values, so the
# whole Unicode alphabet (1,114,112 code points) fits under it.
MAX_BROADCAST_ROWS = 2_500_000


def sampling_intervals(freq: DataFrame, value_col: str, value_order=None) -> DataFrame:
    """Add ``lo`` and ``hi``: running sums of frequency, row by row.

    Order: frequency descending, then ``value_col`` ascending (code-point
    order for strings), so tied values get distinct intervals.  The window
    spans the whole model, which is bounded by the number of distinct values.
    """
    order = value_order if value_order is not None else F.col(value_col).asc()
    w = Window.orderBy(F.col("frequency").desc(), order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return freq.withColumn("hi", F.sum("frequency").over(w).cast("long")).withColumn("lo", (F.col("hi") - F.col("frequency")).cast("long"))


@dataclass
class IntervalModel:
    """An interval table with its row count and total mass (the largest ``hi``)."""

    table: DataFrame  # columns: value columns..., lo, hi
    values: int
    total: int

    @property
    def width(self) -> int:
        return max(1, -(-self.total // max(1, self.values)))

    def bucketed(self) -> DataFrame:
        """One copy of every interval per bucket it overlaps."""
        first = int_div(F.col("lo"), self.width)
        last = int_div(F.col("hi") - 1, self.width)
        return self.table.where(F.col("hi") > F.col("lo")).withColumn("bucket", F.explode(F.sequence(first, last)))

    @property
    def broadcastable(self) -> bool:
        return 2 * self.values <= MAX_BROADCAST_ROWS


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Compute a table once and cut its lineage: write it under the checkpoint root and read it back.

    One job computes it (a reliable ``checkpoint()`` may compute its input a
    second time to write it), and a lost executor costs a reread, not a
    recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_model(intervals: DataFrame, write: bool = True) -> IntervalModel:
    """Read an interval table's size and total (one tiny action), written once first when ``write``.

    A model derived from a large table is written so that later uses (and a
    lost executor) reread it instead of recomputing it; a model read from a
    small stored table is cheaper to recompute than to write.
    """
    table = materialize(intervals, "models") if write else intervals
    stats = table.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("hi"), F.lit(0)).alias("total")).first()
    if not stats["n"] or not stats["total"]:
        raise ValueError("the distribution is empty: there is nothing to draw from")
    return IntervalModel(table, int(stats["n"]), int(stats["total"]))


def lookup(draws: DataFrame, model: IntervalModel, u_col: str = "u", keep_bounds: bool = False, how: str = "inner") -> DataFrame:
    """Join each draw to the interval ``lo <= u < hi`` holding it.

    ``draws`` must carry ``u_col`` in ``[0, total)``; the result has the draw
    columns plus the model's value columns (and ``lo``, ``hi`` if asked).
    With ``how="left"`` a draw whose ``u_col`` is null is kept with null values.
    """
    buckets = model.bucketed()
    if model.broadcastable:
        buckets = F.broadcast(buckets)
    keyed = draws.withColumn("bucket", int_div(F.col(u_col), model.width))
    joined = keyed.join(
        buckets,
        (keyed["bucket"] == buckets["bucket"]) & (keyed[u_col] >= buckets["lo"]) & (keyed[u_col] < buckets["hi"]),
        how,
    )
    drop = [keyed["bucket"], buckets["bucket"]]
    if not keep_bounds:
        drop += [buckets["lo"], buckets["hi"]]
    for c in drop:
        joined = joined.drop(c)
    return joined
