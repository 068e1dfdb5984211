"""Draws from many distributions at once, each request from the distribution of its own group.

The intervals of all groups stand in one table, keyed by group and bucket, so
one equi-join serves every request (see ``operators.intervals`` for a single
distribution).  A group's buckets have equal width and so expect equal shares
of its draws; a group with many requests spreads over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.hashing import PURPOSE_CHAR, PURPOSE_LENGTH, draw_hash
from glyphdraw.functions.text import code_points, counted
from glyphdraw.operators.characters import char_counts
from glyphdraw.operators.intervals import materialize


def grouped_intervals(frequencies: DataFrame, group: str, value: str) -> DataFrame:
    """``group, value, lo, hi, bucket, width, total``: one row per bucket that a value's interval overlaps.

    Values are in order of descending frequency, then by value, so intervals
    do not depend on partitioning.  Windows hold the distinct values of one group.
    """
    within = Window.partitionBy(group)
    hi = F.sum("frequency").over(within.orderBy(F.desc("frequency"), value).rowsBetween(Window.unboundedPreceding, 0))
    sized = frequencies.select(group, value, "frequency", hi.alias("hi"), F.sum("frequency").over(within).alias("total"), F.count(F.lit(1)).over(within).alias("values"))
    bounded = sized.select(group, value, (F.col("hi") - F.col("frequency")).alias("lo"), "hi", F.expr("(total + values - 1) div values").alias("width"), "total")
    return bounded.withColumn("bucket", F.explode(F.expr("sequence(lo div width, (hi - 1) div width)")))


def grouped_lookup(draws: DataFrame, intervals: DataFrame, group: str, value: str, hashed: Column) -> DataFrame:
    """Add ``value`` to each row of ``draws``: the one whose interval holds ``hashed`` modulo its group's total.

    Rows of a group without a distribution are left out.
    """
    # One row per group; Spark broadcasts it when its written size allows.
    sizes = intervals.groupBy(group).agg(F.first("width").alias("_width"), F.first("total").alias("_total"))
    placed = draws.join(sizes, group).withColumn("_u", F.pmod(hashed, "_total")).withColumn("bucket", F.expr("_u div _width"))
    found = placed.join(intervals.select(group, "bucket", "lo", "hi", value), [group, "bucket"]).where("_u >= lo and _u < hi")
    return found.select(*draws.columns, value)


def grouped_names(requests: DataFrame, names: DataFrame, request_id: str, group: str, text: str, seed: int) -> DataFrame:
    """One invented name per request, from the lengths and characters of its group's own names: ``request_id, name``.

    ``requests`` has unique ids and a ``group``; ``names`` has ``group`` and
    ``text``, where repeated rows count each time and null or empty texts do
    not.  A request whose group has no name is left out.
    """
    lengths = names.where(counted(F.col(text))).groupBy(group, code_points(F.col(text)).alias("_length")).agg(F.count(F.lit(1)).alias("frequency"))
    length_model = materialize(grouped_intervals(lengths, group, "_length"), "models")
    char_model = materialize(grouped_intervals(char_counts(names, text, "_char", keys=[group]), group, "_char"), "models")
    asked = requests.select(request_id, group)
    sized = grouped_lookup(asked, length_model, group, "_length", draw_hash(seed, PURPOSE_LENGTH, F.col(request_id)))
    places = sized.select(request_id, group, F.explode(F.sequence(F.lit(1), F.col("_length").cast("int"))).alias("_place"))
    drawn = grouped_lookup(places, char_model, group, "_char", draw_hash(seed, PURPOSE_CHAR, F.col(request_id), F.col("_place").cast("long")))
    chars = F.array_sort(F.collect_list(F.struct("_place", "_char")))
    return drawn.groupBy(request_id).agg(F.array_join(F.transform(chars, lambda c: c["_char"]), "").alias("name"))
