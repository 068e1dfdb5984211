"""Gap-free numbers in sorted order without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.operators.intervals import materialize


def ranked(df: DataFrame, by: str, name: str) -> DataFrame:
    """Add ``name``: how many rows have a smaller ``by``, whose values are unique.

    Rows are stored in ranges of ``by``; each task numbers its own range,
    starting where the ranges before it end.
    """
    ranges = materialize(df.repartitionByRange(by).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))  # one row per range
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")
    own = F.row_number().over(Window.partitionBy("_range").orderBy(by)) - 1
    starts = sizes.select("_range", before.alias("_before"))
    return ranges.withColumn("_own", own).join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_own") + F.col("_before")).alias(name))
