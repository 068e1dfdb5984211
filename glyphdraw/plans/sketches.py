"""One-pass estimates over the stored town names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphdraw.operators import sketches as K
from glyphdraw.sources.tables import read_table


def _names(spark, data_dir):
    return read_table(spark, data_dir, "address_book")


def approx_distinct_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct code points of the town names (within 2%)."""
    return K.approx_distinct_chars(_names(spark, data_dir), "machi_jp")


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct town names (within 2%)."""
    return K.approx_distinct_values(_names(spark, data_dir), "machi_jp", "distinct_names")


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Town-name length at the 50th, 90th, 99th and 99.9th percentiles (rank error under 0.1%)."""
    return K.approx_length_quantiles(_names(spark, data_dir), "machi_jp")


def approx_top_characters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Characters that each make up at least ``share`` of all town-name characters."""
    return K.heavy_characters(_names(spark, data_dir), "machi_jp", share)
