"""Jobs over the request topic as landed in ``name_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.operators import requests as R
from glyphdraw.session import new_work_dir
from glyphdraw.sources.tables import read_table, replace_table


def _records(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "name_requests")


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record (copies included) with key and value as text."""
    return R.decode(_records(spark, data_dir))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is an exact dd/MM/yyyy HH:mm:ss time, with the response key."""
    return R.valid_requests(_records(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mark each distinct record valid or invalid; valid ones are written for answering, invalid ones quarantined.

    One write splits the records of a new version of ``output`` into
    ``valid=true`` (to answer) and ``valid=false`` (the quarantine); the
    result is read back.
    """
    target = output or new_work_dir(spark, "request_validation")
    stored = replace_table(R.validate(_records(spark, data_dir)), target, partition_by=["valid"])
    return stored.select("topic", "partition", "offset", "key_text", "value_text", "requested_at", F.col("valid").cast("boolean"))


def request_window_counts(spark: SparkSession, data_dir: str, size_seconds: int = 60, slide_seconds: int = 10) -> DataFrame:
    """Valid requests and distinct clients per 60-second window sliding by 10 seconds of record time."""
    return R.window_counts(_records(spark, data_dir), size_seconds, slide_seconds)
