"""Request records in the Kafka record layout: decoding, validation and rates.

A record is identified by ``(topic, partition, offset)``; redelivered copies
are identical rows, so ``distinct()`` over the columns a job keeps is the same
as deduplicating on the identity, and it runs as a plain hash aggregate
(keeping a binary column through ``first()`` would force a sort-based one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.functions.hashing import int_div
from glyphdraw.functions.timeparse import parse_request_time, response_key, utf8_or_null

RECORD_ID = ("topic", "partition", "offset")
TASK_RECORDS = 500_000
RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def decode(records: DataFrame) -> DataFrame:
    """Record identity with key and value decoded as UTF-8 (null for null or invalid bytes)."""
    return records.select(*RECORD_ID, utf8_or_null(F.col("key")).alias("key_text"), utf8_or_null(F.col("value")).alias("value_text"))


def with_request_time(records: DataFrame) -> DataFrame:
    """Add ``requested_at``: the exact ``dd/MM/yyyy HH:mm:ss`` time in the value, else null."""
    return records.withColumn("requested_at", parse_request_time(utf8_or_null(F.col("value"))))


def validate(records: DataFrame) -> DataFrame:
    """One row per distinct record: decoded key and value, ``requested_at`` and ``valid``."""
    decoded = decode(records).distinct()
    marked = decoded.withColumn("requested_at", parse_request_time(F.col("value_text")))
    return marked.withColumn("valid", F.col("requested_at").isNotNull())


def valid_requests(records: DataFrame) -> DataFrame:
    """Valid rows (copies kept) with the parsed time and the response key."""
    timed = with_request_time(records).where(F.col("requested_at").isNotNull())
    return timed.select("partition", "offset", "requested_at", response_key(F.col("requested_at")).alias("response_key"))


def slot_of(ts, slide_seconds: int):
    """Number of the slide slot holding ``ts`` (slots start at multiples of the slide since the epoch)."""
    return int_div(F.unix_micros(ts), slide_seconds * 1_000_000)


def window_counts(records: DataFrame, size_seconds: int = 60, slide_seconds: int = 10) -> DataFrame:
    """Distinct valid records and distinct non-null client keys per sliding window of record time.

    Windows are ``[start, start + size)`` with ``start`` a multiple of the
    slide since the epoch.  Copies of a record are dropped in tasks of about
    ``TASK_RECORDS`` records, so a task's memory does not grow with the topic.
    Records are then reduced to one count per slide slot and client, however
    many requests a busy client sends.
    """
    if size_seconds % slide_seconds:
        raise ValueError("the window size must be a multiple of the slide")
    timed = with_request_time(records).where(F.col("requested_at").isNotNull())
    slot = slot_of(F.col("timestamp"), slide_seconds).alias("slot")
    tasks = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), records.count() // TASK_RECORDS + 1)
    distinct = timed.select(slot, "key", *RECORD_ID).repartition(tasks, *RECORD_ID).distinct()
    per_slot = distinct.groupBy("slot", "key").agg(F.count(F.lit(1)).alias("n"))
    return window_counts_from_slots(per_slot.repartition(tasks, "key", slot_without_client()), size_seconds, slide_seconds)


def slot_without_client():
    """The slot of records without a client, which need no order in time and so are dealt out; else null."""
    return F.when(F.col("key").isNull(), F.col("slot"))


def window_counts_from_slots(per_slot: DataFrame, size_seconds: int = 60, slide_seconds: int = 10) -> DataFrame:
    """Window counts from ``(slot, key, n)``: distinct valid records per slide slot and client.

    A slot lies in ``size / slide`` windows.  A client counts only in those
    that do not hold its slot before, so each window counts it once and only
    sums per slot are spread over the windows.
    """
    per = size_seconds // slide_seconds
    step = slide_seconds * 1_000_000
    series = Window.partitionBy("key", slot_without_client()).orderBy("slot")
    fresh = F.when(F.col("key").isNull(), 0).otherwise(F.least(F.lit(per), F.col("slot") - F.lag("slot").over(series)))
    per_fresh = per_slot.select("slot", "n", fresh.alias("fresh")).groupBy("slot", "fresh").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("clients"))
    spread = per_fresh.select("slot", "fresh", "n", "clients", F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("back"))
    windows = spread.groupBy((F.col("slot") - F.col("back")).alias("w")).agg(
        F.sum("n").cast("long").alias("requests"), F.sum(F.when(F.col("back") < F.col("fresh"), F.col("clients")).otherwise(0)).alias("clients"))
    start = F.timestamp_micros(F.col("w") * F.lit(step))
    return windows.select(
        start.alias("window_start"),
        F.timestamp_micros(F.col("w") * F.lit(step) + F.lit(size_seconds * 1_000_000)).alias("window_end"),
        "requests",
        "clients",
    )
