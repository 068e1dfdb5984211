"""Streaming jobs over the request topic.

Records are deduplicated on their identity ``(topic, partition, offset)`` in
the state store, so a redelivered record is passed, counted and answered
once, across restarts on the same checkpoint.  Without a horizon the state
keeps every identity seen (exact); with ``dedupe_horizon`` the state also
keys on the record time and drops identities once the watermark passes them,
which bounds the state and drops records later than the horizon.

Names are a pure function of the record identity and the seed (see
``functions.hashing``), so a replayed micro-batch, a restart and every sink
see the same name for a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.functions.timeparse import response_key
from glyphdraw.operators import draws as D
from glyphdraw.operators.requests import RECORD_ID, slot_of, window_counts_from_slots, with_request_time
from glyphdraw.plans.models import name_models
from glyphdraw.session import new_work_dir
from glyphdraw.sources.streams import read_kafka, stream_table, write_kafka_batch
from glyphdraw.sources.tables import read_current, replace_table
from glyphdraw.streaming.sinks import read_batches, run, send_once, write_batch

RESPONSE_SCHEMA = "topic string, partition int, offset bigint, key string, value string"


def request_records(spark: SparkSession, data_dir: str, kafka_source: dict | None = None) -> DataFrame:
    """The request topic as a stream of records.

    ``kafka_source`` (``{"servers": ..., "topic": ...}``) subscribes to the
    topic from its earliest offset; otherwise the landed ``name_requests``
    table of ``data_dir`` is streamed.  Both have the same record columns.
    """
    if kafka_source:
        return read_kafka(spark, kafka_source["servers"], kafka_source["topic"], "earliest").select(
            "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
        )
    return stream_table(spark, data_dir, "name_requests")


def distinct_records(records: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """One row per record identity over the stream's whole life."""
    if dedupe_horizon:
        return records.withWatermark("timestamp", dedupe_horizon).dropDuplicates([*RECORD_ID, "timestamp"])
    return records.dropDuplicates(list(RECORD_ID))


def valid_request_stream(records: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Distinct valid records: identity, record time, client key and ``requested_at``."""
    timed = with_request_time(records).where(F.col("requested_at").isNotNull())
    return distinct_records(timed.select(*RECORD_ID, "timestamp", "key", "requested_at"), dedupe_horizon)


def respond(valid: DataFrame, lengths, chars, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """``(topic, partition, offset, key, value)``: the response key and an invented name per record."""
    named = D.generate_names(valid.select(*RECORD_ID, "requested_at"), lengths, chars, list(RECORD_ID), seed, "value")
    return named.select(*RECORD_ID, response_key(F.col("requested_at")).alias("key"), "value")


# --- jobs --------------------------------------------------------------------


def request_landing(spark: SparkSession, data_dir: str, output: str | None = None, dedupe_horizon: str | None = None, kafka_source: dict | None = None) -> DataFrame:
    """Land the request topic as a table with exactly one row per record.

    The Parquet file sink commits each batch once through its own log, and the
    deduplication state lives in the checkpoint, so a restart neither loses
    nor doubles a record.
    """
    target = output or new_work_dir(spark, "request_landing")
    records = request_records(spark, data_dir, kafka_source)
    writer = distinct_records(records, dedupe_horizon).writeStream.format("parquet").option("path", f"{target}/table").outputMode("append")
    run(writer, f"{target}/checkpoint")
    return spark.read.parquet(f"{target}/table")


def capped_requests(spark: SparkSession, data_dir: str, cap: int | None = 10, output: str | None = None, dedupe_horizon: str | None = None, kafka_source: dict | None = None) -> DataFrame:
    """Pass at most ``cap`` distinct valid requests over the query's whole life (``None``: no cap).

    A streaming ``limit`` keeps its running count in the checkpoint, so the
    cap holds across stops and restarts; each task forwards at most ``cap``
    rows to the single limiting task.
    """
    target = output or new_work_dir(spark, "capped_requests")
    valid = valid_request_stream(request_records(spark, data_dir, kafka_source), dedupe_horizon)
    passed = valid.select(*RECORD_ID, "requested_at")
    if cap is not None:
        passed = passed.limit(int(cap))
    writer = passed.writeStream.format("parquet").option("path", f"{target}/table").outputMode("append")
    run(writer, f"{target}/checkpoint")
    return spark.read.parquet(f"{target}/table")


def answer_stream(
    valid: DataFrame,
    lengths,
    chars,
    primary: str,
    checkpoint: str,
    seed: int = D.DEFAULT_SEED,
    display: str | None = None,
    console_rows: int = 0,
    kafka: dict | None = None,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Answer every row of ``valid`` with a name and write each micro-batch to every sink.

    The batch's responses are stored in the primary table first.  The optional
    display table, console and Kafka topic (``{"servers": ..., "topic": ...}``)
    all receive the stored rows, each batch once, also when a restart replays it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = write_batch(respond(batch, lengths, chars, seed), primary, batch_id)
        answers = stored.select("key", "value")
        if display:
            write_batch(stored, display, batch_id)
        if kafka:
            send_once(answers, f"{primary}-sent/{kafka['topic']}", batch_id, lambda rows: write_kafka_batch(rows, kafka["servers"], kafka["topic"]))
        if console_rows:
            send_once(answers, f"{primary}-sent/console", batch_id, lambda rows: rows.show(console_rows, truncate=False))

    return run(valid.writeStream.foreachBatch(handle), checkpoint, trigger, wait)


def window_count_stream(records: DataFrame, table: str, checkpoint: str, size_seconds: int = 60, slide_seconds: int = 10, dedupe_horizon: str | None = None, trigger: dict | None = None, wait: bool = True):
    """Keep sliding-window request counts of a record stream in ``table``.

    The state holds per-(slide slot, client) counts of distinct valid records
    with no watermark, so a record counts however late it arrives; each
    micro-batch recomputes the windows from the complete slot counts (one
    row per slot and client) and publishes them as a new version of the
    table.
    """
    valid = valid_request_stream(records, dedupe_horizon)
    slots = valid.groupBy(slot_of(F.col("timestamp"), slide_seconds).alias("slot"), F.col("key")).agg(
        F.count(F.lit(1)).alias("n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(window_counts_from_slots(batch, size_seconds, slide_seconds), table)

    return run(slots.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger, wait)


def streaming_request_window_counts(spark: SparkSession, data_dir: str, output: str | None = None, kafka_source: dict | None = None) -> DataFrame:
    """Sliding-window counts of valid requests kept by a stream; returns the published table."""
    target = output or new_work_dir(spark, "request_window_counts")
    window_count_stream(request_records(spark, data_dir, kafka_source), f"{target}/windows", f"{target}/checkpoint")
    return read_current(spark, f"{target}/windows")


def keyed_name_responses(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED, output: str | None = None, dedupe_horizon: str | None = None, kafka_source: dict | None = None, kafka_sink: dict | None = None) -> DataFrame:
    """Answer every distinct valid request record with one invented name keyed by the requested time."""
    target = output or new_work_dir(spark, "keyed_name_responses")
    lengths, chars = name_models(spark, data_dir)
    valid = valid_request_stream(request_records(spark, data_dir, kafka_source), dedupe_horizon)
    answer_stream(valid, lengths, chars, f"{target}/responses", f"{target}/checkpoint", seed, kafka=kafka_sink)
    return read_batches(spark, f"{target}/responses", RESPONSE_SCHEMA)


def stream_fan_out(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED, output: str | None = None, kafka_source: dict | None = None) -> DataFrame:
    """Feed the responses to a primary and a display sink; return both sinks' contents tagged by sink."""
    target = output or new_work_dir(spark, "stream_fan_out")
    lengths, chars = name_models(spark, data_dir)
    valid = valid_request_stream(request_records(spark, data_dir, kafka_source))
    answer_stream(valid, lengths, chars, f"{target}/primary", f"{target}/checkpoint", seed, display=f"{target}/display")
    primary = read_batches(spark, f"{target}/primary", RESPONSE_SCHEMA).select(F.lit("primary").alias("sink"), "*")
    display = read_batches(spark, f"{target}/display", RESPONSE_SCHEMA).select(F.lit("display").alias("sink"), "*")
    return primary.unionByName(display)


def keyed_name_stream(
    spark: SparkSession,
    data_dir: str,
    cap: int | None = 10,
    seed: int = D.DEFAULT_SEED,
    output: str | None = None,
    kafka: dict | None = None,
    console_rows: int = 10_000,
    kafka_source: dict | None = None,
) -> DataFrame:
    """Answer valid timestamp requests with names, at most ``cap`` over the query's life, to a topic and a console.

    The response topic is a Kafka topic when ``kafka`` is given and a table
    under ``output`` in any case; the console shows the same rows (up to
    ``console_rows`` per micro-batch).
    """
    target = output or new_work_dir(spark, "keyed_name_stream")
    lengths, chars = name_models(spark, data_dir)
    valid = valid_request_stream(request_records(spark, data_dir, kafka_source))
    if cap is not None:
        valid = valid.limit(int(cap))
    answer_stream(valid, lengths, chars, f"{target}/responses", f"{target}/checkpoint", seed, console_rows=console_rows, kafka=kafka)
    return read_batches(spark, f"{target}/responses", RESPONSE_SCHEMA).select("key", "value")
