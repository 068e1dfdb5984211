"""Answer a stream of request lines with invented names, one response line each.

The line's content is ignored; its ``line_id`` identifies it, so identical
lines get independent names and a restart answers no line twice.  Responses
are UTF-8 names followed by one newline byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.functions.text import utf8_line
from glyphdraw.operators import draws as D
from glyphdraw.session import new_work_dir
from glyphdraw.sources.streams import read_socket_lines, stream_table
from glyphdraw.plans.models import name_models
from glyphdraw.streaming.sinks import read_batches, run, send_once, write_batch

LINE_RESPONSE_SCHEMA = "line_id bigint, response binary"
SERVICE_TRIGGER = {"processingTime": "2 seconds"}


def with_line_ids(batch: DataFrame, batch_id: int) -> DataFrame:
    """Identify lines that arrive without an id (a socket) by batch and arrival position.

    Identical lines get different ids, so they still get independent names,
    and no grouping by text is needed however common a line is.
    """
    return batch.withColumn("line_id", F.xxhash64(F.lit(int(batch_id)).cast("long"), F.monotonically_increasing_id()))


def line_responses(lines: DataFrame, lengths, chars, seed: int = D.DEFAULT_SEED) -> DataFrame:
    """``(line_id, response)`` for a batch of lines."""
    named = D.generate_names(lines.select("line_id"), lengths, chars, ["line_id"], seed)
    return named.select("line_id", utf8_line(F.col("name")).alias("response"))


def answer_lines(lines: DataFrame, lengths, chars, table: str, checkpoint: str, seed: int = D.DEFAULT_SEED, sender=None, trigger: dict | None = None, wait: bool = True):
    """Write each micro-batch's responses to ``table`` and, when given, send the stored ones once with ``sender``.

    ``trigger`` defaults to draining what is available; a service passes
    ``SERVICE_TRIGGER`` for 2-second micro-batches until stopped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if "line_id" not in batch.columns:
            batch = with_line_ids(batch, batch_id)
        stored = write_batch(line_responses(batch, lengths, chars, seed), table, batch_id)
        if sender is not None:
            send_once(stored, f"{table}-sent", batch_id, sender)

    return run(lines.writeStream.foreachBatch(handle), checkpoint, trigger, wait)


def line_name_stream(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED, output: str | None = None, sender=None, trigger: dict | None = None, socket: tuple | None = None) -> DataFrame:
    """Answer every line of ``line_requests`` (or of a ``(host, port)`` socket) with a name and a newline.

    Micro-batches run every 2 seconds (``trigger``); the call returns the
    stored responses once everything available is answered.  ``sender`` (for
    example a ``LineSender``) also sends each batch's response lines out.
    """
    target = output or new_work_dir(spark, "line_name_stream")
    lengths, chars = name_models(spark, data_dir)
    lines = read_socket_lines(spark, *socket) if socket else stream_table(spark, data_dir, "line_requests")
    answer_lines(lines, lengths, chars, f"{target}/responses", f"{target}/checkpoint", seed, sender, trigger or SERVICE_TRIGGER)
    return read_batches(spark, f"{target}/responses", LINE_RESPONSE_SCHEMA)
