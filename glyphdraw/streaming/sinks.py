"""Idempotent micro-batch writes and query running helpers.

``foreachBatch`` output is at-least-once: a batch interrupted by a failure
runs again with the same batch id and the same input.  Each attempt writes
its own ``batch_id=N/attempt=...`` folder; a batch that already has a
committed attempt is not written again, and readers take one committed
attempt per batch, so a replay neither duplicates rows nor deletes files.

Topics, sockets and consoles cannot be asked what they hold.  They are fed from
the stored attempt, never from a new computation, and a log beside the table
says which batches each of them was sent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from glyphdraw.sources.tables import committed, subfolders


def _committed_attempt(spark: SparkSession, batch_folder: str) -> str | None:
    for name in subfolders(spark, batch_folder, "attempt="):
        if committed(spark, f"{batch_folder}/{name}"):
            return f"{batch_folder}/{name}"
    return None


def write_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Store the rows of micro-batch ``batch_id`` in the folder table ``table`` once and return the stored rows."""
    spark = df.sparkSession
    folder = f"{table}/batch_id={int(batch_id)}"
    if _committed_attempt(spark, folder) is None:
        df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")
    return spark.read.schema(df.schema).parquet(_committed_attempt(spark, folder))


def send_once(stored: DataFrame, log: str, batch_id: int, send: Callable[[DataFrame], None]) -> None:
    """Pass the stored rows of a micro-batch to ``send`` unless ``log`` says that they were sent.

    A replayed batch sends nothing.  Only when a run ends while it is sending
    are that batch's rows sent again, and then they are the same rows.
    """
    sent = f"{log}/batch_id={int(batch_id)}"
    if _committed_attempt(stored.sparkSession, sent) is None:
        send(stored)
        stored.limit(0).write.parquet(f"{sent}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batches stored in ``table``, one committed attempt each (empty with ``schema`` before the first)."""
    paths = [p for p in (_committed_attempt(spark, f"{table}/{b}") for b in subfolders(spark, table, "batch_id=")) if p]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def run(writer, checkpoint: str, trigger: dict | None = None, wait: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start a stream writer on ``checkpoint``.

    By default the query drains what is available and stops.  With a
    ``processingTime`` trigger and ``wait`` the query runs its timed
    micro-batches until everything available is processed, then stops; with
    ``wait=False`` the running query is returned (a service).

    Stateful operators keep the partition count a query starts with for its
    whole life, so a new query starts with ``state_partitions`` (default: the
    cluster's default parallelism, every executor core); a restarted query
    keeps the count recorded in its checkpoint.
    """
    trig = trigger if trigger is not None else {"availableNow": True}
    spark = SparkSession.active()
    parts = int(state_partitions or spark.sparkContext.defaultParallelism)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    if wait:
        if "processingTime" in trig:
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
