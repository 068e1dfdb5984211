"""Answer streamed requests with names from the current stored distributions.

Each micro-batch first checks whether the stored tables changed and rebuilds
the models only then, so answers follow the stored tables without rereading
them for every batch.  A table kept in versions is known by its newest version,
any other by its files.  Each response records the number of its model; the
numbers are stored with the tables they stand for, so that they keep their
meaning after a restart.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.operators import draws as D
from glyphdraw.session import new_work_dir
from glyphdraw.sources.tables import current_version, table_path
from glyphdraw.plans.models import name_models
from glyphdraw.streaming.requests import RESPONSE_SCHEMA, request_records, respond, valid_request_stream
from glyphdraw.streaming.sinks import read_batches, run, write_batch

MODEL_SCHEMA = "model_version int, state string"


def table_signature(spark: SparkSession, path: str) -> tuple:
    """Paths, sizes and modification times of the files under ``path``."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def stored_state(spark: SparkSession, data_dir: str) -> str:
    """What the models are built from: a digest of the versions or files of both tables."""
    paths = [table_path(data_dir, name) for name in ("address_book", "char_weights")]
    state = [current_version(spark, path) or table_signature(spark, path) for path in paths]
    return hashlib.sha256(repr(state).encode()).hexdigest()


class LiveModels:
    """Models of a data folder, rebuilt when the stored tables change; ``log`` keeps their numbers."""

    def __init__(self, spark: SparkSession, data_dir: str, log: str):
        self.spark, self.data_dir, self.log = spark, data_dir, log
        self.state, self.version, self.models = None, 0, None

    def current(self):
        state = stored_state(self.spark, self.data_dir)
        if state != self.state:
            # Micro-batches run one after another, so the previous model's
            # broadcast is no longer used by any task.
            for model in self.models or ():
                handle = getattr(model, "_arrow_handle", None)
                if handle is not None:
                    handle.unpersist()
            self.models = name_models(self.spark, self.data_dir)
            self.state, self.version = state, self._number(state)
        return self.models, self.version

    def _number(self, state: str) -> int:
        known = {r.state: r.model_version for r in read_batches(self.spark, self.log, MODEL_SCHEMA).collect()}
        if state not in known:
            known[state] = max(known.values(), default=0) + 1
            write_batch(self.spark.createDataFrame([(known[state], state)], MODEL_SCHEMA), self.log, known[state])
        return known[state]


def live_model_name_stream(spark: SparkSession, data_dir: str, seed: int = D.DEFAULT_SEED, output: str | None = None, kafka_source: dict | None = None) -> DataFrame:
    """Answer every distinct valid request with a name from the models current at its micro-batch."""
    target = output or new_work_dir(spark, "live_model_name_stream")
    live = LiveModels(spark, data_dir, f"{target}/models")
    table = f"{target}/responses"

    def handle(batch: DataFrame, batch_id: int) -> None:
        (lengths, chars), version = live.current()
        write_batch(respond(batch, lengths, chars, seed).withColumn("model_version", F.lit(version)), table, batch_id)

    valid = valid_request_stream(request_records(spark, data_dir, kafka_source))
    run(valid.writeStream.foreachBatch(handle), f"{target}/checkpoint")
    return read_batches(spark, table, RESPONSE_SCHEMA + ", model_version int")
