"""Streams that replay batches, restart or meet replaced tables, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from glyphdraw.plans.statistics import char_frequency
from glyphdraw.sources.tables import replace_table
from glyphdraw.streaming import counts, lines, live, requests
from glyphdraw.streaming.sinks import read_batches, send_once, write_batch
from tests.conftest import ADDRESS_SCHEMA, WEIGHTS_SCHEMA, write_table


def addresses(spark, towns):
    return spark.createDataFrame([(1, "北", "市", t, None, None, None, dt.date(2024, 1, 1)) for t in towns], ADDRESS_SCHEMA)


def models(spark, data_dir):
    replace_table(addresses(spark, ["大町", "南"]), f"{data_dir}/address_book.parquet")
    write_table(spark, data_dir, "char_weights", [("大", 2, 2), ("町", 1, 3)], WEIGHTS_SCHEMA)
    return requests.name_models(spark, data_dir)


def test_replayed_batch_with_other_rows_sends_nothing(spark, data_dir):
    sent = []
    for rows in ([1, 2], [3], [4, 5]):
        stored = write_batch(spark.createDataFrame([(r,) for r in rows], "n long"), f"{data_dir}/t", 7)
        send_once(stored, f"{data_dir}/t-sent", 7, lambda df: sent.append(sorted(r.n for r in df.collect())))
    assert sent == [[1, 2]] and read_batches(spark, f"{data_dir}/t", "n long").count() == 2


def test_interrupted_sending_repeats_the_same_rows(spark, data_dir):
    attempts = []

    def send(df):
        attempts.append(sorted(r.n for r in df.collect()))
        if len(attempts) == 1:
            raise ConnectionError("made up for the test")

    for rows in ([1, 2], [3]):
        stored = write_batch(spark.createDataFrame([(r,) for r in rows], "n long"), f"{data_dir}/t", 0)
        try:
            send_once(stored, f"{data_dir}/t-sent", 0, send)
        except ConnectionError:
            pass
    assert attempts == [[1, 2], [1, 2]]


def test_topic_and_table_keep_the_first_answers(spark, data_dir, monkeypatch):
    lengths, chars = models(spark, data_dir)
    topic, handlers = [], []
    monkeypatch.setattr(requests, "write_kafka_batch", lambda rows, servers, name: topic.extend(map(tuple, rows.collect())))

    class Writer:
        def foreachBatch(self, handler):
            handlers.append(handler)

    class Stream:
        writeStream = Writer()

    monkeypatch.setattr(requests, "run", lambda *args: None)
    requests.answer_stream(Stream(), lengths, chars, f"{data_dir}/answers", "", display=f"{data_dir}/shown", kafka={"servers": "", "topic": "names"})
    records = lambda first: spark.range(first, first + 10).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(dt.datetime(2024, 1, 2)).alias("requested_at"))
    for first in (0, 100):  # the replay of the batch holds other records
        handlers[0](records(first), 0)
    stored = [sorted(map(repr, read_batches(spark, f"{data_dir}/{t}", requests.RESPONSE_SCHEMA).select("key", "value").collect())) for t in ("answers", "shown")]
    assert len(topic) == 10 and stored[0] == stored[1] and len(stored[0]) == 10
    assert sorted(v for _, v in topic) == sorted(r.value for r in read_batches(spark, f"{data_dir}/answers", requests.RESPONSE_SCHEMA).collect())


def test_lines_are_sent_once_over_restarts(spark, data_dir):
    models(spark, data_dir)
    write_table(spark, data_dir, "line_requests", [(i, None, "hello") for i in range(5)], "line_id long, arrived_at timestamp, value string")
    sent = []
    for _ in range(2):
        got = lines.line_name_stream(spark, data_dir, output=f"{data_dir}/out", sender=lambda df: sent.extend(r.line_id for r in df.collect()), trigger={"availableNow": True})
    assert sorted(sent) == list(range(5)) and got.count() == 5


def test_counts_follow_a_replaced_table(spark, data_dir):
    for towns in (["大町", "大町", None], ["南", "", "A町"], ["南"]):
        replace_table(addresses(spark, towns), f"{data_dir}/address_book.parquet")
        for _ in range(2):
            got = counts.streaming_char_frequency(spark, data_dir, f"{data_dir}/out")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, char_frequency(spark, data_dir).collect()))


def test_model_numbers_outlive_restarts(spark, data_dir):
    models(spark, data_dir)
    first = live.LiveModels(spark, data_dir, f"{data_dir}/log").current()[1]
    assert live.LiveModels(spark, data_dir, f"{data_dir}/log").current()[1] == first
    replace_table(addresses(spark, ["北"]), f"{data_dir}/address_book.parquet")
    restarted = live.LiveModels(spark, data_dir, f"{data_dir}/log")
    assert restarted.current()[1] == first + 1 == restarted.current()[1]
