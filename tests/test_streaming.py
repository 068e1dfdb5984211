"""Streaming jobs: restarts on one checkpoint, caps, exactly-once tables and agreement with batch."""

import datetime

import pytest
from pyspark.sql import functions as F

from glyphdraw.operators.requests import RECORD_ID, with_request_time
from glyphdraw.streaming import counts, lines, live
from glyphdraw.plans.models import name_models
from glyphdraw.streaming import requests as S
from tests.conftest import ADDRESS_SCHEMA, WEIGHTS_SCHEMA, write_table

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
T0 = datetime.datetime(2024, 3, 1, 8, 0, 0)
DAY = datetime.date(2024, 1, 1)


def records(offsets, valid=True, partition=0):
    """Request records made up for the test, one per offset."""
    out = []
    for o in offsets:
        ts = T0 + datetime.timedelta(minutes=o)
        value = ts.strftime("%d/%m/%Y %H:%M:%S").encode() if valid else b"not a time"
        out.append((b"k", value, "name.requests", partition, o, ts, 0))
    return out


def append(spark, folder, name, rows, schema):
    """Add a file of rows to the folder table ``name`` (what a landing job would do)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def models(spark, data_dir):
    # An invented stored distribution and town names for the name model.
    write_table(spark, data_dir, "char_weights", [("町", 5, 5), ("山", 3, 8), ("田", 2, 10), ("", 1, 11)], WEIGHTS_SCHEMA)
    names = ["大山町", "山田", "町", None, ""]
    write_table(spark, data_dir, "address_book", [(1, "p", "c", n, "a", "b", "c", DAY) for n in names], ADDRESS_SCHEMA)
    return data_dir


def test_cap_holds_across_restart(spark, data_dir, tmp_path):
    out = str(tmp_path / "cap")
    append(spark, data_dir, "name_requests", records(range(6)) + records(range(100, 104), valid=False), RECORD_SCHEMA)
    assert S.capped_requests(spark, data_dir, cap=10, output=out).count() == 6
    append(spark, data_dir, "name_requests", records(range(6, 18)) + records(range(3)), RECORD_SCHEMA)
    final = S.capped_requests(spark, data_dir, cap=10, output=out).collect()
    assert len(final) == 10 and len({(r.topic, r.partition, r.offset) for r in final}) == 10


def test_no_cap_passes_every_distinct_valid_record(spark, data_dir, tmp_path):
    append(spark, data_dir, "name_requests", records(range(7)) + records(range(3)), RECORD_SCHEMA)
    assert S.capped_requests(spark, data_dir, cap=None, output=str(tmp_path / "all")).count() == 7


def test_landing_is_exactly_once_across_restart(spark, data_dir, tmp_path):
    out = str(tmp_path / "land")
    first = records(range(5)) + records(range(5, 8), valid=False)
    append(spark, data_dir, "name_requests", first + first[:2], RECORD_SCHEMA)
    assert S.request_landing(spark, data_dir, output=out).count() == 8
    append(spark, data_dir, "name_requests", first[3:] + records(range(8, 12)), RECORD_SCHEMA)
    rows = S.request_landing(spark, data_dir, output=out).collect()
    assert len(rows) == 12 and len({r.offset for r in rows}) == 12


def test_keyed_responses_match_batch_and_survive_restart(spark, models, tmp_path):
    out = str(tmp_path / "keyed")
    append(spark, models, "name_requests", records(range(20)) + records(range(20, 24), valid=False), RECORD_SCHEMA)
    S.keyed_name_responses(spark, models, seed=9, output=out)
    append(spark, models, "name_requests", records(range(10, 30)) + records(range(5), partition=1), RECORD_SCHEMA)
    got = S.keyed_name_responses(spark, models, seed=9, output=out).collect()
    assert len(got) == 35 and len({(r.partition, r.offset) for r in got}) == 35
    batch = spark.read.parquet(f"{models}/name_requests.parquet")
    valid = with_request_time(batch).where(F.col("requested_at").isNotNull()).select(*RECORD_ID, "requested_at").dropDuplicates(list(RECORD_ID))
    lengths, chars = name_models(spark, models)
    want = {tuple(r) for r in S.respond(valid, lengths, chars, 9).collect()}
    assert {tuple(r) for r in got} == want
    assert all(len(r.value) in (1, 2, 3) and set(r.value) <= {"町", "山", "田"} for r in got)


def test_fan_out_sinks_are_identical(spark, models, tmp_path):
    append(spark, models, "name_requests", records(range(15)) + records(range(5)), RECORD_SCHEMA)
    rows = S.stream_fan_out(spark, models, output=str(tmp_path / "fan")).collect()
    primary = {tuple(r)[1:] for r in rows if r.sink == "primary"}
    display = {tuple(r)[1:] for r in rows if r.sink == "display"}
    assert len(rows) == 30 and primary == display and len(primary) == 15


def test_keyed_name_stream_caps_lifetime(spark, models, tmp_path):
    out = str(tmp_path / "ks")
    append(spark, models, "name_requests", records(range(4)), RECORD_SCHEMA)
    assert S.keyed_name_stream(spark, models, output=out).count() == 4
    append(spark, models, "name_requests", records(range(4, 30)), RECORD_SCHEMA)
    rows = S.keyed_name_stream(spark, models, output=out).collect()
    assert len(rows) == 10 and all(r.value for r in rows)


def test_line_stream_matches_batch_and_restarts(spark, models, tmp_path):
    out = str(tmp_path / "lines")
    schema = "line_id bigint, arrived_at timestamp, value string"
    append(spark, models, "line_requests", [(i, T0, "hello" if i % 2 else "") for i in range(10)], schema)
    lines.line_name_stream(spark, models, output=out)
    append(spark, models, "line_requests", [(i, T0, "a") for i in range(10, 25)], schema)
    got = {r.line_id: bytes(r.response) for r in lines.line_name_stream(spark, models, output=out).collect()}
    assert sorted(got) == list(range(25))
    lengths, chars = name_models(spark, models)
    ids = spark.range(25).withColumnRenamed("id", "line_id")
    want = {r.line_id: bytes(r.response) for r in lines.line_responses(ids, lengths, chars).collect()}
    assert got == want
    assert all(v.endswith(b"\n") and v.count(b"\n") == 1 for v in got.values())


def test_line_sender_uses_one_connection_per_partition(spark, models):
    from glyphdraw.sources.streams import LineSender

    lengths, chars = name_models(spark, models)
    responses = lines.line_responses(spark.range(7).withColumnRenamed("id", "line_id"), lengths, chars).coalesce(2)
    sent = []

    class Collect:
        # A stand-in connection made up for the test; collects what is sent.
        def __init__(self):
            self.data = b""

        def sendall(self, data):
            self.data += data

        def close(self):
            sent.append(self.data)

    rows = responses.collect()
    sender = LineSender(Collect)
    for part in [rows[:3], rows[3:]]:
        sender.send_partition(iter(part))
    assert b"".join(sent) == b"".join(bytes(r.response) for r in rows) and len(sent) == 2


def test_streaming_counts_equal_batch_after_restart(spark, data_dir, tmp_path):
    out = str(tmp_path / "counts")
    rows = [(1, "p", "c", n, "a", "b", "c", DAY) for n in ["大山町", "町", None, "", " 𠮷"]]
    append(spark, data_dir, "address_book", rows, ADDRESS_SCHEMA)
    counts.streaming_char_frequency(spark, data_dir, output=out)
    append(spark, data_dir, "address_book", rows[:2], ADDRESS_SCHEMA)
    got = {r.machi_jp_char: r.frequency for r in counts.streaming_char_frequency(spark, data_dir, output=out).collect()}
    assert got == {"大": 2, "山": 2, "町": 4, " ": 1, "𠮷": 1}


def test_live_models_reload_when_tables_change(spark, models, tmp_path):
    append(spark, models, "name_requests", records(range(6)), RECORD_SCHEMA)
    rows = live.live_model_name_stream(spark, models, output=str(tmp_path / "live")).collect()
    assert len(rows) == 6 and {r.model_version for r in rows} == {1}
    tracker = live.LiveModels(spark, models, str(tmp_path / "models"))
    assert tracker.current()[1] == 1 and tracker.current()[1] == 1
    write_table(spark, models, "char_weights", [("川", 1, 1)], WEIGHTS_SCHEMA)
    (lengths, chars), version = tracker.current()
    assert version == 2 and chars.total == 1


def test_lines_without_ids_get_distinct_ids(spark):
    batch = spark.createDataFrame([("a",), ("a",), ("",)], "value string")
    ids = [r.line_id for r in lines.with_line_ids(batch, 3).collect()]
    assert len(set(ids)) == 3


def test_streaming_window_counts_equal_batch_with_late_records(spark, data_dir, tmp_path):
    from glyphdraw.plans.requests import request_window_counts

    out = str(tmp_path / "win")
    append(spark, data_dir, "name_requests", records(range(0, 40, 3)) + records(range(2)), RECORD_SCHEMA)
    S.streaming_request_window_counts(spark, data_dir, output=out)
    # A second file holds a record hours older than everything before it.
    late = records([-300]) + records(range(40, 50))
    append(spark, data_dir, "name_requests", late, RECORD_SCHEMA)
    got = {tuple(r) for r in S.streaming_request_window_counts(spark, data_dir, output=out).collect()}
    want = {tuple(r) for r in request_window_counts(spark, data_dir).collect()}
    assert got == want and any(r[0] < T0 for r in got)


def test_kafka_source_is_wired_to_the_kafka_data_source(spark, data_dir):
    # No connector is installed here, so resolving the source must fail on the Kafka format itself.
    with pytest.raises(Exception, match="(?i)kafka"):
        S.request_records(spark, data_dir, {"servers": "localhost:1", "topic": "name.requests"})


def test_console_sink_shows_every_row(spark, data_dir, tmp_path):
    from glyphdraw.sources.streams import start_console, stream_table

    append(spark, data_dir, "name_requests", records(range(7)), RECORD_SCHEMA)
    query = start_console(stream_table(spark, data_dir, "name_requests").select("offset"), 10, str(tmp_path / "console"))
    try:
        query.processAllAvailable()
        assert sum(p["numInputRows"] for p in query.recentProgress) == 7
    finally:
        query.stop()


def test_a_replaced_table_is_streamed_in_its_newest_version(spark, tmp_path):
    from glyphdraw.sources.tables import replace_table
    from glyphdraw.streaming.counts import streaming_char_frequency

    for name in ("古い町", "町"):  # made-up town names
        replace_table(spark.createDataFrame([(name,)], "machi_jp string"), f"{tmp_path}/address_book.parquet")
    assert [tuple(r) for r in streaming_char_frequency(spark, str(tmp_path)).collect()] == [("町", 1)]
