"""Request decoding, validation and window counts."""

import datetime
import random

import pytest

from glyphdraw.operators.requests import window_counts_from_slots
from glyphdraw.plans import requests as P
from glyphdraw.plans import requests_sql as Q
from tests.conftest import write_table
from tests.helpers import duckdb_query, multiset

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
EPOCH = datetime.datetime(1970, 1, 1)
T0 = datetime.datetime(2023, 5, 14, 9, 30, 2)
# Invented request values: valid ones and every kind of malformed one.
VALUES = [
    (b"14/05/2023 09:30:00", "2023-05-14 09:30:00"),
    (b"29/02/2024 23:59:59", "2024-02-29 23:59:59"),
    (b"31/02/2023 01:02:03", None),
    (b"29/02/2023 01:02:03", None),
    (b"1/5/2023 01:02:03", None),
    (b"14/05/2023 24:00:00", None),
    (b"14/05/2023 09:30:00 x", None),
    (b"14/05/2023 09:30:00 ", None),
    (b" 14/05/2023 09:30:00", None),
    (b"2023-05-14 09:30:00", None),
    ("１４/05/2023 09:30:00".encode(), None),
    (b"14/05/2023", None),
    (b"hello", None),
    (b"", None),
    (None, None),
    (b"\xff\xfe14/05/2023 09:30:00", None),
]


@pytest.fixture
def records(spark, data_dir):
    rows = [(b"client-1" if i % 2 else None, v, "name.requests", 0, i, T0 + datetime.timedelta(seconds=i), 0) for i, (v, _) in enumerate(VALUES)]
    rows.append(rows[0])  # a redelivered copy
    write_table(spark, data_dir, "name_requests", rows, RECORD_SCHEMA)
    return data_dir


def test_validation_rules(spark, records):
    got = {r.offset: (r.valid, r.requested_at) for r in P.request_validation(spark, records).collect()}
    assert len(got) == len(VALUES)
    for i, (_, key) in enumerate(VALUES):
        assert got[i][0] == (key is not None), VALUES[i]
    valid = P.valid_requests(spark, records).collect()
    assert sorted((r.offset, r.response_key) for r in valid) == [(0, VALUES[0][1]), (0, VALUES[0][1]), (1, VALUES[1][1])]


def test_decoding_keeps_copies_and_nulls_bad_bytes(spark, records):
    rows = P.decode_requests(spark, records).collect()
    assert len(rows) == len(VALUES) + 1
    by = {r.offset: r for r in rows}
    assert by[15].value_text is None and by[14].value_text is None and by[13].value_text == ""
    assert by[1].key_text == "client-1" and by[0].key_text is None


def test_window_counts(spark, records):
    rows = P.request_window_counts(spark, records).collect()
    # Two valid records, 1 s apart at 09:30:02 and 09:30:03: six windows each, all shared.
    assert len(rows) == 6 and all(r.requests == 2 and r.clients == 1 for r in rows)
    starts = sorted(r.window_start for r in rows)
    assert starts[0] == datetime.datetime(2023, 5, 14, 9, 29, 10) and starts[-1] == datetime.datetime(2023, 5, 14, 9, 30, 0)


def test_window_counts_spread_slots_not_clients(spark):
    r = random.Random(3)
    slots = {(r.randrange(40), r.choice([None, b"a", b"b", b"c"])): r.randint(1, 9) for _ in range(50)}
    per_slot = spark.createDataFrame([(s, k, n) for (s, k), n in slots.items()], "slot long, key binary, n long")
    counts = window_counts_from_slots(per_slot)
    want = {}
    for start in range(-5, 40):
        held = [(k, n) for (s, k), n in slots.items() if start <= s < start + 6]
        if held:
            want[EPOCH + datetime.timedelta(seconds=10 * start)] = (sum(n for _, n in held), len({k for k, _ in held if k}))
    assert {w.window_start: (w.requests, w.clients) for w in counts.collect()} == want
    plan = counts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    spread = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    assert "key#" not in plan[spread + 1]


ORACLE = [
    ("decode_requests", P.decode_requests, Q.DECODED_REQUESTS),
    ("valid_requests", P.valid_requests, Q.VALID_REQUESTS),
    ("request_validation", P.request_validation, Q.VALIDATED_REQUESTS),
    ("request_window_counts", P.request_window_counts, Q.VALID_REQUEST_WINDOW_COUNTS),
]


@pytest.mark.parametrize("name,job,sql", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    df = job(spark, sf001)
    want, cols = duckdb_query(sf001, sql)
    assert df.columns == cols
    assert multiset(df.collect()) == multiset(want)


@pytest.mark.parametrize("name,job,sql", ORACLE[:3], ids=[o[0] for o in ORACLE[:3]])
def test_built_records_match_reference_sql(spark, records, name, job, sql):
    want, _ = duckdb_query(records, sql)
    assert multiset(job(spark, records).collect()) == multiset(want)
