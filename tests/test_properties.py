"""Properties over generated inputs: code-point counting and the interval lookup."""

import bisect
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glyphdraw.operators.characters import char_counts, text_summary, with_running_total
from glyphdraw.operators.intervals import build_model, lookup, sampling_intervals

# Texts mixing ASCII, kana, a combining mark, U+3000 and characters outside the BMP.
ALPHABET = st.sampled_from(list("aA 町大山田") + ["　", "゙", "\U00020BB7", "\U0001F600", "ｶ"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(texts=TEXTS)
def test_counts_equal_python_code_points(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.ch: r.frequency for r in char_counts(df, "t", "ch").collect()}
    want = Counter(c for t in texts if t for c in t)
    assert got == dict(want)
    summary = text_summary(df, "t").first()
    assert summary.characters == sum(want.values()) == sum(len(t) for t in texts if t)
    assert summary.distinct_characters == len(want) and summary.rows_total == len(texts)
    if want:
        dist = with_running_total(char_counts(df, "t", "ch")).collect()
        assert max(r.cumsum_frequency for r in dist) == sum(want.values())
        for r in dist:
            assert r.cumsum_frequency == sum(f for f in want.values() if f >= r.frequency)


@SETTINGS
@given(freqs=st.lists(st.integers(min_value=1, max_value=50), min_size=1, max_size=30), draws=st.lists(st.integers(min_value=0, max_value=10**6), max_size=40))
def test_lookup_matches_bisection(spark, freqs, draws):
    values = [f"v{i:02d}" for i in range(len(freqs))]
    model_df = spark.createDataFrame(list(zip(values, freqs)), "v string, frequency bigint")
    model = build_model(sampling_intervals(model_df, "v").select("v", "lo", "hi"))
    rows = sorted(model.table.collect(), key=lambda r: r.lo)
    assert rows[0].lo == 0 and all(a.hi == b.lo for a, b in zip(rows, rows[1:])) and rows[-1].hi == sum(freqs)
    total = model.total
    us = [d % total for d in draws]
    got = lookup(spark.createDataFrame([(i, u) for i, u in enumerate(us)], "i long, u long"), model, "u")
    his = [r.hi for r in rows]
    want = {(i, rows[bisect.bisect_right(his, u)].v) for i, u in enumerate(us)}
    assert {(r.i, r.v) for r in got.collect()} == want
    assert got.count() == len(us)
    repartitioned = lookup(spark.createDataFrame([(i, u) for i, u in enumerate(us)], "i long, u long").repartition(3), model, "u")
    assert {(r.i, r.v) for r in repartitioned.collect()} == want


def test_lookup_rejects_empty_models(spark):
    empty = spark.createDataFrame([], "v string, frequency bigint")
    try:
        build_model(sampling_intervals(empty, "v").select("v", "lo", "hi"))
    except ValueError as exc:
        assert "empty" in str(exc)
    else:
        raise AssertionError("an empty model must be refused")


def test_sequence_guard_for_zero_lengths(spark):
    # sequence(1, 0) counts down to [1, 0]; name assembly must never use it for length 0.
    assert spark.range(1).select(F.sequence(F.lit(1), F.lit(0)).alias("s")).first().s == [1, 0]


def _python_request_time(text):
    import datetime
    import re

    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


TWO = st.integers(min_value=0, max_value=39).map(lambda v: f"{v:02d}")
TIMES = st.builds(
    lambda d, m, y, h, mi, s, pre, post: f"{pre}{d}/{m}/{y} {h}:{mi}:{s}{post}",
    TWO,
    st.integers(min_value=0, max_value=13).map(lambda v: f"{v:02d}"),
    st.integers(min_value=1000, max_value=9999).map(str),
    st.integers(min_value=0, max_value=25).map(lambda v: f"{v:02d}"),
    TWO.filter(lambda v: int(v) < 61),
    TWO.filter(lambda v: int(v) < 61),
    st.sampled_from(["", "", "", " "]),
    st.sampled_from(["", "", "", " ", " x"]),
)


@SETTINGS
@given(values=st.lists(TIMES, min_size=1, max_size=60))
def test_request_time_rule_matches_strict_python_parsing(spark, values):
    from glyphdraw.functions.timeparse import parse_request_time

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(parse_request_time(F.col("v")).alias("t")).collect()]
    assert got == [_python_request_time(v) for v in values]


FIELD = st.text(st.sampled_from(list('a町 ,"1２')), max_size=5)
ROWS = st.lists(st.tuples(st.lists(FIELD, min_size=5, max_size=9), st.booleans()), min_size=1, max_size=30)


@SETTINGS
@given(rows=ROWS)
def test_csv_lines_parse_like_python_csv(spark, rows):
    import csv
    import datetime
    import io

    from glyphdraw.sources.csv_lines import ADDRESS_FIELDS, parse_address_lines

    lines = []
    for fields, quote_all in rows:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    t = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("z.zip", t, "m.csv", i + 1, line, True, None) for i, line in enumerate(lines)],
        "archive string, fetched_at timestamp, member string, line_no int, raw_line string, decodable boolean, error string",
    )
    got = {r.line_no: r for r in parse_address_lines(df).collect()}
    for i, line in enumerate(lines, 1):
        if line == "":
            assert i not in got
            continue
        want = next(csv.reader([line]))
        row = got[i]
        assert row.parsed == (len(want) == 7)
        if row.parsed:
            values = [v if v != "" else None for v in want]
            code = values[0]
            values[0] = int(code) if code and code.isascii() and code.isdigit() and len(code) <= 9 else None
            assert [row[c] for c in ADDRESS_FIELDS] == values
        else:
            assert row.field_count == len(want)
