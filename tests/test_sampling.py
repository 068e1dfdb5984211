"""Sampling jobs: exact brute-force replicas of the draws, statistical bounds and reference SQL."""

import datetime
import math
from collections import Counter

import pytest

from glyphdraw.functions.hashing import PURPOSE_CHAR, PURPOSE_LENGTH
from glyphdraw.operators import draws
from glyphdraw.plans import sampling as P
from glyphdraw.plans import sampling_sql as Q
from tests.conftest import ADDRESS_SCHEMA, WEIGHTS_SCHEMA, write_table
from tests.helpers import BruteModel, draw, duckdb_query, multiset

D = datetime.date(2024, 1, 1)
# An invented distribution with ties, an empty entry (never drawn), a
# character outside the BMP, a combining mark, U+3000 and a space.
WEIGHTS = [("町", 40, 40), ("大", 20, 80), ("山", 20, 80), ("𠮷", 10, 100), ("゙", 5, 110), ("　", 5, 110), (" ", 3, 113), ("", 7, 120)]
NAMES = ["大山町", "大町", "山田町", "本町", "𠮷田", "が", None, "", "町"]
LINES = [(i, f"line {i % 3}") for i in range(0, 400, 3)]


@pytest.fixture
def tables(spark, data_dir):
    write_table(spark, data_dir, "char_weights", WEIGHTS, WEIGHTS_SCHEMA)
    write_table(spark, data_dir, "address_book", [(1, "p", "c", n, "a", "b", "c", D) for n in NAMES], ADDRESS_SCHEMA)
    write_table(spark, data_dir, "line_requests", [(i, datetime.datetime(2024, 1, 1), v) for i, v in LINES], "line_id bigint, arrived_at timestamp, value string")
    return data_dir


def char_brute():
    return BruteModel({c: f for c, f, _ in WEIGHTS if c})


def length_brute():
    return BruteModel(Counter(len(n) for n in NAMES if n))


def brute_name(seed, ids, length, model):
    return "".join(model.pick(draw(seed, PURPOSE_CHAR, ids, pos, model.total)) for pos in range(1, length + 1))


def test_weighted_char_equals_brute_force(spark, tables):
    m = char_brute()
    got = {r.line_id: r.machi_jp_char for r in P.weighted_char(spark, tables, seed=7).collect()}
    want = {i: m.pick(draw(7, PURPOSE_CHAR, [("long", i)], 1, m.total)) for i, _ in LINES}
    assert got == want


def test_weighted_draws_and_histogram(spark, tables):
    m = char_brute()
    got = {r.draw_id: r.machi_jp_char for r in P.weighted_draws(spark, tables, n=500, seed=3).collect()}
    want = {i: m.pick(draw(3, PURPOSE_CHAR, [("long", i)], 1, m.total)) for i in range(500)}
    assert got == want
    hist = P.draw_histogram(spark, tables, n=500, seed=3).orderBy("position").collect()
    assert sum(r.draws for r in hist) == 500
    counts = Counter(want.values())
    assert [(r.machi_jp_char, r.draws) for r in hist] == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))


def test_sample_lengths_equals_brute_force(spark, tables):
    m = length_brute()
    got = {r.line_id: r.name_length for r in P.sample_lengths(spark, tables, seed=5).collect()}
    assert got == {i: m.pick(draw(5, PURPOSE_LENGTH, [("long", i)], 0, m.total)) for i, _ in LINES}


def test_fixed_length_names_equal_brute_force(spark, tables):
    m = char_brute()
    got = {r.line_id: (r.name_length, r.name) for r in P.fixed_length_names(spark, tables, seed=11).collect()}
    want = {i: (i % 13, brute_name(11, [("long", i)], i % 13, m)) for i, _ in LINES}
    assert got == want
    assert got[0] == (0, "")


def test_generate_names_equal_brute_force(spark, tables):
    lengths, chars = length_brute(), char_brute()
    got = {r.line_id: r.name for r in P.generate_names(spark, tables, seed=13).collect()}
    want = {}
    for i, _ in LINES:
        n = lengths.pick(draw(13, PURPOSE_LENGTH, [("long", i)], 0, lengths.total))
        want[i] = brute_name(13, [("long", i)], n, chars)
    assert got == want


def test_draws_do_not_depend_on_partitioning(spark, tables):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = {tuple(r) for r in P.generate_names(spark, tables, seed=2).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert one == {tuple(r) for r in P.generate_names(spark, tables, seed=2).collect()}


def _within(counts, expected):
    for key, e in expected.items():
        if e >= 100:
            assert abs(counts.get(key, 0) - e) <= 5 * math.sqrt(e), (key, counts.get(key, 0), e)


def test_weighted_char_frequencies_within_bounds(spark, sf001):
    weights = {r.machi_jp_char: r.frequency for r in spark.read.parquet(f"{sf001}/char_weights.parquet").collect() if r.machi_jp_char}
    total = sum(weights.values())
    rows = P.weighted_char(spark, sf001).collect()
    n = len(rows)
    assert n == spark.read.parquet(f"{sf001}/line_requests.parquet").count()
    assert all(r.machi_jp_char in weights for r in rows)
    _within(Counter(r.machi_jp_char for r in rows), {c: n * f / total for c, f in weights.items()})


def test_generated_names_obey_laws(spark, sf001):
    weights = {r.machi_jp_char for r in spark.read.parquet(f"{sf001}/char_weights.parquet").collect() if r.machi_jp_char}
    names = [r.machi_jp for r in spark.read.parquet(f"{sf001}/address_book.parquet").select("machi_jp").collect() if r.machi_jp]
    lengths = Counter(len(n) for n in names)
    rows = P.generate_names(spark, sf001).collect()
    assert all(len(r.name) in lengths and set(r.name) <= weights for r in rows)
    _within(Counter(len(r.name) for r in rows), {k: len(rows) * v / len(names) for k, v in lengths.items()})


def test_sampler_check_accepts_the_sampler(spark, sf001):
    row = P.sampler_check(spark, sf001, n=200_000).first()
    assert row.draws == 200_000 and row.degrees == row.bins - 1 and row.bins > 100
    assert row.p_value >= 0.001


def test_random_rows_are_reproducible_and_uniform(spark, tables):
    one = P.random_address_rows(spark, tables, k=3, seed=1).collect()
    assert len(one) == 3 and one == P.random_address_rows(spark, tables, k=3, seed=1).collect()
    assert len(P.random_address_rows(spark, tables, k=50, seed=1).collect()) == len(NAMES)
    hits = Counter()
    for seed in range(120):
        hits.update(r.machi_jp for r in P.random_address_rows(spark, tables, k=1, seed=seed).collect())
    # Each of the 9 rows is picked with probability 1/9: about 13 times in 120.
    assert set(hits) == set(NAMES)
    assert all(3 <= c <= 30 for c in hits.values())


@pytest.mark.parametrize(
    "job,sql",
    [(P.char_at_threshold, Q.CHARACTER_AT_REQUEST_THRESHOLD), (P.draw_lookup, Q.CHARACTER_OF_LINE_DRAW)],
    ids=["char_at_threshold", "draw_lookup"],
)
def test_lookups_match_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    want, cols = duckdb_query(sf001, sql)
    assert df.columns == cols
    assert multiset(df.collect()) == multiset(want)


def test_arrow_and_join_forms_agree(spark, tables, sf001):
    for folder in (tables, sf001):
        arrow = {tuple(r) for r in P.generate_names(spark, folder, seed=21, method="arrow").collect()}
        join = {tuple(r) for r in P.generate_names(spark, folder, seed=21, method="join").collect()}
        assert arrow == join
    fixed_arrow = {tuple(r) for r in P.fixed_length_names(spark, tables, seed=8, method="arrow").collect()}
    assert fixed_arrow == {tuple(r) for r in P.fixed_length_names(spark, tables, seed=8, method="join").collect()}


def test_repeated_requests_are_named_alike_in_both_forms(spark, tables):
    model = draws.char_model(spark.read.parquet(f"{tables}/char_weights.parquet"))
    rows = [(1, "a", 3), (1, "a", 3), (1, "b", 2), (2, "a", 0), (2, "a", 0), (3, None, None), (3, None, None), (None, "c", 4), (4, "c", 1)]
    requests = spark.createDataFrame(rows, "id long, extra string, name_length int")
    arrow, join = (draws.names_of_length(requests, model, ["id"], method=m).collect() for m in ("arrow", "join"))
    assert multiset(arrow) == multiset(join) and multiset(r[:3] for r in join) == multiset(rows)
    assert all(r.name is None if r.name_length is None else len(r.name) == r.name_length for r in join)


def test_fixed_length_and_draw_counts_within_bounds(spark, sf001):
    weights = {r.machi_jp_char: r.frequency for r in spark.read.parquet(f"{sf001}/char_weights.parquet").collect() if r.machi_jp_char}
    total = sum(weights.values())
    rows = P.fixed_length_names(spark, sf001).collect()
    assert all(len(r.name) == r.name_length == r.line_id % 13 for r in rows)
    pooled = Counter(c for r in rows for c in r.name)
    n = sum(pooled.values())
    _within(pooled, {c: n * f / total for c, f in weights.items()})
    draws = Counter(r.machi_jp_char for r in P.weighted_draws(spark, sf001).collect())
    assert sum(draws.values()) == 1000
    _within(draws, {c: 1000 * f / total for c, f in weights.items()})


def test_published_distribution_feeds_the_generator(spark, data_dir):
    from glyphdraw.plans.statistics import char_distribution

    write_table(spark, data_dir, "address_book", [(1, "p", "c", n, "a", "b", "c", D) for n in NAMES], ADDRESS_SCHEMA)
    write_table(spark, data_dir, "line_requests", [(i, datetime.datetime(2024, 1, 1), v) for i, v in LINES], "line_id bigint, arrived_at timestamp, value string")
    char_distribution(spark, data_dir, output=f"{data_dir}/char_weights.parquet")
    chars = {c for n in NAMES if n for c in n}
    rows = P.generate_names(spark, data_dir, seed=3).collect()
    assert len(rows) == len(LINES) and all(set(r.name) <= chars and r.name for r in rows)


def test_random_rows_depend_on_content_only(spark):
    from pyspark.sql import functions as F

    from glyphdraw.operators.draws import random_rows

    rows = spark.createDataFrame([(i % 40, None if i % 7 else "a") for i in range(200)], "n int, s string")
    picks = [sorted(map(str, random_rows(df, 9, seed=5).collect())) for df in (rows.coalesce(1), rows.repartition(7, "s"), rows.orderBy(F.desc("n")))]
    assert len(picks[0]) == 9 and picks[0] == picks[1] == picks[2]


def test_chi_square_tail_probabilities():
    import pytest

    from glyphdraw.functions.chisq import chi_square_sf

    # Table values of the distribution, and a large case near its mean.
    for statistic, degrees, tail in ((3.841459, 1, 0.05), (5.991465, 2, 0.05), (18.307038, 10, 0.05), (24.724970, 11, 0.01)):
        assert chi_square_sf(statistic, degrees) == pytest.approx(tail, abs=1e-7)
    assert chi_square_sf(2600.0, 2600) == pytest.approx(0.4963, abs=2e-4) and chi_square_sf(0.0, 3) == 1.0
