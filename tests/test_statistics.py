"""Statistics jobs: golden values on built rows, and the reference SQL on the shared tables."""

import datetime

import pytest

from glyphdraw.plans import statistics as S
from glyphdraw.plans import statistics_sql as Q
from tests.conftest import ADDRESS_SCHEMA, WEIGHTS_SCHEMA, write_table
from tests.helpers import duckdb_query, multiset

D = datetime.date(2024, 1, 1)
# Invented addresses; the four town names give 町 4, 大 2, 山 2, 本 1, 田 1.
FOUR = [
    (600000, "北県", "青川市", "大山町", "KITA KEN", "AOKAWA SHI", "OYAMACHO", D),
    (600001, "北県", "青川市", "大町", "KITA KEN", "AOKAWA SHI", "OMACHI", D),
    (1000002, "東県", "赤川市", "山田町", "HIGASHI KEN", "AKAGAWA SHI", "YAMADACHO", D),
    (1000003, "東県", "赤川市", "本町", "HIGASHI KEN", "AKAGAWA SHI", "HONMACHI", D),
]
# Odd rows: null and empty names, a blank name, NA as text.
ODD = [
    (None, None, None, None, None, None, None, D),
    (1, "東県", "x", "", "", "", "", D),
    (2, "東県", "x", " ", "NA", "NA", "NA", datetime.date(2024, 1, 2)),
]


@pytest.fixture
def four(spark, data_dir):
    write_table(spark, data_dir, "address_book", FOUR, ADDRESS_SCHEMA)
    return data_dir


@pytest.fixture
def odd(spark, data_dir):
    write_table(spark, data_dir, "address_book", FOUR + ODD, ADDRESS_SCHEMA)
    return data_dir


def test_distribution_of_four_addresses(spark, four):
    got = {r.machi_jp_char: (r.frequency, r.cumsum_frequency, r.lo, r.hi) for r in S.char_model(spark, four).collect()}
    assert got == {"町": (4, 4, 0, 4), "大": (2, 8, 4, 6), "山": (2, 8, 6, 8), "本": (1, 10, 8, 9), "田": (1, 10, 9, 10)}


def test_published_distribution_is_written_and_consistent(spark, four, tmp_path):
    out = str(tmp_path / "dist")
    first = S.char_distribution(spark, four, output=out)
    assert sorted((r.machi_jp_char, r.frequency, r.cumsum_frequency) for r in first.collect())[0] == ("大", 2, 8)
    again = S.char_distribution(spark, four, output=out)
    assert again.count() == 5


def test_length_model_of_four_addresses(spark, four):
    got = sorted(tuple(r) for r in S.length_model(spark, four).collect())
    assert got == [(2, 2, 0, 2), (3, 2, 2, 4)]


def test_odd_rows_add_no_characters(spark, odd):
    total = S.total_chars(spark, odd).first()
    assert (total.total, total.names) == (11, 5)
    summary = S.alphabet_summary(spark, odd).first().asDict()
    assert summary == {
        "rows_total": 7,
        "null_names": 1,
        "empty_names": 1,
        "counted_names": 5,
        "characters": 11,
        "distinct_characters": 6,
        "astral_characters": 0,
    }
    freq = {r.machi_jp_char: r.frequency for r in S.char_frequency(spark, odd).collect()}
    assert freq[" "] == 1 and "" not in freq
    cols = {(r.column_name, r.ch): r.frequency for r in S.column_char_frequency(spark, odd).collect()}
    assert cols[("machi_en", "N")] == 2 and cols[("machi_en", "A")] == 8


def test_ranking_and_top_k_break_ties_by_code_point(spark, four):
    ranked = [(r.machi_jp_char, r.position) for r in S.chars_ranked(spark, four).orderBy("position").collect()]
    assert ranked == [("町", 1), ("大", 2), ("山", 3), ("本", 4), ("田", 5)]
    top = S.top_characters(spark, four, k=3).collect()
    assert sorted(r.machi_jp_char for r in top) == ["大", "山", "町"]


def test_coverage_prefix(spark, four):
    got = [(r.machi_jp_char, r.position, r.covered) for r in S.chars_for_coverage(spark, four, coverage=0.5).orderBy("position").collect()]
    assert got == [("町", 1, 0.4), ("大", 2, 0.6)]


def test_width_and_consistency_checks(spark, data_dir):
    rows = [("町", 4, 4), ("大", 2, 8), ("山", 2, 7), ("", 1, 9), ("ab", 1, 9)]
    write_table(spark, data_dir, "char_weights", rows, WEIGHTS_SCHEMA)
    bad = sorted((r.machi_jp_char, r.char_count) for r in S.char_width_check(spark, data_dir).collect())
    assert bad == [("", 0), ("ab", 2)]
    check = S.distribution_check(spark, data_dir).first()
    # Running totals with ties: 4, 8, 8, 10, 10; 山 and both frequency-1 rows disagree.
    assert (check.entries, check.total_frequency, check.max_cumsum, check.consistent, check.bad_rows) == (5, 10, 9, False, 3)
    above = sorted(r.machi_jp_char for r in S.chars_above_fraction(spark, data_dir, fraction=0.8).collect())
    assert above == ["", "ab", "大"]
    bounds = {r.machi_jp_char: (r.lo, r.hi, r.total) for r in S.sampling_bounds(spark, data_dir).collect()}
    assert bounds == {"町": (0, 4, 9), "大": (4, 6, 9), "山": (6, 8, 9), "ab": (8, 9, 9)}


ORACLE = [
    ("address_chars", S.address_chars, Q.TOWN_NAME_CHARACTERS),
    ("name_char_arrays", S.name_char_arrays, Q.TOWN_NAME_CHARACTER_ARRAYS),
    ("name_lengths", S.name_lengths, Q.TOWN_NAME_LENGTHS),
    ("char_frequency", S.char_frequency, Q.CHARACTER_FREQUENCY),
    ("total_chars", S.total_chars, Q.TOTAL_CHARACTERS),
    ("char_share", S.char_share, Q.CHARACTER_SHARE),
    ("chars_ranked", S.chars_ranked, Q.CHARACTERS_RANKED),
    ("top_characters", S.top_characters, Q.TOP_100_CHARACTERS),
    ("char_model", S.char_model, Q.CHARACTER_MODEL),
    ("length_model", S.length_model, Q.LENGTH_MODEL),
    ("char_frequency_by_prefecture", S.char_frequency_by_prefecture, Q.CHARACTER_FREQUENCY_BY_PREFECTURE),
    ("column_char_frequency", S.column_char_frequency, Q.COLUMN_CHARACTER_FREQUENCY),
    ("daily_char_frequency", S.daily_char_frequency, Q.DAILY_CHARACTER_FREQUENCY),
    ("chars_for_coverage", S.chars_for_coverage, Q.CHARACTERS_FOR_90_PERCENT_COVERAGE),
    ("alphabet_summary", S.alphabet_summary, Q.ALPHABET_SUMMARY),
    ("encode_lines", S.encode_lines, Q.TOWN_NAME_LINES),
    ("char_width_check", S.char_width_check, Q.MULTI_CHARACTER_ENTRIES),
    ("distribution_check", S.distribution_check, Q.DISTRIBUTION_CHECK),
    ("chars_above_fraction", S.chars_above_fraction, Q.CHARACTERS_ABOVE_HALF),
    ("sampling_bounds", S.sampling_bounds, Q.SAMPLING_BOUNDS),
    ("char_distribution", S.char_distribution, Q.CHARACTER_DISTRIBUTION),
]


@pytest.mark.parametrize("name,job,sql", ORACLE, ids=[o[0] for o in ORACLE])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    df = job(spark, sf001)
    want, cols = duckdb_query(sf001, sql)
    assert df.columns == cols
    assert multiset(df.collect()) == multiset(want)


@pytest.mark.parametrize("name,job,sql", ORACLE[:8], ids=[o[0] for o in ORACLE[:8]])
def test_odd_rows_match_reference_sql(spark, odd, name, job, sql):
    want, _ = duckdb_query(odd, sql)
    assert multiset(job(spark, odd).collect()) == multiset(want)


def test_prefecture_model_tiles_each_region(spark, data_dir):
    rows = [(1, p, "c", t, "P", "C", "T", None) for p, t in [("北", "ああい"), ("北", "い"), (None, "う"), ("南", ""), ("南", None)]]
    write_table(spark, data_dir, "address_book", rows, ADDRESS_SCHEMA)
    got = {tuple(r) for r in S.prefecture_name_model(spark, data_dir).collect()}
    assert got == {
        ("北", "char", "あ", 2, 0, 2), ("北", "char", "い", 2, 2, 4), ("北", "length", "1", 1, 0, 1), ("北", "length", "3", 1, 1, 2),
        (None, "char", "う", 1, 0, 1), (None, "length", "1", 1, 0, 1)}
