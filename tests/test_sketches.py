"""One-pass estimates against exact answers."""

from collections import Counter

from glyphdraw.plans import sketches as K


def _names(spark, folder):
    return [r.machi_jp for r in spark.read.parquet(f"{folder}/address_book.parquet").select("machi_jp").collect()]


def test_distinct_estimates_within_two_percent(spark, sf001):
    names = _names(spark, sf001)
    chars = {c for n in names if n for c in n}
    est_chars = K.approx_distinct_chars(spark, sf001).first().distinct_characters
    est_names = K.approx_distinct_names(spark, sf001).first().distinct_names
    assert abs(est_chars - len(chars)) <= 0.02 * len(chars)
    exact_names = len({n for n in names if n is not None})
    assert abs(est_names - exact_names) <= 0.02 * exact_names


def test_length_quantiles_rank_error(spark, sf001):
    values = sorted(len(n) for n in _names(spark, sf001) if n)
    n = len(values)
    rows = {r.q: r.name_length for r in K.approx_length_quantiles(spark, sf001).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99, 0.999]
    for q, v in rows.items():
        assert v in values
        lo, hi = values.index(v) + 1, n - values[::-1].index(v)
        assert lo - 0.001 * n <= q * n + 0.001 * n and hi >= q * n - 0.001 * n - 1


def test_heavy_characters(spark, sf001):
    counts = Counter(c for n in _names(spark, sf001) if n for c in n)
    total = sum(counts.values())
    got = {r.machi_jp_char: r.frequency for r in K.approx_top_characters(spark, sf001).collect()}
    assert {c for c, f in counts.items() if f >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.009 * total and abs(f - counts[c]) <= 0.001 * total for c, f in got.items())
