"""Invented names per region, per address and from archives, on rows made up for the tests."""

import datetime as dt
import math
from collections import Counter

import pytest

from glyphdraw.plans import invented
from tests.conftest import ADDRESS_SCHEMA, WEIGHTS_SCHEMA, write_table
from tests.test_archives import ARCHIVE_SCHEMA, cp932, make_zip

DAY = dt.date(2024, 1, 1)


def address(prefecture, town, code=1):
    return (code, prefecture, "市", town, None, "SHI", None, DAY)


def near(observed: Counter, frequencies: dict, width):
    """Counts lie within ``width`` deviations of their shares, and nothing else occurs."""
    drawn, total = sum(observed.values()), sum(frequencies.values())
    assert set(observed) <= set(frequencies)
    for value, frequency in frequencies.items():
        expected = drawn * frequency / total
        if expected >= 100:
            assert abs(observed[value] - expected) <= width * math.sqrt(expected), value


def test_names_follow_their_own_prefecture(spark, data_dir):
    north = ["青", "青森", "黒𠮷", "青"]
    south = ["ab c", "b"]
    rows = [address("北", t) for t in north] + [address("南", t) for t in south] + [address("北 ", "x"), address("空", None), address("空", ""), address(None, "zz")]
    write_table(spark, data_dir, "address_book", rows, ADDRESS_SCHEMA)
    regions = ["北", "南", None, "空", "不明", "", "any"]
    requests = [(i, None, regions[i % 7]) for i in range(21_000)]
    write_table(spark, data_dir, "prefecture_requests", requests, "request_id long, requested_at timestamp, prefecture_jp string")
    got = invented.generate_names_by_prefecture(spark, data_dir).collect()
    assert sorted(r.request_id for r in got) == list(range(21_000))
    by_region = {}
    for r in got:
        assert r.prefecture_jp == regions[r.request_id % 7]
        by_region.setdefault(r.prefecture_jp, []).append(r.name)
    assert all(set(by_region[r]) == {None} for r in ("空", "不明", "", "any"))
    for region, towns in [("北", north), ("南", south), (None, north + south + ["x", "zz"])]:
        near(Counter(map(len, by_region[region])), Counter(map(len, towns)), 6)
        near(Counter("".join(by_region[region])), Counter("".join(towns)), 6)
    again = invented.generate_names_by_prefecture(spark, data_dir).repartition(3).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_equal_towns_get_equal_replacements(spark, data_dir):
    towns = ["本町"] * 3000 + [f"町{i}" for i in range(2500)] * 2 + ["a", "A", "Ａ", " a", "", None, None]
    rows = [address("北", t, i) for i, t in enumerate(towns)]
    write_table(spark, data_dir, "address_book", rows + rows[:1], ADDRESS_SCHEMA)
    weights = {"北": 5, "南": 3, "𠮷": 1, " ": 1}
    write_table(spark, data_dir, "char_weights", [(c, n, 0) for c, n in weights.items()] + [("", 4, 0)], WEIGHTS_SCHEMA)
    got = invented.invented_address_book(spark, data_dir)
    assert got.columns == [*invented.SHOWN, "invented_jp"]
    got = got.collect()
    assert sorted((r.zipcode, r.machi_jp) for r in got if r.machi_jp) == sorted((i, t) for i, t in [*enumerate(towns), (0, "本町")] if t)
    assert Counter(r.invented_jp for r in got if not r.machi_jp) == {None: 2, "": 1}
    replacement = {}
    for r in got:
        assert replacement.setdefault(r.machi_jp, r.invented_jp) == r.invented_jp
    names = [v for k, v in replacement.items() if k]
    assert len(names) == 2505
    near(Counter(map(len, names)), Counter(len(t) for t in towns + towns[:1] if t), 5)
    near(Counter("".join(names)), weights, 5)


def test_names_straight_from_archives(spark, data_dir):
    line = '"0600011","北県","青川市","{}","KITA KEN","AOKAWA SHI",""'
    newest = make_zip([("a.csv", cp932([line.format(t) for t in ("大町", "大町", "南", "")]))])
    rows = [("a.zip", dt.datetime(2024, 1, 1), make_zip([("a.csv", cp932([line.format("古い町")]))])), ("a.zip", dt.datetime(2024, 1, 2), newest)]
    write_table(spark, data_dir, "postal_archives", rows, ARCHIVE_SCHEMA)
    write_table(spark, data_dir, "line_requests", [(i, None, "x") for i in range(3000)], "line_id long, arrived_at timestamp, value string")
    names = {r.line_id: r.name for r in invented.names_from_archives(spark, data_dir, output=f"{data_dir}/out").collect()}
    assert len(names) == 3000
    near(Counter(map(len, names.values())), {2: 2, 1: 1}, 5)
    near(Counter("".join(names.values())), {"大": 2, "町": 2, "南": 1}, 5)
    write_table(spark, data_dir, "postal_archives", [("a.zip", dt.datetime(2024, 1, 3), b"cut off")], ARCHIVE_SCHEMA)
    with pytest.raises(ValueError, match="no town name"):
        invented.names_from_archives(spark, data_dir)
