"""New names from chains of characters, and romanised forms; all rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from glyphdraw.operators import chains
from glyphdraw.operators.ranking import ranked
from glyphdraw.operators.readings import cuts, learn_readings, romanised
from glyphdraw.plans import invented, romanisation
from glyphdraw.sources.tables import read_current
from tests.conftest import ADDRESS_SCHEMA, write_table

DAY = dt.date(2024, 1, 1)
LINES = "line_id long, arrived_at timestamp, value string"


def address(town, form=None):
    return (1, "北", "市", town, None, "SHI", form, DAY)


def by_frequency(towns, draws):
    """A plain series of names drawn by how often each character follows the one before."""
    follow, rng = defaultdict(list), random.Random(5)
    for town in towns:
        for a, b in zip(["start", *town], [*town, ""]):
            follow[a].append(b)
    for _ in range(draws):
        name, last = "", "start"
        while last := rng.choice(follow[last]):
            name += last
        yield name


def test_suggestions_are_new_and_follow_the_stored_names(spark, data_dir):
    letters, rng = "青森黒𠮷ab 町", random.Random(3)
    towns = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(400)] + ["青町"] * 50
    write_table(spark, data_dir, "address_book", [address(t) for t in [*towns, "", None]], ADDRESS_SCHEMA)
    write_table(spark, data_dir, "line_requests", [(i * 7 - 900, None, None) for i in range(3000)], LINES)
    got = invented.name_suggestions(spark, data_dir).collect()
    names = [r.name for r in got]
    assert sorted(r.line_id for r in got) == [i * 7 - 900 for i in range(3000)]
    assert len(set(names)) == 3000 and not set(names) & set(towns)
    pairs = {p for t in towns for p in zip(["start", *t], [*t, ""])}
    assert all(p in pairs for n in names for p in zip(["start", *n], [*n, ""]))
    # The first 3,000 new names of many plain series give the expected numbers.
    series, runs = by_frequency(towns, 400_000), 0
    expected, new = Counter(), set()
    for name in series:
        if name not in towns:
            new.add(name)
        if len(new) == 3000:
            expected.update(len(n) for n in new)
            expected.update(c for n in new for c in set(n))
            new, runs = set(), runs + 1
    assert runs > 10
    observed = Counter(len(n) for n in names) + Counter(c for n in names for c in set(n))
    for what, total in expected.items():
        if total / runs >= 100:
            assert abs(observed[what] - total / runs) <= 6 * math.sqrt(total / runs), what
    again = {r.line_id: r.name for r in invented.name_suggestions(spark, data_dir).repartition(3).collect()}
    assert again == {r.line_id: r.name for r in got}


def test_joins_draw_the_same_series(spark):
    towns = spark.createDataFrame([("青町",), ("青青",), ("町",), ("𠮷 町",)] * 3 + [(None,), ("",)], "t string")
    model = chains.followers(towns, "t")
    positions = spark.range(500).toDF("position")
    walked = sorted(chains.series(positions, model, 9).collect())
    assert len(walked) == 500 and len({r.name for r in walked}) > 5
    assert sorted(chains.series(positions, model, 9, most_pairs=0).collect()) == walked


def test_too_few_new_names(spark, data_dir):
    write_table(spark, data_dir, "line_requests", [(i, None, None) for i in range(3)], LINES)
    write_table(spark, data_dir, "address_book", [address("青町"), address("町")], ADDRESS_SCHEMA)
    with pytest.raises(ValueError, match="too few new names"):
        invented.name_suggestions(spark, data_dir)
    write_table(spark, data_dir, "address_book", [address(None), address("")], ADDRESS_SCHEMA)
    with pytest.raises(ValueError, match="no name to learn from"):
        invented.name_suggestions(spark, data_dir)
    write_table(spark, data_dir, "line_requests", [], LINES)
    assert invented.name_suggestions(spark, data_dir).collect() == []


def test_ranks_follow_the_order(spark):
    values = random.Random(1).sample(range(-10**12, 10**12), 5000)
    got = ranked(spark.createDataFrame([(v, str(v)) for v in values], "v long, s string").repartition(7), "v", "rank").collect()
    assert [(r.v, r.s, r.rank) for r in sorted(got)] == [(v, str(v), i) for i, v in enumerate(sorted(values))]


def test_cuts_share_each_place():
    shares = defaultdict(float)
    for place, piece, share in cuts("ab", "XY", None):
        shares[place, piece] += share
    assert shares == pytest.approx({(0, ""): 1 / 3, (0, "X"): 1 / 3, (0, "XY"): 1 / 3, (1, ""): 1 / 3, (1, "Y"): 1 / 3, (1, "XY"): 1 / 3})
    assert list(cuts("a", "X" * 9, None)) == []  # longer than any reading
    assert list(cuts("a", "X", {"a": {"Y": 1.0}})) == []


def test_cuts_weigh_every_way():
    weights = {"a": {"": 0.2, "X": 0.5, "XY": 0.3}, "b": {"X": 0.1, "Y": 0.6, "YX": 0.3}}
    for name, form in [("ab", "XY"), ("aab", "XXYX"), ("baba", "YXXYXX"), ("b" * 3, "Y" * 4), ("aaaaaab", "XY")]:
        ways = []
        for ends in itertools.combinations_with_replacement(range(len(form) + 1), len(name) - 1):
            pieces = [form[a:b] for a, b in itertools.pairwise((0, *ends, len(form)))]
            ways.append((math.prod(weights[c].get(p, 0) for c, p in zip(name, pieces)), pieces))
        whole, expected, got = sum(w for w, _ in ways), defaultdict(float), defaultdict(float)
        for weight, pieces in ways:
            for place, piece in enumerate(pieces if weight else []):
                expected[place, piece] += weight / whole
        for place, piece, share in cuts(name, form, weights):
            got[place, piece] += share
        assert got == pytest.approx(expected)


def test_long_names_are_learned_from_quickly(spark):
    rng = random.Random(3)
    rows = [("青森" + "".join(rng.choice("１２３４５６７、番地") for _ in range(500)), "AOMORI MACHI") for _ in range(600)]
    start = time.monotonic()
    readings = learn_readings(spark.createDataFrame([*rows, ("青", "AO"), ("森", "MORI")], "name string, form string"), "name", "form").collect()
    assert {r.character for r in readings} == set("青森１２３４５６７、番地")
    assert time.monotonic() - start < 80  # minutes, if each way to cut a name were followed by itself


READ = {"青": "AO", "森": "MORI", "黒": "KURO", "𠮷": "YOSHI", "丘": "OKA", "島": "SHIMA", "南": "MINAMI", "川": "KAWA", "町": " MACHI", "（": "", "１": "", "）": ""}


def form_of(town):
    """Characters read alike everywhere, but for one that changes after a certain other one."""
    return "".join("GAWA" if (a, b) == ("黒", "川") else READ[b] for a, b in zip(" " + town, town))


def romanised_rows(spark, data_dir):
    return {r.machi_jp: (r.held_out, r.machi_en) for r in romanisation.romanised_names(spark, data_dir, output=f"{data_dir}/out").collect()}


def test_forms_of_unseen_names(spark, data_dir):
    rng = random.Random(2)
    towns = {"".join(rng.choice("青森黒𠮷丘島南川") for _ in range(rng.randint(1, 4))) + rng.choice(["", "町", "（１）"]) for _ in range(1500)}
    rows = [address(t, form_of(t)) for t in sorted(towns)]
    odd = [address("青" * 300, "AO" * 300), address("ぬ", None), address("青ぬ", "NA"), address("", "X"), address(None, "X")]
    write_table(spark, data_dir, "address_book", rows + rows[:100] + odd, ADDRESS_SCHEMA)
    got = romanised_rows(spark, data_dir)
    assert set(got) == towns | {"青" * 300, "ぬ", "青ぬ"}
    assert all(held == (sum(map(ord, t)) % 5 == 0) for t, (held, _) in got.items())
    right = [got[t][1] == form_of(t).strip() for t in towns if got[t][0]]
    assert len(right) > 100 and sum(right) / len(right) > 0.95
    assert (got["ぬ"][1], got["青ぬ"][1]) == ("", "AO")
    # What was learned is stored and serves names outside the table.
    readings = read_current(spark, f"{data_dir}/out/town_readings")
    other = spark.createDataFrame([("島島島島島町",), ("島島島島島町",), (None,)], "t string")
    assert [tuple(r) for r in romanised(other, "t", readings, "form").collect()] == [("島島島島島町", "SHIMA" * 5 + " MACHI")]
    # Neither the forms of held-out names nor the order of rows matters.
    changed = [address(r[3], "WRONG" if r[3] and got[r[3]][0] else r[6]) if r[3] else r for r in rows + odd]
    spark.createDataFrame(changed, ADDRESS_SCHEMA).orderBy(F.rand(4)).repartition(5).write.mode("overwrite").parquet(f"{data_dir}/address_book.parquet")
    assert romanised_rows(spark, data_dir) == got


def test_no_forms_to_learn_from(spark, data_dir):
    write_table(spark, data_dir, "address_book", [address("青町"), address("町", "NA")], ADDRESS_SCHEMA)
    assert {t: form for t, (_, form) in romanised_rows(spark, data_dir).items()} == {"青町": "", "町": ""}
