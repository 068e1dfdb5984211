"""Addresses over successive downloads, on archives made up for the test."""

import datetime as dt
import random

from glyphdraw.plans import archives
from glyphdraw.streaming.archives import archive_folder_stream
from tests.conftest import ADDRESS_SCHEMA, write_table
from tests.test_archives import ARCHIVE_SCHEMA, cp932, make_zip

stored_columns = ["zipcode", "prefecture_jp", "citymachi_jp", "machi_jp", "prefecture_en", "citymachi_en", "machi_en"]
DAY = [dt.datetime(2024, 1, d, 9, 30, 0, d) for d in range(1, 8)]


def line(town, code="0600011"):
    return f'"{code}","北県","青川市","{town}","KITA KEN","AOKAWA SHI",""'


def download(*towns, extra=()):
    return make_zip([("a.csv", cp932([line(t) for t in towns])), ("b.CSV", cp932(list(extra))), ("read.txt", b"x")])


ROWS = [
    ("a.zip", DAY[0], download("大町", "本町", "本町")),
    ("a.zip", DAY[1], download("本町", extra=[line("大町"), "six,fields"])),
    ("a.zip", DAY[2], download("本町")),
    ("a.zip", DAY[3], b"cut off"),
    ("a.zip", DAY[4], download("本町", "大町")),
    ("b.zip", DAY[0], download("", "南")),
    ("b.zip", DAY[2], make_zip([])),
    ("c.zip", DAY[1], download("A", "Ａ", "a")),
    ("c.zip", DAY[5], b""),
]


def test_periods_of_each_address(spark, data_dir):
    write_table(spark, data_dir, "postal_archives", ROWS + ROWS[:2], ARCHIVE_SCHEMA)
    got = archives.address_history(spark, data_dir)
    assert got.columns == ["archive", "zipcode", "prefecture_jp", "citymachi_jp", "machi_jp", "prefecture_en", "citymachi_en", "machi_en", "valid_from", "valid_to"]
    assert {(r.archive, r.machi_jp, r.valid_from, r.valid_to) for r in got.collect()} == {
        ("a.zip", "大町", DAY[0], DAY[2]), ("a.zip", "大町", DAY[4], None), ("a.zip", "本町", DAY[0], None),
        ("b.zip", None, DAY[0], DAY[2]), ("b.zip", "南", DAY[0], DAY[2]),
        ("c.zip", "A", DAY[1], None), ("c.zip", "Ａ", DAY[1], None), ("c.zip", "a", DAY[1], None)}
    assert got.count() == 8


def test_changes_restore_the_distribution_of_any_moment(spark, data_dir):
    write_table(spark, data_dir, "postal_archives", ROWS + ROWS[:2], ARCHIVE_SCHEMA)
    got = archives.distribution_history(spark, data_dir)
    assert got.columns == ["machi_jp_char", "changed_at", "frequency", "change"]
    assert sorted(map(tuple, got.collect())) == sorted([
        ("大", DAY[0], 1, 1), ("大", DAY[2], 0, -1), ("大", DAY[4], 1, 1),
        ("本", DAY[0], 2, 2), ("本", DAY[1], 1, -1),
        ("町", DAY[0], 3, 3), ("町", DAY[1], 2, -1), ("町", DAY[2], 1, -1), ("町", DAY[4], 2, 1),
        ("南", DAY[0], 1, 1), ("南", DAY[2], 0, -1),
        ("A", DAY[1], 1, 1), ("Ａ", DAY[1], 1, 1), ("a", DAY[1], 1, 1)])


def test_preview_of_a_load(spark, data_dir):
    write_table(spark, data_dir, "postal_archives", [ROWS[1], ROWS[5]], ARCHIVE_SCHEMA)
    stored = [(600011, "北県", "青川市", t, "KITA KEN", "AOKAWA SHI", None, DAY[0].date()) for t in ("本町", "本町", "南", "", "南 ")]
    write_table(spark, data_dir, "address_book", stored, ADDRESS_SCHEMA)
    got = archives.address_load_preview(spark, data_dir)
    assert got.columns == [*stored_columns, "stored_rows", "loaded_rows"]
    assert {(r.machi_jp, r.stored_rows, r.loaded_rows) for r in got.collect()} == {("本町", 2, 1), ("", 1, 0), (None, 0, 1), ("南 ", 1, 0), ("大町", 0, 1)}
    loaded = archives.address_load(spark, data_dir, output=f"{data_dir}/next")
    loaded.write.mode("overwrite").parquet(f"{data_dir}/address_book.parquet")
    assert archives.address_load_preview(spark, data_dir).count() == 0


def test_folder_stream_does_not_depend_on_arrival(spark, tmp_path):
    expected = sorted([("a.zip", DAY[4], "本町"), ("a.zip", DAY[4], "大町"), *[("c.zip", DAY[1], t) for t in ("A", "Ａ", "a")]])
    for seed in range(3):
        arrivals = ROWS + ROWS[4:5]
        random.Random(seed).shuffle(arrivals)
        folder, output = tmp_path / f"in{seed}", f"{tmp_path}/out{seed}"
        folder.mkdir()
        (folder / "notes.zip").write_bytes(b"a name without a time")
        for start in range(0, len(arrivals), 4):
            for i, (archive, at, content) in enumerate(arrivals[start:start + 4]):
                sub = folder / f"{start + i}"  # a file delivered again lies beside the first
                sub.mkdir()
                (sub / f"{at:%Y%m%dT%H%M%S%f}Z_{archive}").write_bytes(content)
            got = archive_folder_stream(spark, f"{folder}/*", output, max_files=1 + seed)
        assert sorted((r.archive, r.fetched_at, r.machi_jp) for r in got.collect()) == expected
