"""Address tables from plain files and in a database, on rows made up for the tests."""

import datetime as dt

from glyphdraw.plans import archives
from glyphdraw.sources.csv_files import csv_file_lines
from glyphdraw.sources.tables import read_current
from tests.conftest import write_table
from tests.test_archives import ARCHIVE_SCHEMA, GOOD, cp932, make_zip

DAY = dt.date(2024, 5, 6)


def test_files_load_like_archives(spark, data_dir, tmp_path, monkeypatch):
    folder = tmp_path / "files"
    folder.mkdir()
    undecodable = b"\x82\xff\xff\r\n"
    files = {
        "a 0+1%.csv": cp932(GOOD), "北.CSV": cp932(GOOD[:5], "\n", trailing=False), "empty.csv": b"",
        "large.csv": b"".join(cp932([GOOD[i % 3]]) + (undecodable if i % 700 == 3 else b"\r\n" if i % 9 == 0 else b"") for i in range(6000))}
    for name, data in files.items():
        (folder / name).write_bytes(data)
    (folder / "readme.txt").write_bytes(cp932(GOOD))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert csv_file_lines(spark, str(folder)).where("member = 'large.csv'").select("block").distinct().count() > 4
        got = archives.address_folder_load(spark, str(folder), DAY, f"{data_dir}/plain").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    write_table(spark, data_dir, "postal_archives", [("all.zip", dt.datetime(2024, 1, 1), make_zip(files.items()))], ARCHIVE_SCHEMA)
    zipped = archives.address_load(spark, data_dir, DAY, f"{data_dir}/zipped").collect()
    assert len(got) > 6000 and sorted(map(repr, got)) == sorted(map(repr, zipped))
    columns = ["member", "line_no", "field_count", "raw_line"]
    plain, archived = [sorted(map(repr, read_current(spark, f"{data_dir}/{t}/quarantine_lines").selectExpr(*[f"cast({c} as string)" for c in columns]).collect())) for t in ("plain", "zipped")]
    assert plain == archived and len(plain) > 8
