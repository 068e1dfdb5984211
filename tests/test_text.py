from pyspark.sql import functions as F

from glyphdraw.functions.text import code_points, split_chars, utf8_line


def test_code_points_not_bytes_or_utf16(spark):
    # 𠮷 lies outside the BMP; か + U+3099 is a base letter and a combining mark.
    rows = [("𠮷田",), ("が",), ("a　 ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(code_points(F.col("s")).alias("n"), split_chars(F.col("s")).alias("c")).collect()
    assert [r.n for r in got] == [2, 2, 3, 0, None]
    assert got[0].c == ["𠮷", "田"]
    assert got[1].c == ["か", "゙"]
    assert got[2].c == ["a", "　", " "]
    assert got[3].c == []
    assert got[4].c is None


def test_utf8_line_appends_one_newline(spark):
    df = spark.createDataFrame([("町",), ("",)], "s string")
    got = [bytes(r.l) for r in df.select(utf8_line(F.col("s")).alias("l")).collect()]
    assert got == ["町\n".encode("utf-8"), b"\n"]
