"""Archive jobs on ZIPs built here, checked against a plain-Python reading of the same bytes."""

import csv
import datetime
import io
import zipfile

import pytest

from glyphdraw.plans import archives as P
from glyphdraw.sources.tables import read_current
from tests.conftest import write_table

T = [datetime.datetime(2024, 1, d, 12, 0, 0) for d in range(1, 6)]
ARCHIVE_SCHEMA = "archive string, fetched_at timestamp, content binary"
MEMBER_SCHEMA = "member string, content binary, stored_at timestamp"

# Invented address lines covering the parsing rules: CP932-only characters,
# a bad postal code, an empty unquoted field, NA as text, an embedded comma
# and a doubled quote, six and eight fields, a blank line and a repeat.
GOOD = [
    '"0600000","北県","青川市","①髙～－町","KITA KEN","AOKAWA SHI","OYAMACHO"',
    '"bad","北県","青川市","大町",,"AOKAWA SHI","NA"',
    '"1000002","東県","赤川市","山,田""町","HIGASHI KEN","AKAGAWA SHI","YAMADACHO"',
    '"1000002","東県","赤川市","山,田""町","HIGASHI KEN","AKAGAWA SHI","YAMADACHO"',
    "",
    '"123-4567","東県","赤川市","","HIGASHI KEN","AKAGAWA SHI",""',
    '"1000003","東県","赤川市","本町","HIGASHI KEN","AKAGAWA SHI"',
    '"1000004","東県","赤川市","本町","HIGASHI KEN","AKAGAWA SHI","X","Y"',
    '" 12","東県","赤川市"," 本町 ","HIGASHI KEN","AKAGAWA SHI","Z"',
]


def cp932(lines, newline="\r\n", trailing=True):
    text = newline.join(lines) + (newline if trailing else "")
    return text.encode("cp932")


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def bad_crc_zip():
    """A download corrupted on purpose for the test."""
    data = bytearray(make_zip([("x.csv", b"abc\n")]))
    # Flip one byte of the CRC-32 in the central directory entry (offset 16).
    at = data.index(b"PK\x01\x02")
    data[at + 16] ^= 0xFF
    return bytes(data)


A1_OLD = make_zip([("a_0.csv", cp932(GOOD)), ("readme.txt", b"hello")])
A1_NEW = make_zip([("a_0.csv", cp932(GOOD[:3], "\n")), ("a_1.CSV", cp932(GOOD[3:5])), ("readme.txt", b"hello")])
# Made up for the test: a download with an undecodable line, and one cut off halfway.
A2 = make_zip([("b_0.csv", cp932(GOOD[:2]) + b"\x82\xff\xff\r\n" + cp932(GOOD[2:3], trailing=False) + b"\r")])
TRUNCATED = A1_OLD[: len(A1_OLD) // 2]
ARCHIVES = [
    ("a.zip", T[0], A1_OLD),
    ("a.zip", T[0], A1_OLD),
    ("a.zip", T[1], A1_NEW),
    ("b.zip", T[0], A2),
    ("c.zip", T[0], make_zip([("c_0.csv", cp932(GOOD[:1]))])),
    ("c.zip", T[2], TRUNCATED),
    ("d.zip", T[3], bad_crc_zip()),
]
STORED = [("a_0.csv", cp932(GOOD[:3], "\n"), T[0]), ("a_1.CSV", b"old", T[0]), ("old.csv", b"keep", T[0])]


@pytest.fixture
def tables(spark, data_dir):
    write_table(spark, data_dir, "postal_archives", ARCHIVES, ARCHIVE_SCHEMA)
    write_table(spark, data_dir, "stored_members", STORED, MEMBER_SCHEMA)
    return data_dir


def readable_downloads(rows):
    out = {}
    for archive, ts, blob in rows:
        try:
            with zipfile.ZipFile(io.BytesIO(blob)) as z:
                out[(archive, ts)] = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        except Exception:
            out[(archive, ts)] = None
    return out


def brute_lines(downloads):
    """(key, line_no, fields or None, raw) for non-empty lines of .csv members."""
    out = []
    for (archive, ts), members in downloads.items():
        for name, data in members or []:
            if not name.lower().endswith(".csv"):
                continue
            parts = data.split(b"\n")
            ended = [True] * (len(parts) - 1) + [False]
            if parts and parts[-1] == b"":
                parts.pop()
                ended.pop()
            for n, (raw, has_lf) in enumerate(zip(parts, ended), 1):
                raw = raw[:-1] if has_lf and raw.endswith(b"\r") else raw
                try:
                    text = raw.decode("cp932")
                except UnicodeDecodeError:
                    out.append(((archive, ts, name), n, None, None))
                    continue
                if text:
                    out.append(((archive, ts, name), n, next(csv.reader([text])), text))
    return out


def rsorted(rows):
    return sorted(rows, key=repr)


def as_address(fields):
    vals = [f if f != "" else None for f in fields]
    code = vals[0]
    vals[0] = int(code) if code is not None and code.isascii() and code.isdigit() and len(code) <= 9 else None
    return tuple(vals)


def test_zip_members_and_quarantine(spark, tables):
    got = sorted((r.archive, r.fetched_at, r.member, bytes(r.content)) for r in P.zip_members(spark, tables).collect())
    want = sorted((a, t, m, c) for (a, t), ms in readable_downloads(ARCHIVES).items() if ms for m, c in ms)
    assert got == want
    bad = sorted((r.archive, r.fetched_at) for r in P.unreadable_downloads(spark, tables).collect())
    assert bad == [("c.zip", T[2]), ("d.zip", T[3])]


def test_csv_scan_and_quarantine_match_python_csv(spark, tables):
    lines = brute_lines({k: v for k, v in readable_downloads(ARCHIVES).items() if v})
    want = rsorted((*k, n, *as_address(f)) for k, n, f, _ in lines if f is not None and len(f) == 7)
    got = rsorted(tuple(r) for r in P.csv_cp932_scan(spark, tables).collect())
    assert got == want
    assert ("a.zip", T[0], "a_0.csv", 1, 600000, "北県", "青川市", "①髙～－町", "KITA KEN", "AOKAWA SHI", "OYAMACHO") in got
    qwant = rsorted((*k, n, None if f is None else len(f), raw) for k, n, f, raw in lines if f is None or len(f) != 7)
    qgot = rsorted(tuple(r) for r in P.csv_line_quarantine(spark, tables).collect())
    assert qgot == qwant
    assert ("b.zip", T[0], "b_0.csv", 3, None, None) in qgot


def test_address_load_uses_latest_readable_downloads(spark, tables, tmp_path):
    out = str(tmp_path / "load")
    got = P.address_load(spark, tables, as_of="2024-02-01", output=out)
    latest = {("a.zip", T[1]): readable_downloads(ARCHIVES)[("a.zip", T[1])], ("b.zip", T[0]): readable_downloads(ARCHIVES)[("b.zip", T[0])]}
    want = rsorted(as_address(f) + (datetime.date(2024, 2, 1),) for _, _, f, _ in brute_lines(latest) if f is not None and len(f) == 7)
    assert rsorted(tuple(r) for r in got.collect()) == want
    quarantined = {r.archive for r in read_current(spark, f"{out}/quarantine_archives").collect()}
    assert quarantined == {"c.zip", "d.zip"}
    again = P.address_load(spark, tables, as_of="2024-02-01", output=out)
    assert again.count() == len(want)


def test_frequency_snapshot(spark, tables, tmp_path):
    got = {r.machi_jp_char: (r.frequency, r.date) for r in P.frequency_snapshot(spark, tables, as_of="2024-02-01", output=str(tmp_path / "s")).collect()}
    latest = {k: v for k, v in readable_downloads(ARCHIVES).items() if k in {("a.zip", T[1]), ("b.zip", T[0])}}
    chars = {}
    for _, _, f, _ in brute_lines(latest):
        if f is not None and len(f) == 7 and f[3]:
            for ch in f[3]:
                chars[ch] = chars.get(ch, 0) + 1
    assert got == {c: (n, datetime.date(2024, 2, 1)) for c, n in chars.items()}


def test_member_changes(spark, tables):
    got = sorted((r.archive, r.fetched_at, r.member, r.status, r.size) for r in P.member_changes(spark, tables).collect())
    size = dict((m, len(c)) for (a, t), ms in readable_downloads(ARCHIVES).items() if ms for m, c in ms)
    assert ("a.zip", T[0], "a_0.csv", "added", len(cp932(GOOD))) in got
    assert ("a.zip", T[1], "a_0.csv", "changed", size["a_0.csv"]) in got
    assert ("a.zip", T[1], "a_1.CSV", "added", size["a_1.CSV"]) in got
    assert ("a.zip", T[1], "readme.txt", "same", 5) in got
    assert len(got) == 7


def test_refresh_plan_and_folder(spark, tables, tmp_path):
    plan = sorted((r.member, r.archive, r.action) for r in P.zip_refresh_plan(spark, tables).collect())
    assert plan == [("a_1.CSV", "a.zip", "replace"), ("b_0.csv", "b.zip", "new"), ("readme.txt", "a.zip", "new")]
    folder = {r.member: (bytes(r.content), r.written) for r in P.archive_refresh(spark, tables, output=str(tmp_path / "r")).collect()}
    dl = readable_downloads(ARCHIVES)
    assert folder["old.csv"] == (b"keep", False)
    # a_0.csv: old bytes differ from the stored file, then the new download restores them.
    assert folder["a_0.csv"] == (dict(dl[("a.zip", T[1])])["a_0.csv"], True)
    assert folder["a_1.CSV"][1] is True and folder["c_0.csv"][1] is True
    assert set(folder) == {"a_0.csv", "a_1.CSV", "readme.txt", "b_0.csv", "c_0.csv", "old.csv"}
    unreadable = {r.archive for r in read_current(spark, str(tmp_path / "r" / "unreadable")).collect()}
    assert unreadable == {"c.zip", "d.zip"}


def test_refresh_rules_of_four_members(spark, data_dir, tmp_path):
    """Same bytes are not written, changed and new ones are, stored-only files stay."""
    incoming = make_zip([("same.csv", b"A"), ("changed.csv", b"C"), ("new.csv", b"D")])
    write_table(spark, data_dir, "postal_archives", [("z.zip", T[0], incoming)], ARCHIVE_SCHEMA)
    write_table(spark, data_dir, "stored_members", [("same.csv", b"A", T[0]), ("changed.csv", b"B", T[0]), ("old.csv", b"E", T[0])], MEMBER_SCHEMA)
    plan = sorted((r.member, r.action) for r in P.zip_refresh_plan(spark, data_dir).collect())
    assert plan == [("changed.csv", "replace"), ("new.csv", "new")]
    folder = {r.member: (bytes(r.content), r.written) for r in P.archive_refresh(spark, data_dir, output=str(tmp_path / "f")).collect()}
    assert folder == {"same.csv": (b"A", False), "changed.csv": (b"C", True), "new.csv": (b"D", True), "old.csv": (b"E", False)}


def _shared_rows(folder):
    import pyarrow.parquet as pq

    t = pq.read_table(f"{folder}/postal_archives.parquet").to_pylist()
    return [(r["archive"], r["fetched_at"].replace(tzinfo=None), r["content"]) for r in t]


def test_shared_archives_match_python_reading(spark, sf001):
    rows = _shared_rows(sf001)
    downloads = readable_downloads(rows)
    got = rsorted((r.archive, r.fetched_at, r.member, r.line_no, r.zipcode, r.machi_jp) for r in P.csv_cp932_scan(spark, sf001).collect())
    want = rsorted((*k, n, as_address(f)[0], as_address(f)[3]) for k, n, f, _ in brute_lines({k: v for k, v in downloads.items() if v}) if f is not None and len(f) == 7)
    assert got == want
    members = rsorted((r.archive, r.fetched_at, r.member) for r in P.zip_members(spark, sf001).collect())
    assert members == rsorted((a, t, m) for (a, t), ms in downloads.items() if ms for m, _ in ms)
    assert {(r.archive, r.fetched_at) for r in P.unreadable_downloads(spark, sf001).collect()} == {k for k, v in downloads.items() if v is None}


def test_shared_archive_history_matches_sequential_application(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    downloads = readable_downloads(_shared_rows(sf001))
    want_changes, previous = set(), {}
    for (a, t), ms in sorted(downloads.items()):
        if ms is None:
            continue
        before = dict(previous[a]) if a in previous else None
        for m, c in ms:
            status = "added" if before is None or m not in before else ("changed" if before[m] != c else "same")
            want_changes.add((a, t, m, status, len(c)))
        previous[a] = ms
    got = {(r.archive, r.fetched_at, r.member, r.status, r.size) for r in P.member_changes(spark, sf001).collect()}
    assert got == want_changes

    folder = {r["member"]: [r["content"], False] for r in pq.read_table(f"{sf001}/stored_members.parquet").to_pylist()}
    for (a, t), ms in sorted(downloads.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        for m, c in ms or []:
            folder[m] = [c, True] if m not in folder or folder[m][0] != c else [c, folder[m][1]]
    got = {r.member: (bytes(r.content), r.written) for r in P.archive_refresh(spark, sf001, output=str(tmp_path / "f")).collect()}
    assert got == {m: (c, w) for m, (c, w) in folder.items()}


def test_loaded_addresses_feed_the_statistics_jobs(spark, tables, tmp_path):
    from glyphdraw.plans.statistics import char_frequency

    out = str(tmp_path / "load")
    P.address_load(spark, tables, as_of="2024-02-01", output=out)
    loaded = P.address_load(spark, tables, as_of="2024-03-01", output=out)
    freq = {r.machi_jp_char: r.frequency for r in char_frequency(spark, out).collect()}
    want = {}
    for r in loaded.collect():
        for ch in r.machi_jp or "":
            want[ch] = want.get(ch, 0) + 1
    assert freq == want and loaded.first().last_update == datetime.date(2024, 3, 1)


def test_no_csv_line_stops_a_load(spark, data_dir):
    # Made-up lines: very long fields, very many fields, stray quotes, a carriage return inside quotes.
    long = "x" * 50_000
    lines = [f'1,"{long}",b,c,d,e,f', f'1,"{long}",b,c,d,e', "," * 30_000, '1,a,"b,c,d,e,f', '1,a"b,c"d,d,e,f,g', '"123\r",a,b,c,d,e,f']
    archive = make_zip([("a.csv", "\r\n".join(lines).encode("cp932"))])
    write_table(spark, data_dir, "postal_archives", [("a.zip", T[0], archive)], ARCHIVE_SCHEMA)
    counts = {r.line_no: r.field_count for r in P.csv_line_quarantine(spark, data_dir).collect()}
    assert counts == {2: 6, 3: 30_001, 4: 3}
    loaded = P.address_load(spark, data_dir, as_of="2024-01-02").collect()
    assert sorted((r.zipcode or 0, len(r.prefecture_jp), r.citymachi_jp) for r in loaded) == [(0, 1, "b"), (1, 3, 'c"d'), (1, 50_000, "b")]


def test_an_empty_archive_is_a_download_too(spark, data_dir):
    full, empty = make_zip([("a.csv", b"1")]), make_zip([])
    write_table(spark, data_dir, "postal_archives", [("a.zip", T[0], full), ("a.zip", T[1], empty), ("a.zip", T[2], full)], ARCHIVE_SCHEMA)
    assert [r.status for r in P.member_changes(spark, data_dir).orderBy("fetched_at").collect()] == ["added", "added"]
