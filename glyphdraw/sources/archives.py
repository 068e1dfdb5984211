"""ZIP archives stored as binary rows, and the CP932 CSV lines inside them.

Python runs only what the JVM has no function for: opening a ZIP and
decoding CP932 with per-line error detection.  Each download is one row, so
downloads spread over tasks like any other rows; a task checks one archive's
checksums, then reads and yields its members (or their lines, in chunks) one
at a time.  Parsing the
CSV fields of the decoded lines happens afterwards in Spark (``csv_lines``).

Timestamps cross into Python as epoch microseconds and come back unchanged.
"""

from __future__ import annotations

import hashlib
import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphdraw.functions.shipping import ship_by_value
from glyphdraw.operators.joins import checked_join

ship_by_value(__name__)

MEMBER_SCHEMA = "archive string, fetched_us long, member string, content binary, error string"
DIGEST_SCHEMA = "archive string, fetched_us long, member string, sha string, size long, error string"
LINE_SCHEMA = "archive string, fetched_us long, member string, line_no int, raw_line string, decodable boolean, error string"

# Characters are decoded with Windows code page 932 (Microsoft's Shift-JIS),
# which keeps ①, 髙, ～ and － as they were written.
CSV_ENCODING = "cp932"
LINE_CHUNK = 50_000
READ_BLOCK = 16 << 20


def _verified(blob: bytes):
    """Open a ZIP and check every member's CRC-32; raises if the download is unreadable.

    Members are then read one at a time, so a task holds one member's bytes,
    not the whole archive's.
    """
    z = zipfile.ZipFile(io.BytesIO(blob))
    bad = z.testzip()
    if bad is not None:
        z.close()
        raise zipfile.BadZipFile(f"bad CRC-32 for member {bad!r}")
    return z


def _members(z: zipfile.ZipFile):
    for info in z.infolist():
        if not info.is_dir():
            yield info.filename, z.read(info)


def _member_frame(rows: list) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["archive", "fetched_us", "member", "content", "error"])


def _expand_members(batches):
    for pdf in batches:
        for archive, fetched, blob in zip(pdf["archive"], pdf["fetched_us"], pdf["content"]):
            try:
                z = _verified(bytes(blob))
            except Exception as exc:  # an unreadable download is reported, not fatal
                yield _member_frame([(archive, fetched, None, None, f"{type(exc).__name__}: {exc}")])
                continue
            with z:
                rows, size = [], 0
                for name, data in _members(z):
                    rows.append((archive, fetched, name, data, None))
                    size += len(data)
                    # Small members travel together, large ones alone.
                    if size >= READ_BLOCK or len(rows) >= 1000:
                        yield _member_frame(rows)
                        rows, size = [], 0
                if rows:
                    yield _member_frame(rows)


def _split_lines(data: bytes) -> tuple[list, list]:
    """Lines of a member split at CRLF or LF; undecodable lines become None.

    A carriage return counts as part of a line end only right before a line
    feed.  In CP932 the bytes 0x0A and 0x0D never occur inside a two-byte
    character, so splitting bytes and splitting text agree.
    """
    if data.endswith(b"\n"):
        data = data[:-1]
        if data.endswith(b"\r"):
            data = data[:-1]
    try:
        lines = data.decode(CSV_ENCODING).replace("\r\n", "\n").split("\n")
        return lines, [True] * len(lines)
    except UnicodeDecodeError:
        lines, ok = [], []
        for raw in data.replace(b"\r\n", b"\n").split(b"\n"):
            try:
                lines.append(raw.decode(CSV_ENCODING))
                ok.append(True)
            except UnicodeDecodeError:
                lines.append(None)
                ok.append(False)
        return lines, ok


def _line_frame(archive, fetched, member, start, lines, ok, error=None) -> pd.DataFrame:
    n = len(lines)
    return pd.DataFrame(
        {
            "archive": [archive] * n,
            "fetched_us": [fetched] * n,
            "member": [member] * n,
            "line_no": list(range(start + 1, start + n + 1)),
            "raw_line": lines,
            "decodable": ok,
            "error": [error] * n,
        }
    )


def _member_lines(stream, block_size: int = READ_BLOCK):
    """``(lines, ok)`` for successive blocks of whole lines of a member stream.

    Blocks end at a line feed (CP932 never uses 0x0A inside a character), so
    each decodes on its own and a task never holds more than one block.
    """
    rest = b""
    while True:
        block = stream.read(block_size)
        if not block:
            break
        data = rest + block
        cut = data.rfind(b"\n")
        if cut < 0:
            rest = data
            continue
        rest = data[cut + 1 :]
        yield _split_lines(data[: cut + 1])
    if rest:
        yield _split_lines(rest)


def _expand_lines(batches):
    for pdf in batches:
        for archive, fetched, blob in zip(pdf["archive"], pdf["fetched_us"], pdf["content"]):
            try:
                z = _verified(bytes(blob))
            except Exception as exc:  # an unreadable download is reported, not fatal
                yield _line_frame(archive, fetched, None, 0, [None], [False], f"{type(exc).__name__}: {exc}")
                continue
            with z:
                yield _line_frame(archive, fetched, None, 0, [None], [True])
                for info in z.infolist():
                    if info.is_dir() or not info.filename.lower().endswith(".csv"):
                        continue
                    start = 0
                    with z.open(info) as stream:
                        for lines, ok in _member_lines(stream):
                            for at in range(0, len(lines), LINE_CHUNK):
                                yield _line_frame(archive, fetched, info.filename, start + at, lines[at : at + LINE_CHUNK], ok[at : at + LINE_CHUNK])
                            start += len(lines)


def _describe(batches):
    """Digest and size of every member; one row without a member for a readable download, with ``error`` for another."""
    for pdf in batches:
        rows = []
        for archive, fetched, blob in zip(pdf["archive"], pdf["fetched_us"], pdf["content"]):
            try:
                with _verified(bytes(blob)) as z:
                    rows += [(archive, fetched, name, hashlib.sha256(data).hexdigest(), len(data), None) for name, data in _members(z)]
                rows.append((archive, fetched, None, None, None, None))
            except Exception as exc:  # an unreadable download is reported, not fatal
                rows.append((archive, fetched, None, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(rows, columns=["archive", "fetched_us", "member", "sha", "size", "error"]).astype({"size": "Int64"})


def _to_python(downloads: DataFrame) -> DataFrame:
    return downloads.select("archive", F.unix_micros("fetched_at").alias("fetched_us"), "content")


def _from_python(df: DataFrame) -> DataFrame:
    cols = [F.timestamp_micros("fetched_us").alias("fetched_at") if c == "fetched_us" else F.col(c) for c in df.columns]
    return df.select(*cols)


def _with_row_identity(archives: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: where each row sits in the stored files."""
    return archives.select("archive", "fetched_at", "content", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _drop_extra_copies(rows: DataFrame) -> DataFrame:
    """Keep one row of each (archive, fetched_at), moving keys only.

    Repeated rows are byte-identical copies.  A key-only aggregate (combined
    map-side, so a key with a third of all rows costs one row per task)
    finds the keys that occur more than once and the first copy of each; the
    rows then meet that small set in a join that broadcasts it when checked
    small, so the download bytes never cross the network.
    """
    keys = rows.select("archive", "fetched_at", "_file", "_row")
    repeated = (
        keys.groupBy("archive", "fetched_at")
        .agg(F.min(F.struct("_file", "_row")).alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("archive", "fetched_at", "_first")
    )
    joined = checked_join(rows, repeated, ["archive", "fetched_at"], "left")
    first = F.col("_first").isNull() | ((F.col("_first._file") == F.col("_file")) & (F.col("_first._row") == F.col("_row")))
    return joined.where(first).drop("_file", "_row", "_first")


def distinct_downloads(archives: DataFrame) -> DataFrame:
    """One row per (archive, fetched_at): repeated rows are byte-identical copies."""
    return _drop_extra_copies(_with_row_identity(archives))


def latest_downloads(archives: DataFrame) -> DataFrame:
    """The newest download of every archive name (readable or not), one copy of it.

    The newest time per archive is found on the keys; the downloads are then
    filtered by a join with that key set (broadcast when checked small), so
    only the chosen downloads' bytes go on.
    """
    rows = _with_row_identity(archives)
    newest = rows.groupBy("archive").agg(F.max("fetched_at").alias("fetched_at"))
    return _drop_extra_copies(checked_join(rows, newest, ["archive", "fetched_at"], "left_semi"))


def expand_members(downloads: DataFrame) -> DataFrame:
    """``(archive, fetched_at, member, content, error)``; a row with ``error`` set marks an unreadable download."""
    return _from_python(_to_python(downloads).mapInPandas(_expand_members, MEMBER_SCHEMA))


def describe_members(downloads: DataFrame) -> DataFrame:
    """``(archive, fetched_at, member, sha, size, error)`` without the members' bytes.

    Every download also has one row without a member, so a readable archive
    that is empty still shows up; ``error`` is set there when it is unreadable.
    """
    return _from_python(_to_python(downloads).mapInPandas(_describe, DIGEST_SCHEMA))


def expand_csv_lines(downloads: DataFrame) -> DataFrame:
    """Decoded lines of the ``.csv`` members (any case) of each download.

    Columns ``archive, fetched_at, member, line_no, raw_line, decodable,
    error``.  Every download also has one row without a member, so one without
    lines still shows up; ``error`` is set there when it is unreadable.
    """
    return _from_python(_to_python(downloads).mapInPandas(_expand_lines, LINE_SCHEMA))
