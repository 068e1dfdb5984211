"""Jobs over downloaded address archives (``postal_archives``) and the extraction folder (``stored_members``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.operators import archives as A
from glyphdraw.operators.characters import char_counts
from glyphdraw.operators.intervals import materialize
from glyphdraw.session import configure, new_work_dir
from glyphdraw.sources import archives as Z
from glyphdraw.sources import csv_lines as L
from glyphdraw.sources.csv_files import csv_file_lines, with_line_numbers
from glyphdraw.sources.tables import read_table, replace_table

LINE_KEYS = ("archive", "fetched_at", "member", "line_no")


def _archives(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "postal_archives")


def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def zip_members(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every member of every readable download, name and bytes exactly as stored in the ZIP.

    Downloads that cannot be opened go to the table ``<output>/quarantine_archives``.
    """
    target = output or new_work_dir(spark, "zip_members")
    members = materialize(Z.expand_members(Z.distinct_downloads(_archives(spark, data_dir))), "archive_members")
    replace_table(A.unreadable(members), f"{target}/quarantine_archives")
    return A.readable(members).select("archive", "fetched_at", "member", "content")


def unreadable_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads that cannot be opened or fail a checksum: the quarantine listing."""
    return A.unreadable(Z.describe_members(Z.distinct_downloads(_archives(spark, data_dir))))


def zip_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each archive's latest readable download that the folder lacks or holds with other bytes."""
    incoming = A.readable(Z.expand_members(Z.latest_downloads(_archives(spark, data_dir))))
    stored = read_table(spark, data_dir, "stored_members")
    return A.refresh_plan(incoming, stored)


def member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every member of every readable download: added, changed or same against the previous readable download."""
    return A.member_changes(Z.describe_members(Z.distinct_downloads(_archives(spark, data_dir))))


def archive_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring the extraction folder up to date from all readable downloads; never delete.

    Stores the final folder as ``<output>/folder`` and the skipped
    unreadable downloads as ``<output>/unreadable`` (new versions of both
    tables, see ``replace_table``), from one expansion of the archives.
    """
    target = output or new_work_dir(spark, "archive_refresh")
    expanded = materialize(Z.expand_members(Z.distinct_downloads(_archives(spark, data_dir))), "archive_members")
    replace_table(A.unreadable(expanded), f"{target}/unreadable")
    folder = A.refresh_folder(A.readable(expanded), read_table(spark, data_dir, "stored_members"))
    return replace_table(folder, f"{target}/folder")


def _parsed_lines(downloads: DataFrame) -> DataFrame:
    return L.parse_address_lines(Z.expand_csv_lines(downloads), LINE_KEYS)


def csv_cp932_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address fields of every seven-field line of the CSV members of every readable download."""
    parsed = _parsed_lines(Z.distinct_downloads(_archives(spark, data_dir)))
    return L.address_rows(parsed, LINE_KEYS)


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines that are undecodable or do not have seven fields, with their field count."""
    parsed = _parsed_lines(Z.distinct_downloads(_archives(spark, data_dir)))
    return L.quarantined_lines(parsed, LINE_KEYS)


def _all_downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All readable downloads, and their address rows, from one expansion of the archives."""
    lines = materialize(Z.expand_csv_lines(Z.distinct_downloads(_archives(spark, data_dir))), "archive_lines")
    downloads = lines.where("member is null and error is null").select("archive", "fetched_at")
    return downloads, L.address_rows(L.parse_address_lines(lines, LINE_KEYS), LINE_KEYS)


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each address was listed, over all readable downloads of its archive.

    An address that disappears and returns has a row per period; a readable
    download without addresses ends the periods before it.
    """
    downloads, addresses = _all_downloads(spark, data_dir)
    return A.validity_periods(addresses, downloads, L.ADDRESS_FIELDS)


def distribution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a town-name character's frequency, at the download that brought it.

    At any moment each archive counts with its newest readable download, so
    the last frequency up to that moment gives the distribution of then.
    """
    downloads, addresses = _all_downloads(spark, data_dir)
    counts = char_counts(addresses, "machi_jp", "machi_jp_char", keys=["archive", "fetched_at"])
    return A.count_changes(counts, downloads, "machi_jp_char")


def _load_latest(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Parse the latest download of every archive once; write its quarantines; return the parsed lines."""
    lines = materialize(Z.expand_csv_lines(Z.latest_downloads(_archives(spark, data_dir))), "archive_lines")
    replace_table(lines.where(F.col("error").isNotNull()).select("archive", "fetched_at", "error"), f"{target}/quarantine_archives")
    parsed = L.parse_address_lines(lines, LINE_KEYS)
    replace_table(L.quarantined_lines(parsed, LINE_KEYS), f"{target}/quarantine_lines")
    return parsed


def address_load(spark: SparkSession, data_dir: str, as_of=None, output: str | None = None, table=None) -> DataFrame:
    """Load the latest download of every archive into the stored address table, stamped ``as_of``.

    The address table — ``table`` (a folder or a database table
    ``{"url", "table", "properties"}``), by default
    ``<output>/address_book.parquet``, so ``output`` can serve as the data
    folder of the statistics jobs — is replaced and read back; unreadable
    archives and lines without seven fields go to ``quarantine_archives`` and
    ``quarantine_lines`` under ``output``.
    """
    target = output or new_work_dir(spark, "address_load")
    parsed = _load_latest(spark, data_dir, target)
    rows = L.address_rows(parsed, LINE_KEYS).select(*L.ADDRESS_FIELDS, _as_of(as_of).alias("last_update"))
    return replace_table(rows, table or f"{target}/address_book.parquet")


def address_load_preview(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Address rows that the next ``address_load`` would add to or remove from the stored table, with both row counts.

    Only the quarantines of the load are written, under ``output``.
    """
    target = output or new_work_dir(spark, "address_load_preview")
    loaded = L.address_rows(_load_latest(spark, data_dir, target), LINE_KEYS).select(*L.ADDRESS_FIELDS)
    return A.row_differences(read_table(spark, data_dir, "address_book").select(*L.ADDRESS_FIELDS), loaded)


def address_folder_load(spark: SparkSession, folder: str, as_of=None, output: str | None = None, table=None) -> DataFrame:
    """Load the plain CSV files of ``folder`` into the stored address table, stamped ``as_of``.

    Files are CP932 text named ``*.csv`` in any case; a large one is read by
    several tasks.  The table is the one of ``address_load``.  Lines that are
    undecodable or lack seven fields go to ``<output>/quarantine_lines`` with
    file and line number.
    """
    target = output or new_work_dir(spark, "address_folder_load")
    lines = materialize(csv_file_lines(configure(spark), folder), "address_lines")
    parsed = L.parse_address_lines(lines, ("member", "block", "place"))
    unread = L.quarantined_lines(parsed, ("member", "block", "place"))
    replace_table(with_line_numbers(unread, lines).select("member", "line_no", "field_count", "raw_line"), f"{target}/quarantine_lines")
    rows = parsed.where("parsed").select(*L.ADDRESS_FIELDS, _as_of(as_of).alias("last_update"))
    return replace_table(rows, table or f"{target}/address_book.parquet")


def frequency_snapshot(spark: SparkSession, data_dir: str, as_of=None, output: str | None = None, table=None) -> DataFrame:
    """Character counts of town names in the latest downloads, stored with the run date.

    The snapshot — ``table`` (a folder or a database table), by default
    ``<output>/snapshot`` — is replaced and read back.
    """
    target = output or new_work_dir(spark, "frequency_snapshot")
    parsed = _load_latest(spark, data_dir, target)
    counts = char_counts(L.address_rows(parsed, LINE_KEYS), "machi_jp", "machi_jp_char")
    return replace_table(counts.select("machi_jp_char", "frequency", _as_of(as_of).alias("date")), table or f"{target}/snapshot")
