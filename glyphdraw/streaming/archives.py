"""Keep an address table current while ZIP archives arrive in a folder.

A file is named ``<time>Z_<archive>``, for example
``20240102T093000000000Z_postal_a.zip``: when the archive was downloaded, in
UTC with microseconds, and its own name.  Each micro-batch opens its archives
once and stores what they hold.  The table takes each archive's newest
readable download, so it depends on which files have arrived, not on their
order, their batches, restarts or repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphdraw.operators.intervals import materialize
from glyphdraw.session import configure, new_work_dir
from glyphdraw.sources import archives as Z
from glyphdraw.sources import csv_lines as L
from glyphdraw.streaming.sinks import read_batches, run, write_batch

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FILE_NAME = r"([0-9]{8}T[0-9]{12})Z_([^/]+)\z"
FILE_TIME = "yyyyMMdd'T'HHmmssSSSSSS"
LINE_KEYS = ("archive", "fetched_at", "member", "line_no")
FIELDS = "zipcode int, " + ", ".join(f"{c} string" for c in L.ADDRESS_FIELDS[1:])
LOADED = f"batch long, archive string, fetched_at timestamp, listed boolean, {FIELDS}"


def arriving_downloads(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The ZIP files of ``folder`` as a stream of ``archive, fetched_at, content``; other names are passed over."""
    reader = configure(spark).readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.[zZ][iI][pP]")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    name = lambda group: F.regexp_extract("path", FILE_NAME, group)
    files = reader.load(folder).where(F.col("path").rlike(FILE_NAME))
    return files.select(name(2).alias("archive"), F.try_to_timestamp(name(1), F.lit(FILE_TIME)).alias("fetched_at"), "content").where("fetched_at is not null")


def newest_loads(loads: DataFrame) -> DataFrame:
    """The newest readable download of each archive, and the first batch that delivered it: ``archive, fetched_at, batch``."""
    newest = F.max(F.struct("fetched_at", (-F.col("batch")).alias("earlier")))
    return loads.where("not listed").groupBy("archive").agg(newest.alias("newest")).select(
        "archive", F.col("newest.fetched_at").alias("fetched_at"), (-F.col("newest.earlier")).alias("batch"))


def load_archives(downloads: DataFrame, output: str, trigger: dict | None = None, wait: bool = True):
    """Store the address lines of arriving downloads under ``output``.

    ``loads`` holds the addresses, and for each readable download one row that
    is not ``listed``.  A download that is no newer than the loaded one is read
    but not stored.  Unreadable files go to ``quarantine_archives`` and lines
    that cannot be parsed to ``quarantine_lines``.
    """
    spark = downloads.sparkSession

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = materialize(Z.expand_csv_lines(batch.dropDuplicates(["archive", "fetched_at"])), "archive_lines")
        parsed = L.parse_address_lines(lines, LINE_KEYS)
        held = newest_loads(read_batches(spark, f"{output}/loads", LOADED)).where(F.col("batch") < batch_id)
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (f.split(" ") for f in FIELDS.split(", "))]
        readable = lines.where("member is null and error is null").select("archive", "fetched_at", F.lit(False).alias("listed"), *nothing)
        addresses = L.address_rows(parsed, LINE_KEYS).select("archive", "fetched_at", F.lit(True).alias("listed"), *L.ADDRESS_FIELDS)
        newer = addresses.union(readable).join(held.select("archive", F.col("fetched_at").alias("held")), "archive", "left").where("held is null or fetched_at > held")
        write_batch(lines.where("error is not null").select("archive", "fetched_at", "error"), f"{output}/quarantine_archives", batch_id)
        write_batch(L.quarantined_lines(parsed, LINE_KEYS), f"{output}/quarantine_lines", batch_id)
        write_batch(newer.select(F.lit(batch_id).cast("long").alias("batch"), "archive", "fetched_at", "listed", *L.ADDRESS_FIELDS), f"{output}/loads", batch_id)

    return run(downloads.writeStream.foreachBatch(load), f"{output}/checkpoint", trigger, wait)


def current_addresses(spark: SparkSession, output: str) -> DataFrame:
    """The address table as of the last batch: ``archive, fetched_at`` and the address fields."""
    loads = read_batches(spark, f"{output}/loads", LOADED)
    return loads.where("listed").join(newest_loads(loads), ["archive", "fetched_at", "batch"]).select("archive", "fetched_at", *L.ADDRESS_FIELDS)


def archive_folder_stream(spark: SparkSession, folder: str, output: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load the ZIP files that have arrived in ``folder`` since the last call and return the address table."""
    target = output or new_work_dir(spark, "archive_folder_stream")
    load_archives(arriving_downloads(spark, folder, max_files), target)
    return current_addresses(spark, target)
