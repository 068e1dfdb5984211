"""Change tracking between downloads and against an extraction folder.

Only hashes and sizes travel through the comparison joins and windows; the
member bytes are attached at the end, so no shuffle moves content twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphdraw.operators.intervals import materialize
from glyphdraw.operators.joins import checked_join


def readable(members: DataFrame) -> DataFrame:
    """Member rows of readable downloads (``error`` is null)."""
    return members.where(F.col("error").isNull()).drop("error")


def unreadable(members: DataFrame) -> DataFrame:
    """``(archive, fetched_at, error)`` of downloads that could not be opened or verified."""
    return members.where(F.col("error").isNotNull()).select("archive", "fetched_at", "error")


def member_changes(described: DataFrame) -> DataFrame:
    """Status of every member of every readable download against the archive's previous readable download.

    ``added`` when the previous download lacks it (or there is none),
    ``changed`` when its bytes differ, ``same`` otherwise.  Downloads are
    numbered within their archive on the download table (one row per
    download); each member row then finds its predecessor by an equi-join on
    ``(archive, member, number - 1)``, so no archive or member with a large
    history is ever gathered into one task.  The digests (no bytes) are
    written once, since both join sides and the size check read them.  A
    readable archive without members counts as a download too.
    """
    described = materialize(described.where("error is null").drop("error"), "member_digests")
    digests = described.where("member is not null")
    downloads = described.where("member is null").select("archive", "fetched_at")
    numbered = downloads.withColumn("n", F.row_number().over(Window.partitionBy("archive").orderBy("fetched_at")))
    # The download table is small and its size is known from the written
    # digests, so adaptive execution broadcasts it when it fits.
    current = digests.join(numbered, ["archive", "fetched_at"])
    previous = current.select("archive", "member", (F.col("n") + 1).alias("n"), F.col("sha").alias("prev_sha"))
    both = current.join(previous, ["archive", "member", "n"], "left")
    status = F.when(F.col("prev_sha").isNull(), "added").when(F.col("prev_sha") != F.col("sha"), "changed").otherwise("same")
    return both.select("archive", "fetched_at", "member", status.alias("status"), "size")


def refresh_plan(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming members to write: ``new`` when the folder lacks the name, ``replace`` when its bytes differ."""
    stored_digest = stored.select("member", F.sha2("content", 256).alias("stored_sha"))
    inc = incoming.withColumn("sha", F.sha2("content", 256))
    joined = checked_join(inc, stored_digest, "member", "left")
    action = F.when(F.col("stored_sha").isNull(), "new").when(F.col("stored_sha") != F.col("sha"), "replace")
    return joined.withColumn("action", action).where(F.col("action").isNotNull()).select("member", "archive", "content", "action")


def refresh_folder(members: DataFrame, stored: DataFrame) -> DataFrame:
    """Final folder after applying every readable download in ``fetched_at`` order.

    Applying versions ``b1..bk`` of a member in order to a folder holding
    ``b0`` writes at step ``i`` when ``bi`` differs from the state before it,
    so nothing is written exactly when the folder held the member and every
    applied version equals the stored bytes.  That makes ``written`` a plain
    aggregate over digests (combined map-side, so a member present in a
    third of all downloads costs one row per task); the newest applied bytes
    are then fetched by a join on unique keys.  Nothing is deleted: a stored
    file in no download keeps its bytes with ``written = false``.
    """
    digests = members.select("member", "archive", "fetched_at", F.sha2("content", 256).alias("sha"))
    stored_sha = stored.select("member", F.sha2("content", 256).alias("stored_sha"))
    steps = checked_join(digests, stored_sha, "member", "left")
    differs = F.col("stored_sha").isNull() | (F.col("sha") != F.col("stored_sha"))
    summary = steps.groupBy("member").agg(
        F.max(differs).alias("written"),
        F.max(F.struct("fetched_at", "archive")).alias("newest"),
    )
    newest = summary.select("member", "written", F.col("newest.archive").alias("archive"), F.col("newest.fetched_at").alias("fetched_at"))
    latest = checked_join(members.select("member", "archive", "fetched_at", "content"), newest, ["member", "archive", "fetched_at"])
    untouched = stored.join(summary.select("member"), "member", "left_anti").select("member", "content", F.lit(False).alias("written"))
    return latest.select("member", "content", "written").unionByName(untouched)


def validity_periods(listed: DataFrame, downloads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """From when until when each row was listed: ``archive, *fields, valid_from, valid_to``.

    ``listed`` has ``archive, fetched_at, *fields`` and may repeat rows;
    ``downloads`` has one row per readable download, with or without rows.
    Successive downloads of an archive that list a row form one period.  It
    ends with the archive's next download, or is open (null) at the last one.

    Downloads are numbered per archive on their own narrow table.  In an
    unbroken run the number grows as fast as the row's own count of downloads,
    so their difference names the run; a window holds one row's downloads only.
    """
    numbered = downloads.select("archive", "fetched_at", F.row_number().over(Window.partitionBy("archive").orderBy("fetched_at")).alias("n"))
    seen = listed.select("archive", "fetched_at", *fields).distinct().join(numbered, ["archive", "fetched_at"])
    row = ["archive", *fields]
    runs = seen.withColumn("run", F.col("n") - F.row_number().over(Window.partitionBy(*row).orderBy("n"))).groupBy(*row, "run").agg(
        F.min("fetched_at").alias("valid_from"), (F.max("n") + 1).alias("n"))
    return runs.join(numbered.withColumnRenamed("fetched_at", "valid_to"), ["archive", "n"], "left").select(*row, "valid_from", "valid_to")


def count_changes(counts: DataFrame, downloads: DataFrame, value: str) -> DataFrame:
    """When and how the total of each value changed: ``value, changed_at, frequency, change``.

    ``counts`` has ``archive, fetched_at, value, frequency`` for each readable
    download, and ``downloads`` has one row per readable download.  A download
    adds its own counts and takes away those of the archive's download before
    it, so each count occurs twice: when it comes in and, negated, when the
    next download replaces it.  Moments at which the two sides cancel are left out.
    """
    follows = F.lead("fetched_at").over(Window.partitionBy("archive").orderBy("fetched_at"))
    replaced = downloads.select("archive", "fetched_at", follows.alias("replaced_at"))
    signed = counts.join(replaced, ["archive", "fetched_at"]).select(value, F.inline(F.array(
        F.struct(F.col("fetched_at").alias("changed_at"), F.col("frequency").alias("change")),
        F.struct(F.col("replaced_at").alias("changed_at"), (-F.col("frequency")).alias("change")))))
    changes = signed.where("changed_at is not null").groupBy(value, "changed_at").agg(F.sum("change").alias("change")).where("change <> 0")
    total = F.sum("change").over(Window.partitionBy(value).orderBy("changed_at").rowsBetween(Window.unboundedPreceding, 0))
    return changes.select(value, "changed_at", total.alias("frequency"), "change")


def row_differences(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows that two tables of equal columns do not hold equally often, with ``stored_rows`` and ``loaded_rows``.

    Null equals null.  Each side is counted before the shuffle, so a row that
    repeats very often costs one row per task.
    """
    one, none = F.lit(1), F.lit(0)
    both = stored.select("*", one.alias("_stored"), none.alias("_loaded")).unionByName(loaded.select("*", none.alias("_stored"), one.alias("_loaded")))
    return both.groupBy(*stored.columns).agg(F.sum("_stored").alias("stored_rows"), F.sum("_loaded").alias("loaded_rows")).where("stored_rows <> loaded_rows")
