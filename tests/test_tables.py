"""Replacing folder tables by versions, and idempotent micro-batch writes."""

import os

from glyphdraw.sources.tables import read_current, replace_table, subfolders
from glyphdraw.streaming.sinks import read_batches, write_batch


def test_replace_publishes_a_new_version_and_deletes_nothing(spark, tmp_path):
    target = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), target)
    back = replace_table(spark.createDataFrame([(3,)], "x int"), target)
    assert [r.x for r in back.collect()] == [3]
    assert [r.x for r in read_current(spark, target).collect()] == [3]
    assert len(subfolders(spark, target, "version=")) == 2


def test_a_replayed_batch_is_stored_once(spark, tmp_path):
    table = str(tmp_path / "b")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(rows, table, 0)
    write_batch(rows, table, 0)
    write_batch(rows.limit(1), table, 1)
    # A failed attempt leaves a folder without a commit marker; readers skip it.
    os.makedirs(os.path.join(table, "batch_id=2", "attempt=0"))
    got = sorted(tuple(r) for r in read_batches(spark, table, "k int, v string").collect())
    assert got == [(1, "a"), (1, "a"), (2, "b")]
    assert len(subfolders(spark, f"{table}/batch_id=0", "attempt=")) == 1
