"""The shuffle paths taken when a model or key set is too large to broadcast give the same results."""

from glyphdraw.operators import intervals, joins
from glyphdraw.plans import archives, sampling


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_without_broadcast(spark, sf001, monkeypatch):
    broadcast = {tuple(r) for r in sampling.generate_names(spark, sf001, seed=4).collect()}
    monkeypatch.setattr(intervals, "MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = sampling.generate_names(spark, sf001, seed=4)
        shuffled = {tuple(r) for r in df.collect()}
        assert "BroadcastHashJoin" not in _plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast


def test_download_dedupe_without_broadcast(spark, sf001, monkeypatch):
    want = sorted((r.archive, r.fetched_at, r.member) for r in archives.zip_members(spark, sf001).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted((r.archive, r.fetched_at, r.member) for r in archives.zip_members(spark, sf001).collect())
        plan = sorted((r.member, r.action) for r in archives.zip_refresh_plan(spark, sf001).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == want
    assert plan == sorted((r.member, r.action) for r in archives.zip_refresh_plan(spark, sf001).collect())


def test_wide_rows_are_not_broadcast(spark):
    keys = spark.range(50).selectExpr("id", "repeat('x', 1000) AS name")
    assert 50_000 < joins.written_bytes(keys) < 60_000 and joins.written_bytes(keys.limit(0)) == 0
    hinted = [joins.checked_join(spark.range(9), keys, "id", max_bytes=most)._jdf.queryExecution().logical().toString() for most in (50_000, 60_000)]
    assert ["broadcast" in p for p in hinted] == [False, True]
