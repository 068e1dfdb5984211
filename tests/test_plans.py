"""Physical plans: pruned scans, no Python in batch counting, broadcast lookups."""

from glyphdraw.plans import sampling, statistics


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_reads_one_column_and_stays_in_the_jvm(spark, sf001):
    p = plan(statistics.char_distribution_table(spark.read.parquet(f"{sf001}/address_book.parquet")))
    assert "ReadSchema: struct<machi_jp:string>" in p
    assert "Python" not in p and "ArrowEval" not in p
    assert "partial_count" in p


def test_prefecture_counts_aggregate_before_the_shuffle(spark, sf001):
    p = plan(statistics.char_frequency_by_prefecture(spark, sf001))
    assert "partial_count" in p and "ReadSchema: struct<prefecture_jp:string,machi_jp:string>" in p


def test_lookup_is_a_broadcast_equi_join(spark, sf001):
    p = plan(sampling.weighted_char(spark, sf001))
    assert "BroadcastHashJoin" in p and "NestedLoop" not in p and "Python" not in p


def test_join_form_names_stay_in_the_jvm(spark, sf001):
    p = plan(sampling.generate_names(spark, sf001, method="join"))
    assert "BroadcastHashJoin" in p and "Python" not in p and "Arrow" not in p


def test_arrow_form_names_need_no_shuffle(spark, sf001):
    p = plan(sampling.generate_names(spark, sf001))
    assert "MapInArrow" in p and "hashpartitioning" not in p and "BroadcastHashJoin" in p
