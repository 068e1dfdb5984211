"""Session settings and the shared work folder."""

from glyphdraw.session import REQUIRED_CONF, STATE_STORE_KEY, checkpoint_root, configure, new_work_dir


def test_configure_applies_required_settings(spark):
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value
    assert spark.conf.get(STATE_STORE_KEY).endswith("StateStoreProvider")


def test_work_folders_live_under_the_configured_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root + "/glyphdraw/job/") and first != second


def test_command_line_runs_a_job_and_stores_it(spark, sf001, tmp_path):
    from glyphdraw.__main__ import find_job, main
    from glyphdraw.plans.statistics import char_frequency
    from glyphdraw.sources.tables import read_current

    assert find_job("char_frequency") is char_frequency
    main(["top_characters", sf001, "--set", "k=3", "--store", str(tmp_path / "top")])
    assert sorted(r.position for r in read_current(spark, str(tmp_path / "top")).collect()) == [1, 2, 3]


def test_a_submitted_session_keeps_its_shuffle_partitions(spark):
    from glyphdraw.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    assert build_session(master=None).conf.get("spark.sql.shuffle.partitions") == "37"
    spark.conf.set("spark.sql.shuffle.partitions", before)
