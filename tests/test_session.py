"""Scratch output goes under the session's checkpoint folder."""

from flightmart.session import checkpoint_root, new_run_folder, use_utc


def test_checkpoint_root_reads_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == configured
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first.startswith(configured) and second.startswith(configured) and first != second


def test_jobs_pin_utc(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        use_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
