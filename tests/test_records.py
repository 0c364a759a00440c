"""Versioned records: every commit adds a version, readers take the newest, nothing is
deleted."""

import datetime as dt

from flightmart.sources.incremental import watermark_commit, watermark_read
from flightmart.sources.records import commit_record, latest_record


def test_newest_record_wins_and_old_ones_stay(spark, tmp_path):
    path = str(tmp_path / "pointer")
    assert latest_record(spark, path, "base string") is None
    commit_record(spark, path, ("first",), "base string")
    commit_record(spark, path, ("second",), "base string")
    assert latest_record(spark, path, "base string") == {"base": "second"}
    assert len(list((tmp_path / "pointer").iterdir())) == 2


def test_load_mark_round_trip(spark, tmp_path):
    state = str(tmp_path / "state")
    assert watermark_read(spark, state) is None
    watermark_commit(spark, state, dt.datetime(2024, 2, 1, 10, 0, 0, 123000))
    watermark_commit(spark, state, dt.datetime(2024, 3, 1, 0, 0))
    assert watermark_read(spark, state) == dt.datetime(2024, 3, 1, 0, 0)
