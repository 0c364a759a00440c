"""Incremental loads by a stored mark, including a failure before the commit."""

import datetime as dt
import time

import pytest

from flightmart.sources import incremental as I

SCHEMA = ("booking_id bigint, flight_id bigint, passenger_id bigint, booking_date string, "
          "ticket_price double, booking_status string")
# Made-up booking rows.
ROWS = {
    100: (100, 10, 1, "2024-02-01T10:00:00.000Z", 1.005, "Confirmed"),
    101: (101, 10, 1, "2024-02-01T10:00:00.000Z", 50.0, "Cancelled"),
    102: (102, 11, 1, "2022-12-31T23:30:00.000-02:00", 99.994, "Pending"),
    103: (103, 12, 1, "2023-01-01T01:00:00.000+05:30", 2000.0, "Confirmed"),
    104: (104, 13, 1, "2026-01-01T00:00:00.000Z", 75.5, "Confirmed"),
    105: (105, 15, 1, "2023-01-01T00:00:00.000Z", None, "Confirmed"),
    106: (106, 10, 1, None, 60.0, "Confirmed"),
    107: (107, 10, 1, "2026-02-01 00:00:00", 70.0, "Confirmed"),
}


def source(spark, ids):
    return spark.createDataFrame([ROWS[i] for i in ids], SCHEMA)


def landed(spark, state):
    return sorted(r.booking_id for r in I.bronze_booking(spark, state, SCHEMA).collect())


def test_loads_follow_the_mark(spark, tmp_path):
    state = str(tmp_path / "state")
    run = I.incremental_load(spark, source(spark, [103, 105, 106]), state)
    assert run["rows"] == 2 and I.watermark_read(spark, state) == dt.datetime(2023, 1, 1)
    run = I.incremental_load(spark, source(spark, [103, 105, 106, 100, 101, 102]), state)
    assert run["rows"] == 3
    assert I.watermark_read(spark, state) == dt.datetime(2024, 2, 1, 10)
    assert I.incremental_load(spark, source(spark, [103, 105, 106, 100, 101, 102]),
                              state)["rows"] == 0
    assert landed(spark, state) == [100, 101, 102, 103, 105]
    with pytest.raises(RuntimeError):
        I.incremental_load(spark, source(spark, [100, 101, 102, 103, 104, 105, 106]), state,
                           fail_before_commit=True)
    assert I.watermark_read(spark, state) == dt.datetime(2024, 2, 1, 10)
    I.incremental_load(spark, source(spark, [100, 101, 102, 103, 104, 105, 106, 107]), state)
    assert landed(spark, state) == [100, 101, 102, 103, 104, 105, 107]
    assert I.watermark_read(spark, state) == dt.datetime(2026, 2, 1)


def test_landed_slices_form_the_bronze_table(spark, tmp_path):
    state = str(tmp_path / "state")
    I.incremental_load(spark, source(spark, [103, 105, 106]), state)
    I.incremental_load(spark, source(spark, [103, 105, 106, 100, 101, 102]), state)
    assert sorted(r.booking_id for r in spark.table("bronze.booking").collect()) == \
        [100, 101, 102, 103, 105]


def test_unreadable_mark_stops_the_load(spark, tmp_path):
    state = str(tmp_path / "state")
    I.incremental_load(spark, source(spark, [103]), state, bronze_table=None)
    for mark in (tmp_path / "state" / I.MARK_FILE).glob("v=*/part-*.json"):
        mark.write_text("not a mark")
        (mark.parent / f".{mark.name}.crc").unlink()
    with pytest.raises(Exception):
        I.incremental_load(spark, source(spark, [103, 100]), state, bronze_table=None)
    assert landed(spark, state) == [103]


def test_marks_do_not_depend_on_the_local_zone(spark, tmp_path, monkeypatch):
    """Both instants of the hour that New York's clocks repeat land, each once."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        rows = [(1, 1, 1, "2024-11-03T05:30:00.000Z", 1.0, "Confirmed"),
                (2, 1, 1, "2024-11-03T06:30:00.000Z", 1.0, "Confirmed")]
        state = str(tmp_path / "state")
        for n in (1, 2, 2):
            I.incremental_load(spark, spark.createDataFrame(rows[:n], SCHEMA), state,
                               bronze_table=None)
        assert landed(spark, state) == [1, 2]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_repair_lands_what_the_loads_missed(spark, tmp_path):
    state, table = str(tmp_path / "state"), "bronze.booking"
    assert I.repair_bronze(spark, source(spark, []), state).count() == 0
    I.incremental_load(spark, source(spark, [100, 106]), state)
    with pytest.raises(RuntimeError):
        I.incremental_load(spark, source(spark, [100, 104, 106]), state, fail_before_commit=True)
    mark, arrived = I.watermark_read(spark, state), source(spark, [*ROWS, 103, 106])
    got = I.repair_bronze(spark, arrived, state)
    # 101 has the time of the mark; 107 is newer and waits for the next load.
    assert {r.booking_id: r.late for r in got.collect()} == {
        101: True, 102: True, 103: True, 105: True, 106: False}
    assert got.count() == 5 and I.watermark_read(spark, state) == mark
    assert I.repair_bronze(spark, arrived, state).count() == 0
    I.incremental_load(spark, arrived, state)
    assert landed(spark, state) == sorted(ROWS)
    assert sorted(r.booking_id for r in spark.table(table).collect()) == sorted(ROWS)
