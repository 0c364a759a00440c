"""Change-feed operators against straightforward per-booking computations."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from flightmart.operators import changes as C
from flightmart.sources import current


def brute_merge(bookings: pd.DataFrame, changes: pd.DataFrame) -> dict:
    b = bookings.drop_duplicates("booking_id").set_index("booking_id")
    ch = changes.drop_duplicates("change_id")
    ch = ch[ch.booking_id.isin(b.index)].sort_values(["changed_at", "change_id"])
    out = {}
    for bid, row in b.iterrows():
        out[bid] = [row.booking_status, row.ticket_price, None, 0]
    for r in ch.itertuples():
        s = out[r.booking_id]
        if r.booking_status is not None:
            s[0] = r.booking_status
        if not pd.isna(r.ticket_price):
            s[1] = r.ticket_price
        s[2] = r.changed_at
        s[3] += 1
    return out


def _missing(v):
    return v is None or (not isinstance(v, str) and pd.isna(v))


def _same(a, b):
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None)
    return a == b


def test_status_history_versions(spark):
    ts = dt.datetime
    bookings = spark.createDataFrame(
        [(1, 5, 7, "2024-01-01T00:00:00.000Z", 10.0, "Pending")],
        "booking_id bigint, flight_id bigint, passenger_id bigint, booking_date string, "
        "ticket_price double, booking_status string")
    # Made-up changes: one redelivered, one price-only, one naming no booking.
    changes = spark.createDataFrame(
        [(1, 1, "Confirmed", None, ts(2024, 1, 2)), (1, 1, "Confirmed", None, ts(2024, 1, 2)),
         (2, 1, None, 12.0, ts(2024, 1, 3)), (3, 1, "Cancelled", None, ts(2024, 1, 4)),
         (4, 9, "Cancelled", None, ts(2024, 1, 4))],
        "change_id bigint, booking_id bigint, booking_status string, ticket_price double, "
        "changed_at timestamp")
    rows = C.booking_status_history(bookings, changes).orderBy("version").collect()
    assert [(r.version, r.booking_status, r.is_current) for r in rows] == [
        (1, "Pending", False), (2, "Confirmed", False), (3, "Cancelled", True)]
    assert rows[0].valid_to == ts(2024, 1, 2) and rows[2].valid_to is None
    audit = C.price_change_audit(bookings, changes).collect()
    assert [(r.change_id, r.old_price, r.new_price, r.delta) for r in audit] == [(2, 10.0, 12.0, 2.0)]
    flights = spark.createDataFrame([(5, ts(2024, 1, 3, 12))],
                                    "flight_id bigint, departure_date timestamp")
    at = C.booking_status_at_departure(bookings, changes, flights).collect()
    assert [(r.status_at_departure, r.changed_after) for r in at] == [("Confirmed", True)]


def test_a_delivery_rewrites_only_its_parts_and_changes_wait(spark, tmp_path):
    first = spark.createDataFrame(
        [(i, 5, 7, "2024-01-01 10:00:00", 80.0, "Pending") for i in range(1, 200)],
        "booking_id bigint, flight_id bigint, passenger_id bigint, booking_date string, "
        "ticket_price double, booking_status string")
    late = first.limit(1).withColumn("booking_id", F.lit(900).cast("bigint"))
    changes = spark.sql("SELECT 9L change_id, 900L booking_id, 'Cancelled' booking_status, "
                        "CAST(NULL AS DOUBLE) ticket_price, TIMESTAMP'2024-01-02' changed_at")
    store = str(tmp_path / "store")
    assert current.deliver(spark, store, first) == 0
    before = set(current.current_bookings(spark, store).inputFiles())
    assert current.deliver(spark, store, changes=changes) == 1
    assert current.deliver(spark, store, late, changes) == 0
    rows = current.current_bookings(spark, store)
    assert len(before & set(rows.inputFiles())) == current.PARTS - 1
    got = {r.booking_id: (r.booking_status, r.changes) for r in rows.collect()}
    assert got == {i: ("Pending", 0) for i in range(1, 200)} | {900: ("Cancelled", 1)}
    gold = current.current_gold_bookings(spark, store)
    assert gold.count() == 200 and gold.columns[-3:] == [
        "last_changed_at", "batchrun_date", "booking_year"]


def test_stored_bookings_move_once_to_be_merged_and_written(spark):
    rows = spark.createDataFrame([], current.ROWS + ", part int")
    plan = current._merged(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
