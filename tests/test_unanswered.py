"""The report of unanswered bookings over restarts, repeated rows and late changes."""

from datetime import datetime, timedelta

from flightmart.plans.ingest import unanswered_pending_bookings_job
from flightmart.streaming import unanswered as U
from flightmart.streaming.booking_streams import BOOKING_SCHEMA, CHANGE_SCHEMA


def test_a_late_change_takes_back_a_report(spark, tmp_path):
    """Bookings and changes made up for the test."""
    t = datetime(2024, 5, 1)
    text = "2024-05-01T00:00:00.000Z"
    bookings = [(i, 1, 1, text, 9.0, "Pending") for i in (1, 1, 2, 3)] + [
        (4, 1, 1, text, 9.0, "Confirmed"), (5, 1, 1, "N/A", 9.0, "Pending"),
        (6, 1, 1, "2024-05-03 00:00:01", 9.0, "Pending")]
    home = str(tmp_path / "home")

    def report(changes):
        rows = [(n, b, None, 1.0, t + timedelta(hours=h)) for n, b, h in changes]
        (spark.createDataFrame(rows, CHANGE_SCHEMA).write.mode("append")
         .parquet(f"{tmp_path}/changes"))
        U.follow(spark, f"{tmp_path}/bookings", f"{tmp_path}/changes", home)
        return sorted(r.booking_id for r in U.unanswered(spark, home).collect())

    spark.createDataFrame(bookings, BOOKING_SCHEMA).write.parquet(f"{tmp_path}/bookings")
    assert report([]) == []
    assert report([(1, 1, 72), (2, 2, -1)]) == [2, 3]
    assert report([(3, 3, 0), (4, 9, 120)]) == [2]
    assert report([(5, 9, 121)]) == [2, 6]
