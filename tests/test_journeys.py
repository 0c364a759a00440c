"""Earliest arrivals against a scan of the flights in order of departure."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flightmart.operators.journeys import earliest_arrivals

COLUMNS = ("origin_airport_id bigint, destination_airport_id bigint, departure_date timestamp, "
           "arrival_date timestamp")


def scan(flights):
    usable = sorted((f for f in flights if None not in f and f[3] > f[2]), key=lambda f: f[2])
    out = {}
    for month in {f[2].replace(day=1, hour=0, minute=0, second=0, microsecond=0) for f in usable}:
        for start in {f[0] for f in usable}:
            lands = {}
            for origin, destination, departs, arrives in usable:
                ready = month if origin == start else (
                    lands[origin] + timedelta(minutes=45) if origin in lands else None)
                if (ready is not None and departs >= ready and destination != start
                        and arrives < lands.get(destination, datetime.max)):
                    lands[destination] = arrives
            out.update({(month.date(), start, end): at for end, at in lands.items()})
    return out


def found(flights):
    rows = earliest_arrivals(flights).collect()
    out = {(r.month, r.origin, r.destination): r.earliest_arrival for r in rows}
    assert len(out) == len(rows)
    return out


def test_changes_take_time_and_empty_timetables_have_no_journeys(spark):
    day = datetime(2024, 1, 30)
    hours = [(1, 2, 8, 10), (2, 3, 10.5, 12), (2, 3, 10.75, 15), (2, 3, 60, 61), (3, 4, 80, 79),
             (3, 3, 90, 91), (None, 4, 1, 2), (1, None, 1, 2)]
    rows = [(a, b, day + timedelta(hours=s), day + timedelta(hours=t)) for a, b, s, t in hours]
    flights = spark.createDataFrame(rows, COLUMNS)
    result = found(flights)
    assert result == scan(rows)
    january = datetime(2024, 1, 1).date()
    assert result[january, 1, 3] == day + timedelta(hours=15)
    assert earliest_arrivals(flights.where(F.lit(False))).collect() == []
