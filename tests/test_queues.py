"""Aircraft rotations and rebooked passengers equal plain loops that serve one after another."""

import heapq
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from flightmart.operators.queues import (
    aircraft_rotations,
    chain_places,
    overbooked_passenger_rebooking,
)
from flightmart.plans.feed import (
    booking_status_at_departure_job,
    overbooked_passenger_rebooking_job,
)
from flightmart.plans.network import aircraft_rotations_job
from tests.compare import assert_same_rows

DAY = datetime(2024, 3, 1)
FLIGHT = ("flight_id bigint, airline_id bigint, origin_airport_id bigint, "
          "destination_airport_id bigint, departure_date timestamp, arrival_date timestamp")


def rotations_one_by_one(flights):
    waiting, legs, out = defaultdict(list), {}, []
    valid = [f for f in flights if None not in (f.airline_id, f.origin_airport_id,
                                                f.destination_airport_id, f.arrival_date)
             and f.arrival_date > f.departure_date]
    for f in sorted(valid, key=lambda f: (f.departure_date, f.flight_id)):
        here, own = waiting[f.airline_id, f.origin_airport_id], (f.flight_id, 1)
        if here and here[0][0] + timedelta(minutes=45) <= f.departure_date:
            aircraft, leg = legs[heapq.heappop(here)[1]]
            own = (aircraft, leg + 1)
        legs[f.flight_id] = own
        heapq.heappush(waiting[f.airline_id, f.destination_airport_id],
                       (f.arrival_date, f.flight_id))
        out.append((f.flight_id, f.airline_id, *own))
    return out


def rebooked_one_by_one(at_departure, booked_at, flights, seats):
    far = datetime(9999, 1, 1)
    times, flights = dict(booked_at), {f.flight_id: f for f in flights}
    on = defaultdict(list)
    for b in at_departure:
        if b.status_at_departure == "Confirmed" and seats.get(b.flight_id) is not None:
            on[b.flight_id].append((times[b.booking_id] or far, b.booking_id))
    free, waiting, routes = {}, [], defaultdict(list)
    for key in seats.keys() & flights.keys():
        f = flights[key]
        if seats[key] is not None:
            routes[f.origin_airport_id, f.destination_airport_id].append((f.departure_date, key))
            free[key] = max(0, seats[key] - len(on[key]))
            waiting += [(f.departure_date, *p, key) for p in sorted(on[key])[max(0, seats[key]):]]
    out = []
    for left, _, booking, key in sorted(waiting):
        route = flights[key].origin_airport_id, flights[key].destination_airport_id
        later = [x for x in sorted(routes[route])
                 if x[0] > left and free[x[1]] > 0] if None not in route else []
        if later:
            free[later[0][1]] -= 1
        out.append((booking, key, *(later[0][::-1] if later else (None, None))))
    return out


def test_rotations_of_a_busy_airline(spark):
    """Flights made up for the test: few airports, so aircraft wait, tie and run out."""
    rnd = random.Random(2)
    rows = []
    for i in range(600):
        leaves = DAY + timedelta(minutes=15 * rnd.randrange(600))
        rows.append((i, rnd.choice([1, 1, 2]), rnd.randrange(3), rnd.randrange(3), leaves,
                     leaves + timedelta(minutes=15 * rnd.randrange(-1, 20))))
    rows += [(600, None, 1, 2, DAY, DAY + timedelta(hours=1)), (601, 1, None, 2, DAY, DAY)]
    flights = spark.createDataFrame(rows, FLIGHT)
    expected = rotations_one_by_one(flights.collect())
    assert max(r[3] for r in expected) > 10
    assert_same_rows(aircraft_rotations(flights), expected)
    assert aircraft_rotations(flights.limit(0)).count() == 0


def test_places_in_long_and_short_chains(spark):
    links = [(i, i - 1 if i % 100 else None) for i in range(250)] + [(900, None)]
    got = chain_places(spark.createDataFrame(links, "id bigint, previous bigint"))
    assert_same_rows(got, [(i, i - i % 100, i % 100 + 1) for i, _ in links])


def test_rebooking_on_a_crowded_route(spark):
    """Flights and bookings made up for the test: ties, unknown times, seats, routes and ends."""
    flights = [(i, 1, 1 if i % 9 else None, 2 + i % 2, DAY + timedelta(hours=i * 5 % 60 // 4 * 4),
                DAY) for i in range(60)]
    seats = {i: (None, 0, 2, 5, 9, 30)[i % 6] for i in range(58)}
    bookings = [(i, i * i % 67 % 61 if i % 3 else 4, "Confirmed" if i % 8 else "Pending",
                 DAY - timedelta(hours=i * 31 % 50) if i % 10 else None) for i in range(700)]
    made = spark.createDataFrame(
        bookings, "booking_id bigint, flight_id bigint, status_at_departure string, t timestamp")
    planes = spark.createDataFrame(flights, FLIGHT)
    expected = rebooked_one_by_one(
        made.where("flight_id < 60").collect(), made.select("booking_id", "t").collect(),
        planes.collect(), seats)
    assert any(r[2] is None for r in expected) and any(r[2] is not None for r in expected)
    assert_same_rows(overbooked_passenger_rebooking(
        made.where("flight_id < 60"), made.select("booking_id", "t"), planes,
        spark.createDataFrame(list(seats.items()), "flight_id bigint, seats int")), expected)
