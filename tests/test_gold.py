"""Gold membership, fan-out and the flagship report on hand-made rows."""

import datetime as dt

from flightmart.operators import medallion as M
from flightmart.plans.layers import distinct_bookings
from flightmart.plans.reports import top_routes

TS = dt.datetime


def fixtures(spark):
    # Made-up airports and flights: a lower-case and a NULL code, an unknown airport (99),
    # a same-airport route and a flight nobody booked.
    airports = spark.createDataFrame(
        [(1, "AAA", "USA"), (2, "BBB", "UK"), (3, "ccc", "UAE"), (4, None, "usa"), (5, "EEE", None)],
        "airport_id bigint, airport_code string, country string") \
        .selectExpr("airport_id", "airport_code", "'n' as airport_name", "'c' as city", "country")
    flights = spark.createDataFrame(
        [(10, 1, 2, TS(2024, 3, 1, 23, 30), TS(2024, 3, 2, 7, 5)),
         (11, 3, 3, TS(2023, 1, 5, 8, 0), TS(2023, 1, 5, 8, 2, 30)),
         (12, 1, 2, TS(2023, 1, 10, 9, 0), TS(2023, 1, 10, 10, 0)),
         (13, 1, 99, TS(2026, 2, 1, 9, 0), TS(2026, 2, 1, 8, 58, 30)),
         (14, 2, 1, TS(2024, 5, 1, 9, 0), None),
         (15, 4, 1, TS(2023, 2, 1, 9, 0), TS(2023, 2, 1, 11, 0))],
        "flight_id bigint, origin_airport_id bigint, destination_airport_id bigint, "
        "departure_date timestamp, arrival_date timestamp") \
        .selectExpr("flight_id", "7 as airline_id", "origin_airport_id", "destination_airport_id",
                    "'XX100' as flight_number", "departure_date", "arrival_date")
    # Made-up bookings: 100 repeats once, statuses vary and must not affect membership.
    bookings = spark.createDataFrame(
        [(100, 10, "2024-02-01T10:00:00.000Z", 1.005, "Confirmed"),
         (100, 10, "2024-02-01T10:00:00.000Z", 1.005, "Confirmed"),
         (101, 10, "2024-02-01T10:00:00.000Z", 50.0, "Cancelled"),
         (102, 11, "2022-12-31T23:30:00.000-02:00", 99.994, "Pending"),
         (103, 12, "2023-01-01T01:00:00.000+05:30", 2000.0, "Confirmed"),
         (104, 13, "2026-01-01T00:00:00.000Z", 75.5, "Confirmed"),
         (105, 15, "2023-01-01T00:00:00.000Z", None, "Confirmed"),
         (106, 10, None, 60.0, "Confirmed")],
        "booking_id bigint, flight_id bigint, booking_date string, ticket_price double, "
        "booking_status string") \
        .selectExpr("booking_id", "flight_id", "1L as passenger_id", "booking_date",
                    "ticket_price", "booking_status")
    b = "20250821"
    return (M.silver_airport(airports, b), M.silver_flight(flights, b),
            M.silver_booking(bookings, b))


def test_gold_booking_keeps_recent_rows_of_any_status(spark):
    _, _, sb = fixtures(spark)
    ids = sorted(r.booking_id for r in M.gold_booking(sb, "20250821").collect())
    assert ids == [100, 100, 101, 102, 104, 105]


def test_gold_flight_fans_out_and_unique_does_not(spark):
    sa, sf, sb = fixtures(spark)
    fan = sorted((r.flight_id, r.route) for r in M.gold_flight(sf, sb, sa, "20250821").collect())
    assert fan == [(10, "AAA → BBB")] * 3 + [(11, "ccc → ccc"), (15, None)]
    uniq = M.gold_flight(sf, sb, sa, "20250821", unique=True)
    assert sorted(r.flight_id for r in uniq.collect()) == [10, 11, 15]
    assert sorted(set(fan)) == sorted((r.flight_id, r.route) for r in uniq.collect())


def test_fanout_spans_chunks(spark):
    sa, sf, sb = fixtures(spark)
    # Booking 100 is stored twice; repeating each copy 10,000 times gives 20,000 rows, which
    # the repeated form must reproduce across several chunks.
    many = sb.where("booking_id = 100").selectExpr("explode(sequence(1, 10000)) as k", "*") \
        .drop("k")
    out = M.gold_flight(sf, many, sa, "20250821")
    assert out.count() == 20000
    assert out.distinct().count() == 1


def test_top_routes_counts_each_booking_once(spark):
    sa, sf, sb = fixtures(spark)
    gold = distinct_bookings(M.gold_booking(sb, "20250821"))
    uniq = M.gold_flight(sf, sb, sa, "20250821", unique=True)
    rows = [tuple(r) for r in top_routes(gold, uniq).collect()]
    assert [(r[0], r[1], r[2], str(r[3])) for r in rows] == [(1, "AAA → BBB", 1, "1.01")]
