"""Validation rules on hand-made rows, one per rule, in rule order."""

import datetime as dt

from flightmart.operators import quality as Q

BOOKING = ("booking_id bigint, flight_id bigint, passenger_id bigint, booking_date string, "
           "ticket_price double, booking_status string")


def test_booking_rules_in_order(spark):
    flights = spark.createDataFrame([(1, dt.datetime(2024, 3, 1, 12))],
                                    "flight_id bigint, departure_date timestamp")
    passengers = spark.createDataFrame([(7,)], "passenger_id bigint")
    ok = "2024-02-01T10:00:00.000Z"
    # Made-up bookings, each breaking one rule (row 1 also breaks later ones).
    rows = [(1, None, 7, "N/A", -1.0, "x"),                      # null_key first
            (2, 1, 7, "31/12/2024 10:00", -1.0, "x"),            # bad_date
            (3, 1, 7, ok, -0.01, "x"),                           # bad_price
            (4, 1, 7, ok, 0.0, "confirmed"),                     # bad_status (case counts)
            (5, 1, 7, ok, 0.0, " Pending"),                      # bad_status (space counts)
            (6, 2, 7, ok, 10.0, "Pending"),                      # unknown_flight
            (7, 1, 8, ok, 10.0, "Pending"),                      # unknown_passenger
            (8, 1, 7, "2024-03-01 12:00:01", 10.0, "Cancelled"),  # after_departure
            (9, 1, 7, "2024-03-01T12:00:00.000Z", 0.0, "Confirmed"),  # valid at departure
            (9, 1, 7, "2024-03-01T12:00:00.000Z", 0.0, "Confirmed")]  # its copy stays
    got = [(r.booking_id, r.valid, r.reason) for r in
           Q.booking_validation(spark.createDataFrame(rows, BOOKING), flights, passengers)
           .orderBy("booking_id").collect()]
    assert got == [(1, False, "null_key"), (2, False, "bad_date"), (3, False, "bad_price"),
                   (4, False, "bad_status"), (5, False, "bad_status"),
                   (6, False, "unknown_flight"), (7, False, "unknown_passenger"),
                   (8, False, "after_departure"), (9, True, None), (9, True, None)]


def test_bookings_move_once_to_be_validated(spark, monkeypatch):
    flights = spark.createDataFrame([(1, dt.datetime(2024, 3, 1))],
                                    "flight_id bigint, departure_date timestamp")
    passengers = spark.createDataFrame([(7,)], "passenger_id bigint")
    rows = [(i, 1, 7 + i % 2, "2024-02-01 10:00:00", 5.0, "Pending") for i in range(9)]
    bookings = spark.createDataFrame(rows + [(9, 1, None, "", None, None)], BOOKING)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = Q.booking_validation(bookings, flights, passengers, {}, {})
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the bookings and the flights
        monkeypatch.setattr(Q, "FEW_IDS", 0)  # as with too many unknown passengers to send around
        shuffled = Q.booking_validation(bookings, flights, passengers).select(*got.columns)
        assert sorted(shuffled.collect(), key=str) == sorted(got.collect(), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got.where("reason = 'unknown_passenger'").count() == 4


def test_flight_checks(spark):
    airlines = spark.createDataFrame([(1, "AB")], "airline_id bigint, airline_code string")
    airports = spark.createDataFrame([(1,), (2,)], "airport_id bigint")
    t = dt.datetime(2024, 1, 1, 10)
    rows = [(10, 1, 1, 2, "AB123", t, t + dt.timedelta(hours=1)),     # clean
            (11, 1, 1, 2, "ab123", t, t + dt.timedelta(hours=1)),     # case counts
            (12, 1, 1, 2, "AB 123", t, t + dt.timedelta(hours=1)),    # space counts
            (13, 1, 1, 2, "AB12345", t, t + dt.timedelta(hours=1)),   # too many digits
            (14, 1, 1, 2, "AB123\n", t, t + dt.timedelta(hours=1)),   # trailing newline
            (15, 9, 1, 1, "AB123", t, None),                          # several problems
            (16, 1, None, 2, "AB1234", t, t - dt.timedelta(minutes=1))]
    df = spark.createDataFrame(rows, "flight_id bigint, airline_id bigint, "
                                     "origin_airport_id bigint, destination_airport_id bigint, "
                                     "flight_number string, departure_date timestamp, "
                                     "arrival_date timestamp")
    got = {r.flight_id: tuple(r)[1:] for r in Q.flight_validation(df, airlines, airports)
           .collect()}
    assert 10 not in got
    assert all(got[i] == (False, False, False, False, True, False) for i in (11, 12, 13, 14))
    assert got[15] == (True, False, True, False, True, True)
    assert got[16] == (False, True, False, True, False, False)


def test_reference_findings(spark):
    airlines = spark.createDataFrame(
        [(1, "AB", "USA"), (2, "AB", "Germany "), (3, None, "usa"), (4, "cd", None),
         (5, "EF", "Sweden/Denmark/Norway"), (6, "GH", "123")],
        "airline_id bigint, airline_code string, country string")
    airports = spark.createDataFrame([(1, "XMB", "United States")],
                                     "airport_id bigint, airport_code string, country string")
    got = sorted((r.table, r.id, r.problem) for r in
                 Q.reference_validation(airlines, airports).collect())
    assert got == sorted([
        ("airline", 1, "duplicate_code"), ("airline", 1, "country_abbreviation"),
        ("airline", 2, "duplicate_code"), ("airline", 2, "country_untrimmed"),
        ("airline", 3, "null_code"), ("airline", 3, "country_lower_case"),
        ("airline", 4, "lower_case_code"), ("airline", 4, "country_null")])


def test_passenger_checks_list_every_check(spark):
    rows = [(1, " Ana", "Ruiz", "F", dt.date(1990, 1, 1)),
            (2, "Bo", None, "m", dt.date(2030, 1, 1)),
            (3, "Cy", "Ek", "M", dt.date(1900, 1, 1)),
            (4, "Di", "Ox", None, None)]
    df = spark.createDataFrame(rows, "passenger_id bigint, first_name string, "
                                     "last_name string, gender string, dob date")
    got = {r.check: r.failing_rows for r in Q.passenger_validation(df).collect()}
    assert got == {"null_name": 1, "untrimmed_name": 1, "gender_not_mf": 2, "null_dob": 1,
                   "dob_out_of_range": 2}
