"""Column functions and silver transforms on hand-made edge rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flightmart.functions import validate_batch
from flightmart.operators import medallion as M


def test_batch_must_be_a_real_date():
    assert validate_batch("20250821") == dt.date(2025, 8, 21)
    for bad in ["", "2025-08-21", "20250230", "2025082", None]:
        with pytest.raises(ValueError):
            validate_batch(bad)


def test_silver_airport_keys_and_countries(spark):
    # Made-up airports covering each country rule.
    rows = [(1, "AAA", "A", "c", "USA"), (2, "BBB", "B", "c", "UK"), (3, "ccc", "C", "c", "UAE"),
            (4, None, "D", "c", "usa"), (5, "EEE", "E", "c", None), (0, "ZZZ", "Z", "c", "Germany ")]
    df = spark.createDataFrame(rows, "airport_id bigint, airport_code string, airport_name string, "
                                     "city string, country string")
    out = {r.airport_id: r for r in M.silver_airport(df, "20250821").collect()}
    assert [out[i].country for i in range(6)] == [
        "Germany ", "United States", "United Kingdom", "United Arab Emirates", "usa", None]
    assert out[0].airport_id_sid_bigint == 4108050209
    assert out[1].airport_id_sid_bigint == 2212294583
    assert out[2].airport_id_sid_bigint == 450215437
    assert out[4].airport_code is None and out[3].airport_code == "ccc"
    assert {r.batchrun_date for r in out.values()} == {"20250821"}


def test_silver_passenger(spark):
    # Made-up passengers: birthdays on the batch date, a leap day, NULLs, a future dob.
    rows = [(1, "Ana", "Ruiz", "F", dt.date(2000, 8, 21)), (2, "Bo", "Lind", "M", dt.date(2001, 8, 21)),
            (3, "Cy", None, "m", dt.date(2004, 2, 29)), (4, "Di", "Ek", None, None),
            (5, " Ed", "Ox ", " M", dt.date(2030, 1, 1))]
    df = spark.createDataFrame(rows, "passenger_id bigint, first_name string, last_name string, "
                                     "gender string, dob date")
    out = {r.passenger_id: r for r in M.silver_passenger(df, "20250821").collect()}
    assert [(out[i].full_name, out[i].gender, out[i].age) for i in range(1, 6)] == [
        ("Ana Ruiz", "Female", 24), ("Bo Lind", "Male", 24), (None, "Other", 21),
        ("Di Ek", "Other", None), (" Ed Ox ", "Other", -5)]


def test_silver_booking_parsing_and_rounding(spark):
    # Made-up booking rows covering offsets, zoneless text, malformed text and rounding.
    rows = [(100, "2024-02-01T10:00:00.000Z", 1.005), (102, "2022-12-31T23:30:00.000-02:00", 99.994),
            (103, "2023-01-01T01:00:00.000+05:30", 2000.0), (104, "2024-02-01 10:00:00", 75.5),
            (105, "N/A", None), (106, None, 60.0), (107, "2024-02-30T10:00:00.000Z", 2.675),
            (108, "", 75.80499999999999), (109, "01/02/2024 10:00:00", -3.0)]
    df = spark.createDataFrame(rows, "booking_id bigint, booking_date string, ticket_price double") \
        .withColumn("flight_id", F.lit(1).cast("bigint")) \
        .withColumn("passenger_id", F.lit(1).cast("bigint")) \
        .withColumn("booking_status", F.lit("Confirmed"))
    out = {r.booking_id: r for r in M.silver_booking(df, "20250821").collect()}
    assert (out[100].booking_date, out[100].booking_time, out[100].ticket_price,
            out[100].booking_year) == (dt.date(2024, 2, 1), "10:00:00", Decimal("1.01"), 2024)
    assert (out[102].booking_date, out[102].booking_time, out[102].booking_year) == \
        (dt.date(2023, 1, 1), "01:30:00", 2023)
    assert (out[103].booking_date, out[103].booking_time) == (dt.date(2022, 12, 31), "19:30:00")
    assert (out[104].booking_date, out[104].booking_time) == (dt.date(2024, 2, 1), "10:00:00")
    for bad in (105, 106, 107, 108, 109):
        assert out[bad].booking_date is None and out[bad].booking_year is None
    assert out[102].ticket_price == Decimal("99.99")
    assert out[108].ticket_price == Decimal("75.80")
    assert out[107].ticket_price == Decimal("2.68")
    assert out[105].ticket_price is None
    assert len(out) == len(rows)


def test_silver_flight_durations(spark):
    ts = dt.datetime
    # Made-up flights: overnight, a half minute, arriving before departure, no arrival.
    rows = [(10, ts(2024, 3, 1, 23, 30), ts(2024, 3, 2, 7, 5)),
            (11, ts(2023, 1, 5, 8, 0), ts(2023, 1, 5, 8, 2, 30)),
            (13, ts(2026, 2, 1, 9, 0), ts(2026, 2, 1, 8, 58, 30)),
            (14, ts(2024, 5, 1, 9, 0), None)]
    df = spark.createDataFrame(rows, "flight_id bigint, departure_date timestamp, arrival_date timestamp")
    for c in ["airline_id", "origin_airport_id", "destination_airport_id"]:
        df = df.withColumn(c, F.lit(1).cast("bigint"))
    df = df.withColumn("flight_number", F.lit("AB123"))
    out = {r.flight_id: r for r in M.silver_flight(df, "20250821").collect()}
    assert [out[i].flight_duration_minutes for i in (10, 11, 13, 14)] == [455, 3, -2, None]
    assert (out[10].departure_date, out[10].departure_time, out[10].arrival_date,
            out[10].arrival_time) == (dt.date(2024, 3, 1), "23:30:00", dt.date(2024, 3, 2), "07:05:00")
