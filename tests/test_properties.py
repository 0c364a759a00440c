"""Column functions against their plain-Python definitions on generated values, and the
booking star's row count and fare total against the gold fact."""

import datetime as dt
import zlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightmart.functions import duration_minutes, round_price, surrogate_key
from flightmart.plans.layers import Layers
from flightmart.plans.reports import booking_star

SETTINGS = settings(max_examples=25, deadline=None)


@SETTINGS
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40))
def test_surrogate_key_is_crc32_of_the_decimal_text(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = [r[0] for r in df.select(surrogate_key("id")).collect()]
    assert got == [zlib.crc32(str(i).encode()) for i in ids]


@SETTINGS
@given(st.lists(st.floats(min_value=-5000, max_value=5000, allow_nan=False), min_size=1,
                max_size=40))
def test_round_price_rounds_the_shortest_text_half_up(spark, prices):
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = [r[0] for r in df.select(round_price("p")).collect()]
    want = [Decimal(repr(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for p in prices]
    assert got == want


@SETTINGS
@given(st.lists(st.integers(min_value=-200_000, max_value=200_000), min_size=1, max_size=40))
def test_duration_rounds_half_away_from_zero(spark, seconds):
    start = dt.datetime(2024, 1, 1, 12)
    rows = [(start, start + dt.timedelta(seconds=s)) for s in seconds]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    got = [r[0] for r in df.select(duration_minutes("a", "b")).collect()]
    want = [int(Decimal(s) / 60) if s % 60 == 0 else
            int((Decimal(s) / 60).quantize(Decimal("1"), rounding=ROUND_HALF_UP))
            for s in seconds]
    assert got == want


def test_star_keeps_the_fact(spark, data_dir):
    L = Layers(spark, str(data_dir / "odd"))
    star = booking_star(L.gold_bookings_once, L.silver_passenger, L.gold_flight_unique,
                        L.silver_airline)
    fact = L.gold_bookings_once
    assert star.count() == fact.count() == star.select("booking_id").distinct().count()
    total = F.sum("ticket_price")
    assert star.agg(total).first()[0] == fact.agg(total).first()[0]
