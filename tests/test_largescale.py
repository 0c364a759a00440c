"""Quantiles, generated tables and forecasts against direct computations."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F
from flightmart.plans.analytics import route_demand_forecast
from flightmart.plans.largescale import approx_fare_quantiles_by_route_job
from flightmart.plans.layers import Layers, confirmed


def test_fare_quantiles_are_fares_within_one_percent_of_rank(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    got = {r.route: r for r in approx_fare_quantiles_by_route_job(spark, folder).collect()}
    L = Layers(spark, folder)
    rows = (confirmed(L.gold_bookings_once).where("ticket_price is not null")
            .join(L.gold_flight_unique.select("flight_id", "route"), "flight_id")
            .where("route is not null")
            .select("route", F.col("ticket_price").cast("double").alias("p")).toPandas())
    assert set(got) == set(rows.route)
    for route, fares in rows.groupby("route").p:
        s = sorted(fares)
        n = len(s)
        r = got[route]
        assert r.bookings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in set(s)
            lo = sum(x < v for x in s)
            hi = sum(x <= v for x in s)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_forecast_matches_exponential_smoothing(spark):
    # Made-up confirmed bookings on two routes, with a gap month on one of them.
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)]
    rows, bid = [], 0
    for m, counts in zip(months, [(3, 1), (5, 0), (2, 4)]):
        for flight, n in zip((1, 2), counts):
            for _ in range(n):
                bid += 1
                rows.append((bid, flight, m, "Confirmed"))
    bookings = spark.createDataFrame(rows, "booking_id bigint, flight_id bigint, "
                                           "booking_date date, booking_status string")
    flights = spark.createDataFrame([(1, "AAA → BBB"), (2, "BBB → AAA")],
                                    "flight_id bigint, route string")
    got = {r.route: r for r in route_demand_forecast(bookings, flights, alpha=0.5).collect()}

    def smooth(series, alpha=0.5):
        level = series[0]
        for x in series[1:]:
            level = alpha * x + (1 - alpha) * level
        return level

    a = smooth([3, 5, 0, 2])   # January to April, March empty
    b = smooth([1, 0, 0, 4])   # starts in January with one booking
    assert math.isclose(got["AAA → BBB"].forecast_bookings, a)
    assert math.isclose(got["BBB → AAA"].forecast_bookings, b)
    assert got["AAA → BBB"].month == dt.date(2024, 5, 1)
