"""Sketches stay within their error bounds; samples are reproducible and bounded."""

import math

from pyspark.sql import functions as F

from flightmart.operators import sketches as S
from flightmart.plans.layers import Layers


def test_distinct_passengers_within_bounds(spark, data_dir):
    L = Layers(spark, str(data_dir / "sf0.1"))
    approx = S.approx_distinct_passengers_per_route(L.silver_booking, L.raw("flight"),
                                                    L.raw("airport"))
    routes = S.flight_routes(L.raw("flight"), L.raw("airport"))
    exact = (L.silver_booking.where("passenger_id is not null and booking_year is not null")
             .join(routes, "flight_id").groupBy("route", "booking_year")
             .agg(F.countDistinct("passenger_id").alias("exact")))
    # NULL airport codes give a NULL route, which is a group of its own.
    cond = (approx.route.eqNullSafe(exact.route)
            & (approx.booking_year == exact.booking_year))
    j = approx.join(exact, cond, "full").select("passengers", "exact").collect()
    assert all(r.passengers is not None and r.exact is not None for r in j)
    small = [r for r in j if r.exact < 100]
    assert all(r.passengers == r.exact for r in small)
    good = sum(abs(r.passengers - r.exact) <= 0.05 * r.exact for r in j)
    assert good >= 0.95 * len(j)
